WITH cells AS MATERIALIZED (
    SELECT town, date_trunc('quarter', month)::DATE AS quarter, flat_type, count(*) AS n,
           {{value_at price_per_sqm 1 2}} AS m,
           dense_rank() OVER (PARTITION BY town ORDER BY quarter) AS step
    FROM {{sale_features}}
    GROUP BY 1, 2, 3),
links AS (
    SELECT c.town, c.quarter, sum(c.n)::BIGINT AS sale_count,
           coalesce(sum(p.n * c.m) / sum(p.n * p.m), 1) AS link_ratio
    FROM cells c
    LEFT JOIN cells p ON p.town = c.town AND p.flat_type = c.flat_type AND p.step = c.step - 1
    GROUP BY 1, 2)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY town ORDER BY quarter) AS price_index
FROM links
