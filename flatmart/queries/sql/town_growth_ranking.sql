WITH years AS (
    SELECT town, flat_type, sale_year, count(*) AS n, {{value_at price_per_sqm 1 2}} AS middle
    FROM {{sales_by_year}}
    GROUP BY 1, 2, 3
    HAVING n >= 5)
SELECT town, flat_type, b.n AS base_count, e.n AS end_count, b.middle AS base_median,
       e.middle AS end_median, e.middle / b.middle AS growth_ratio,
       pow(growth_ratio, 0.2) AS annual_factor,
       rank() OVER (PARTITION BY flat_type ORDER BY growth_ratio DESC) AS growth_rank
FROM years b JOIN years e USING (town, flat_type)
WHERE b.sale_year = 2020 AND e.sale_year = 2025
