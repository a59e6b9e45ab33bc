WITH sales AS MATERIALIZED (SELECT *, row_number() OVER () AS sale FROM {{sale_features}}),
valued AS (
    SELECT s.sale, count(*) AS n, {{value_at c.price_per_sqm 1 2}} AS middle
    FROM sales s JOIN sales c USING (street_name, flat_type)
    WHERE street_name <> '' AND date_diff('month', c.month, s.month) BETWEEN 1 AND 12
      AND abs(c.floor_area_sqm - s.floor_area_sqm) <= 5
    GROUP BY 1)
SELECT month, town, flat_type, block, street_name, floor_area_sqm, resale_price,
       coalesce(n, 0) AS comparable_count, floor_area_sqm * middle AS estimated_price
FROM sales LEFT JOIN valued USING (sale)
