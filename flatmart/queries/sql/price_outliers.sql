WITH sales AS MATERIALIZED {{sales_by_year}},
peers AS (
    SELECT sale_year, town, flat_type,
           {{value_at price_per_sqm 1 4}} AS q1, {{value_at price_per_sqm 3 4}} AS q3
    FROM sales
    GROUP BY 1, 2, 3
    HAVING count(*) >= 8)
SELECT month, town, flat_type, block, street_name, floor_area_sqm, resale_price, price_per_sqm,
       q1, q3, if(price_per_sqm < q1, 'low', 'high') AS side
FROM sales JOIN peers USING (sale_year, town, flat_type)
WHERE price_per_sqm NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
