SELECT sale_year, town, flat_type, count(*) AS sale_count, avg(resale_price) AS avg_resale_price,
       {{value_at resale_price 1 2}} AS median_resale_price,
       {{value_at price_per_sqm 1 2}} AS median_price_per_sqm
FROM {{sales_by_year}}
GROUP BY CUBE (sale_year, town, flat_type)
HAVING sale_count > 0
