SELECT sale_year, town,
       rank() OVER (PARTITION BY sale_year, town ORDER BY resale_price DESC) AS price_rank,
       * EXCLUDE (sale_year, town)
FROM (SELECT DISTINCT sale_year, town, month, flat_type, block, street_name, floor_area_sqm,
             resale_price
      FROM {{sales_by_year}})
QUALIFY price_rank <= 5
