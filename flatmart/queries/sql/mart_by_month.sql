SELECT month, town, flat_type, transaction_count,
       {{rounded price 0}} AS avg_resale_price, {{rounded middle 0}} AS median_resale_price,
       {{rounded unit_price 0}} AS avg_price_per_sqm, {{rounded area 1}} AS avg_floor_area_sqm,
       latitude, longitude
FROM (SELECT month, town, flat_type, count(*) AS transaction_count, avg(resale_price) AS price,
             {{value_at resale_price 1 2}} AS middle,
             avg(resale_price / nullif(floor_area_sqm, 0)) AS unit_price,
             avg(floor_area_sqm) AS area, avg(latitude) AS latitude, avg(longitude) AS longitude
      FROM {{stage_prices}} LEFT JOIN {{stage_locations}} USING (street_name)
      GROUP BY month, town, flat_type)
