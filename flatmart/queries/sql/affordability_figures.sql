-- The affordability figures of the staged rows in `periods`, per `as_of_month`.
SELECT *, {{rounded ratio 0}} AS affordability_index
FROM (SELECT as_of_month, town, flat_type, transaction_count,
             {{rounded price 0}} AS avg_resale_price, {{rounded middle 0}} AS median_resale_price,
             {{rounded area 1}} AS avg_floor_area_sqm, {{rounded unit_price 0}} AS avg_price_per_sqm,
             median_resale_price / nullif(avg_floor_area_sqm, 0) AS ratio
      FROM (SELECT as_of_month, town, flat_type, count(*) AS transaction_count,
                   avg(resale_price) AS price, {{value_at resale_price 1 2}} AS middle,
                   avg(resale_price / nullif(floor_area_sqm, 0)) AS unit_price,
                   avg(floor_area_sqm) AS area
            FROM periods
            GROUP BY as_of_month, town, flat_type))
