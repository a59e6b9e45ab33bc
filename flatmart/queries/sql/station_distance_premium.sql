WITH streets AS MATERIALIZED {{street_points}},
nearby AS MATERIALIZED (
    SELECT street_name, opened_on, {{distance_m s a}} AS metres
    FROM streets s JOIN {{valid_amenities}} a ON kind = 'STATION'
    WHERE metres <= 1600),
sales AS (
    SELECT *, (SELECT min(metres) FROM nearby
               WHERE nearby.street_name = sale.street_name
                 AND (opened_on IS NULL OR opened_on <= sale.month)) AS metres
    FROM {{sales_by_year}} sale LEFT JOIN streets USING (street_name))
SELECT sale_year, flat_type,
       CASE WHEN latitude IS NULL THEN 'unknown' WHEN metres <= 400 THEN 'near'
            WHEN metres <= 800 THEN 'walk' WHEN metres <= 1600 THEN 'far'
            ELSE 'none' END AS distance_band,
       count(*) AS sale_count, {{value_at price_per_sqm 1 2}} AS median_price_per_sqm
FROM sales
GROUP BY 1, 2, 3
