WITH sales AS MATERIALIZED (FROM {{sale_features}} JOIN {{street_points}} USING (street_name)),
pairs AS (
    SELECT amenity_id, town, opened_on, price_per_sqm, {{distance_m s a}} <= 400 AS near,
           date_diff('month', opened_on, month) > 0 AS later
    FROM sales s JOIN {{valid_amenities}} a
      ON kind = 'STATION' AND abs(date_diff('month', opened_on, month)) BETWEEN 1 AND 12),
cells AS (
    SELECT amenity_id, town, opened_on, near, later, count(*) AS n,
           quantile_disc(price_per_sqm, 0.5) AS middle
    FROM pairs
    GROUP BY ALL)
SELECT amenity_id, town, opened_on,
       coalesce(max(n) FILTER (near AND NOT later), 0) AS near_before_count,
       coalesce(max(n) FILTER (near AND later), 0) AS near_after_count,
       coalesce(max(n) FILTER (NOT near AND NOT later), 0) AS rest_before_count,
       coalesce(max(n) FILTER (NOT near AND later), 0) AS rest_after_count,
       max(middle) FILTER (near AND NOT later) AS near_before_median,
       max(middle) FILTER (near AND later) AS near_after_median,
       max(middle) FILTER (NOT near AND NOT later) AS rest_before_median,
       max(middle) FILTER (NOT near AND later) AS rest_after_median,
       (near_after_median / near_before_median) / (rest_after_median / rest_before_median)
           AS effect_ratio
FROM cells
GROUP BY amenity_id, town, opened_on
HAVING bool_or(near)
