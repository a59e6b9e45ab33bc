WITH streets AS (
    SELECT DISTINCT town, street_name, latitude, longitude
    FROM {{stage_prices}} JOIN {{street_points}} USING (street_name)
    WHERE town <> ''),
centres AS (
    SELECT town, {{value_at latitude 1 2}} AS latitude, {{value_at longitude 1 2}} AS longitude
    FROM streets
    GROUP BY town)
SELECT s.*, c.latitude AS centre_latitude, c.longitude AS centre_longitude,
       {{distance_m s c}} AS distance_m
FROM streets s JOIN centres c USING (town)
WHERE distance_m > 10000
