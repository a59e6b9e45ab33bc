WITH RECURSIVE priced AS MATERIALIZED (
    SELECT street_name, latitude, longitude, {{value_at price_per_sqm 1 2}} AS median_price_per_sqm
    FROM {{sale_features}} JOIN {{street_points}} USING (street_name)
    WHERE month >= DATE '2024-01-01'
    GROUP BY 1, 2, 3
    HAVING count(*) >= 5),
expensive AS MATERIALIZED (
    FROM priced
    WHERE median_price_per_sqm >= (SELECT {{value_at median_price_per_sqm 3 4}} FROM priced)),
links AS MATERIALIZED (
    SELECT a.street_name AS one, b.street_name AS other
    FROM expensive a JOIN expensive b ON {{distance_m a b}} <= 500),
reachable AS (
    SELECT street_name, street_name AS reached FROM expensive
    UNION
    SELECT street_name, other FROM reachable JOIN links ON reached = one)
SELECT street_name, median_price_per_sqm, min(reached) AS hotspot, count(*) AS hotspot_size
FROM expensive JOIN reachable USING (street_name)
GROUP BY 1, 2
