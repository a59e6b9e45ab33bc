SELECT street_name,
       count(*) FILTER (kind = 'STATION' AND metres <= 500) AS stations_500m,
       count(*) FILTER (kind = 'STATION' AND metres <= 1000) AS stations_1km,
       count(*) FILTER (kind = 'SCHOOL' AND metres <= 1000) AS schools_1km,
       count(*) FILTER (kind = 'SCHOOL' AND metres <= 2000) AS schools_2km
FROM (SELECT street_name, kind, {{distance_m s a}} AS metres
      FROM {{street_points}} s LEFT JOIN {{valid_amenities}} a ON kind IN ('STATION', 'SCHOOL'))
GROUP BY street_name
