SELECT s.street_name, arg_min(latitude, point_id) AS latitude,
       arg_min(longitude, point_id) AS longitude,
       if(count(point_id) > 0, 'OK', 'NOT_FOUND') AS geocode_status
FROM (SELECT DISTINCT street_name FROM resale_raw WHERE street_name IS NOT NULL) s
LEFT JOIN gazetteer g
  ON upper({{trimmed s.street_name}}) = upper({{trimmed g.street_name}}) AND {{is_valid_point g}}
GROUP BY 1
