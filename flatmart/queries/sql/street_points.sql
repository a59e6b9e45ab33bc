SELECT upper({{trimmed l.street_name}}) AS street_name,
       first(latitude ORDER BY geocoded_at DESC, l.street_name) AS latitude,
       first(longitude ORDER BY geocoded_at DESC, l.street_name) AS longitude,
       count(*) AS candidate_count
FROM street_locations l
WHERE geocode_status = 'OK' AND {{is_valid_point l}}
GROUP BY 1
