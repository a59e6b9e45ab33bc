SELECT * REPLACE (upper({{trimmed street_name}}) AS street_name)
FROM street_locations
WHERE geocode_status = 'OK'
