WITH searched AS (SELECT DISTINCT street_name FROM resale_raw WHERE street_name IS NOT NULL),
stored AS (FROM street_locations s WHERE geocode_status = 'OK' AND {{is_valid_point s}}),
fresh AS (FROM {{resolved_streets}} s WHERE geocode_status = 'OK' AND {{is_valid_point s}})
SELECT street_name,
       CASE WHEN stored.latitude IS NULL THEN 'found' WHEN fresh.latitude IS NULL THEN 'lost'
            ELSE 'moved' END AS change_kind,
       if(change_kind = 'moved', {{distance_m stored fresh}}, NULL) AS moved_m
FROM stored FULL JOIN fresh USING (street_name)
WHERE moved_m IS NULL OR moved_m > 100
