WITH searched AS (
    SELECT street_name FROM resale_batch WHERE street_name IS NOT NULL
    EXCEPT SELECT street_name FROM street_locations
    UNION ALL SELECT street_name FROM street_locations WHERE geocode_status = 'ERROR')
SELECT *, if(street_name IN (SELECT street_name FROM street_locations), 'updated', 'inserted')
           AS action
FROM {{resolved_streets}}
UNION ALL
SELECT *, 'kept' FROM street_locations WHERE geocode_status <> 'ERROR'
