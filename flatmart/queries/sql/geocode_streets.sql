WITH searched AS (SELECT DISTINCT street_name FROM resale_raw WHERE street_name IS NOT NULL)
FROM {{resolved_streets}}
