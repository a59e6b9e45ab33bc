WITH grown AS MATERIALIZED (FROM resale_raw UNION ALL FROM {{incremental_dedup_append}}),
updated AS MATERIALIZED (SELECT * EXCLUDE (action) FROM {{incremental_geocode_upsert}})
FROM (WITH resale_raw AS (FROM grown), street_locations AS (FROM updated) FROM {{mart_by_month}})
