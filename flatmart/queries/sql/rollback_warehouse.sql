WITH kept AS MATERIALIZED (FROM resale_raw WHERE ingested_at <= TIMESTAMPTZ '2025-11-04 00:00:00+00'),
restored AS MATERIALIZED (
    FROM lookup_runs
    WHERE geocoded_at <= TIMESTAMPTZ '2025-11-04 00:00:00+00'
    QUALIFY geocoded_at = max(geocoded_at) OVER ())
FROM (WITH resale_raw AS (FROM kept), street_locations AS (FROM restored) FROM {{mart_by_month}})
