SELECT * EXCLUDE (file_id) REPLACE (TIMESTAMPTZ '2026-03-05 02:00:00+00' AS ingested_at)
FROM {{stream_load_files}}
