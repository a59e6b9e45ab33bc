SELECT DISTINCT * EXCLUDE (ingested_at) FROM (FROM resale_raw UNION ALL FROM resale_batch)
