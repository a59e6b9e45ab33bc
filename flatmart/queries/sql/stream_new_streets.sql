SELECT street_name, count(*) AS row_count, min(ingested_at) AS first_seen,
       max(ingested_at) AS last_seen
FROM (FROM resale_raw UNION ALL FROM resale_batch) ANTI JOIN street_locations USING (street_name)
WHERE street_name IS NOT NULL
GROUP BY 1
