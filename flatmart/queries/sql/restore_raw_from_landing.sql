SELECT *, strftime(timezone('UTC', ingested_at), '%Y%m%d') AS landing_key FROM resale_raw
