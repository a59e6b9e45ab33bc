SELECT * FROM resale_raw r QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY {{record_of r}})
