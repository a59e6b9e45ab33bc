SELECT *
FROM resale_batch b ANTI JOIN resale_raw r ON {{record_of b}} = {{record_of r}}
QUALIFY ingested_at = min(ingested_at) OVER (PARTITION BY {{record_of b}})
