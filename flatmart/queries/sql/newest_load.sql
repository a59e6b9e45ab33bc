-- The rows of the batch's last load.
SELECT * FROM resale_batch QUALIFY ingested_at = max(ingested_at) OVER ()
