WITH loads AS (
    SELECT ingested_at, max(max({{as_month month}})) OVER (
               ORDER BY ingested_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM resale_batch
    GROUP BY ingested_at)
SELECT resale_batch.*
FROM resale_batch JOIN loads USING (ingested_at)
WHERE {{as_month month}}
      > greatest(reached, (SELECT max({{as_month month}}) FROM resale_raw), DATE '-infinity')
