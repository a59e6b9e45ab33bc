SELECT timezone('UTC', ingested_at)::DATE AS ingest_date, count(DISTINCT ingested_at) AS load_count,
       count(*) AS row_count, count(resale_price) AS rows_with_price
FROM (SELECT ingested_at, resale_price FROM resale_raw
      UNION ALL
      SELECT ingested_at + to_hours(unnest([0, 12])), resale_price
      FROM {{load_transactions_backfill}})
GROUP BY 1
