SELECT ingested_at, count(*) AS row_count, min(sold) AS first_month, max(sold) AS last_month,
       count(*) FILTER (date_diff('month', sold, timezone('UTC', ingested_at)) >= 2) AS late_rows,
       count(*) FILTER (ingested_at > first_load) AS reloaded_rows,
       reloaded_rows = row_count AS is_rerun
FROM (SELECT ingested_at, {{as_month month}} AS sold,
             min(ingested_at) OVER (PARTITION BY {{record_of r}}) AS first_load
      FROM resale_raw r)
GROUP BY ingested_at
