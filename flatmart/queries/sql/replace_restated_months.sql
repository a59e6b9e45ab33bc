WITH restated AS MATERIALIZED (
    WITH resale_raw AS {{newest_load}} FROM {{stage_prices}} WHERE month >= DATE '2025-11-01')
SELECT month, count(*) AS row_count, sum(resale_price) AS price_total,
       max(ingested_at) AS last_ingested_at, replaced
FROM (SELECT *, false AS replaced FROM {{stage_prices}} ANTI JOIN restated USING (month)
      UNION ALL
      SELECT *, true FROM restated)
GROUP BY month, replaced
