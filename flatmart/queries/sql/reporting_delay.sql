SELECT year(sold)::INT AS sale_year,
       date_diff('month', sold, timezone('UTC', ingested_at))::INT AS delay_months,
       count(*) AS sale_count,
       sum(count(*)) OVER (PARTITION BY sale_year ORDER BY delay_months)
           / sum(count(*)) OVER (PARTITION BY sale_year) AS share_known
FROM (SELECT *, {{as_month month}} AS sold FROM {{remove_reloaded_rows}})
WHERE sold IS NOT NULL AND resale_price IS NOT NULL
GROUP BY sale_year, delay_months
