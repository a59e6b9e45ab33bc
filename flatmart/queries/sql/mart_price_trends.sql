WITH quarters AS (
    SELECT date_trunc('quarter', month)::DATE AS quarter, town, flat_type,
           count(*) AS transaction_count, avg(resale_price) AS price,
           {{value_at resale_price 1 2}} AS middle
    FROM {{stage_prices}}
    GROUP BY 1, 2, 3),
compared AS (
    SELECT * EXCLUDE (price, middle), {{rounded price 0}} AS avg_resale_price,
           {{rounded middle 0}} AS median_resale_price,
           lag(median_resale_price) OVER (PARTITION BY town, flat_type ORDER BY quarter)
               AS prev_quarter_median,
           (median_resale_price - prev_quarter_median) / nullif(prev_quarter_median, 0) * 100
               AS change
    FROM quarters)
SELECT * EXCLUDE (change), {{rounded change 2}} AS qoq_change_pct FROM compared
