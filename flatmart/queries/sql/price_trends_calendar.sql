WITH mart AS MATERIALIZED (SELECT *, to_json([town, flat_type]) AS series FROM {{mart_price_trends}}),
calendar AS (
    SELECT series, town, flat_type,
           unnest(generate_series(min(quarter), max(quarter), INTERVAL 3 MONTH))::DATE AS quarter
    FROM mart
    GROUP BY 1, 2, 3),
filled AS (
    SELECT quarter, calendar.town, calendar.flat_type,
           coalesce(transaction_count, 0) AS transaction_count, median_resale_price,
           last_value(median_resale_price IGNORE NULLS) OVER in_order AS carried_median,
           lag(median_resale_price, 1) OVER in_order AS quarter_ago,
           lag(median_resale_price, 4) OVER in_order AS year_ago
    FROM calendar LEFT JOIN mart USING (series, quarter)
    WINDOW in_order AS (PARTITION BY series ORDER BY quarter))
SELECT * EXCLUDE (quarter_ago, year_ago),
       (median_resale_price - quarter_ago) / nullif(quarter_ago, 0) * 100 AS qoq_change_pct,
       (median_resale_price - year_ago) / nullif(year_ago, 0) * 100 AS yoy_change_pct
FROM filled
