WITH periods AS (
    SELECT *, DATE '2026-01-01' AS as_of_month FROM {{stage_prices}} WHERE month >= DATE '2024-01-01')
SELECT * EXCLUDE (as_of_month, ratio) FROM {{affordability_figures}}
