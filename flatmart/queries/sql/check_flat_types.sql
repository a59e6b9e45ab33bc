SELECT flat_type, count(*) AS row_count, min(month) AS first_month, max(month) AS last_month
FROM {{stage_prices}}
WHERE NOT {{is_accepted_type flat_type}}
GROUP BY 1
