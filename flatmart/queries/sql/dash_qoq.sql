SELECT * EXCLUDE (transaction_count, avg_resale_price),
       ['down', 'flat', 'up'][2 + sign(qoq_change_pct)] AS direction
FROM {{mart_price_trends}}
WHERE quarter BETWEEN DATE '2021-01-01' AND DATE '2025-10-01' AND qoq_change_pct IS NOT NULL
