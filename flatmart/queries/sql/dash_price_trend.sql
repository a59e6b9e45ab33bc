SELECT month, town, flat_type, transaction_count, median_resale_price
FROM {{mart_by_month}}
WHERE town IN ('VELMORA', 'OSTRAVALE', 'ZÉLUMAR') AND flat_type IN ('3 ROOM', '4 ROOM', '5 ROOM')
  AND month BETWEEN DATE '2018-01-01' AND DATE '2025-12-01'
