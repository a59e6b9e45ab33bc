SELECT 'stage_prices' AS model, 'view' AS stored_as, count(*) AS row_count,
       NULL::BIGINT AS transaction_total, NULL::DOUBLE AS median_total
FROM {{stage_prices}}
UNION ALL
SELECT 'stage_locations', 'view', count(*), NULL, NULL FROM {{stage_locations}}
UNION ALL
SELECT 'mart_by_month', 'table', count(*), sum(transaction_count)::BIGINT, sum(median_resale_price)
FROM {{mart_by_month}}
UNION ALL
SELECT 'mart_affordability', 'table', count(*), sum(transaction_count)::BIGINT,
       sum(median_resale_price)
FROM {{mart_affordability}}
UNION ALL
SELECT 'mart_price_trends', 'table', count(*), sum(transaction_count)::BIGINT,
       sum(median_resale_price)
FROM {{mart_price_trends}}
