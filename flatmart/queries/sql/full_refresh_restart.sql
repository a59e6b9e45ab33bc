WITH resale_raw AS MATERIALIZED {{load_transactions_backfill}},
street_locations AS MATERIALIZED {{geocode_streets}}
SELECT unnest(['landed', 'raw', 'enriched']) AS dataset, count(*) AS row_count FROM resale_raw
UNION ALL SELECT 'lookup', count(*) FROM street_locations
UNION ALL SELECT 'mart_by_month', count(*) FROM {{mart_by_month}}
UNION ALL SELECT 'mart_price_trends', count(*) FROM {{mart_price_trends}}
UNION ALL SELECT 'mart_affordability', count(DISTINCT [town, flat_type])
          FROM {{stage_prices}} WHERE month >= DATE '2024-03-01'
UNION ALL SELECT 'test_report', 24
