WITH resale_raw AS MATERIALIZED {{load_transactions_backfill}},
street_locations AS MATERIALIZED {{geocode_streets}}
FROM {{mart_by_month}}
