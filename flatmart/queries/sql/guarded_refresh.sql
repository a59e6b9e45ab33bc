WITH loaded AS MATERIALIZED {{load_transactions_backfill}},
files AS (SELECT count(*) FILTER (NOT accepted) AS refused FROM {{load_dry_run}}),
records AS (
    SELECT count(*) AS records, count(DISTINCT street_name) AS streets,
           count(*) FILTER (month IS NOT NULL AND resale_price IS NOT NULL AND day IS NULL)
               AS unreadable
    FROM (SELECT *, {{as_month month}} AS day FROM loaded)),
runs AS (
    SELECT *, if(run_no = 3, 0, refused) AS refused_files,
           CASE WHEN run_no = 2 OR records = 0 OR (strict AND refused_files > 0) THEN 'refused'
                WHEN strict AND unreadable > 0 THEN 'stopped'
                ELSE 'built' END AS outcome
    FROM (VALUES (1, true), (2, false), (3, true), (4, false)) AS run(run_no, strict), files, records)
SELECT run_no, outcome, refused_files, if(outcome = 'refused', NULL, unreadable) AS unreadable_months,
       if(bool_or(outcome != 'refused') OVER so_far, records, (SELECT count(*) FROM resale_raw))
           AS raw_rows,
       if(bool_or(outcome != 'refused') OVER so_far, streets, (SELECT count(*) FROM street_locations))
           AS lookup_rows,
       coalesce(if(bool_or(outcome = 'built') OVER so_far,
                   (SELECT sum(transaction_count) FROM {{full_refresh}}),
                   (SELECT sum(transaction_count) FROM {{mart_by_month}})), 0)::BIGINT AS mart_total
FROM runs
WINDOW so_far AS (ORDER BY run_no)
