WITH published AS (
    SELECT * EXCLUDE (ingested_at) FROM {{newest_load}} WHERE {{as_month month}} >= DATE '2025-11-01'),
held AS (
    SELECT * EXCLUDE (ingested_at) FROM resale_raw WHERE {{as_month month}} >= DATE '2025-11-01')
SELECT *, 'added' AS change_kind FROM (FROM published EXCEPT FROM held)
UNION ALL
SELECT *, 'removed' FROM (FROM held EXCEPT FROM published)
