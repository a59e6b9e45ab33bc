WITH model_rows AS (
    SELECT 'mart_by_month' AS model, [month::TEXT, town, flat_type] AS key FROM {{mart_by_month}}
    UNION ALL SELECT 'mart_affordability', [town, flat_type] FROM {{mart_affordability}}
    UNION ALL SELECT 'mart_price_trends', [quarter::TEXT, town, flat_type] FROM {{mart_price_trends}}
    UNION ALL SELECT 'stage_locations', [street_name] FROM {{stage_locations}})
SELECT model, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count,
       count(*) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n) FILTER (list_count(key) < len(key)), 0)::BIGINT AS null_key_rows,
       repeated_keys = 0 AS passed
FROM unnest(['mart_by_month', 'mart_affordability', 'mart_price_trends', 'stage_locations']) m(model)
LEFT JOIN (SELECT model, key, count(*) AS n FROM model_rows GROUP BY 1, 2) USING (model)
GROUP BY model
