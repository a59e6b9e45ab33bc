WITH grown AS MATERIALIZED (FROM resale_raw UNION ALL FROM {{incremental_dedup_append}})
SELECT later.*,
       CASE WHEN earlier.quarter IS NULL THEN 'inserted'
            WHEN later IS NOT DISTINCT FROM earlier THEN 'kept' ELSE 'updated' END AS action
FROM (WITH resale_raw AS (FROM grown) FROM {{mart_price_trends}}) later
LEFT JOIN {{mart_price_trends}} earlier
  ON later.quarter = earlier.quarter AND later.town IS NOT DISTINCT FROM earlier.town
 AND later.flat_type IS NOT DISTINCT FROM earlier.flat_type
