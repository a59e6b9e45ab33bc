WITH kept AS MATERIALIZED {{remove_reloaded_rows}},
prices AS (
    WITH resale_raw AS (FROM kept)
    SELECT *, ingested_at = min(ingested_at) OVER (PARTITION BY month, town, flat_type) AS is_first,
           if(is_first, resale_price, NULL) AS first_price
    FROM {{stage_prices}})
SELECT month, town, flat_type, min(ingested_at) AS first_ingested_at,
       count(*) FILTER (is_first) AS first_count, {{value_at first_price 1 2}} AS first_median,
       count(*) AS final_count, {{value_at resale_price 1 2}} AS final_median,
       (final_median - first_median) / nullif(first_median, 0) * 100 AS revision_pct
FROM prices
GROUP BY 1, 2, 3
HAVING count(DISTINCT ingested_at) > 1
