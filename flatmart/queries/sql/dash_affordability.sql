SELECT town, flat_type, transaction_count, avg_price_per_sqm, affordability_index,
       rank() OVER (market ORDER BY avg_price_per_sqm) AS price_rank,
       avg_price_per_sqm / nullif(sum(avg_price_per_sqm * transaction_count) OVER market
                                  / sum(transaction_count) OVER market, 0) AS ratio_to_market
FROM {{mart_affordability}}
WHERE town IS NOT NULL AND flat_type IS NOT NULL AND avg_price_per_sqm IS NOT NULL
WINDOW market AS (PARTITION BY flat_type)
