WITH shown AS MATERIALIZED (
    SELECT month, town, flat_type, latitude, longitude, transaction_count, median_resale_price
    FROM {{mart_by_month}}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
cuts AS (
    SELECT unnest([{{value_at median_resale_price 1 5}}, {{value_at median_resale_price 2 5}},
                   {{value_at median_resale_price 3 5}}, {{value_at median_resale_price 4 5}}]) AS cut
    FROM shown)
SELECT *, if(median_resale_price IS NULL, NULL,
             1 + (SELECT count(*) FROM cuts WHERE cut < median_resale_price))::INT AS colour_step
FROM shown
