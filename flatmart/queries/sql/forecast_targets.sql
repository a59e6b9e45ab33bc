-- The series and quarters that are forecast, with the last known and the actual median.
WITH mart AS MATERIALIZED {{mart_price_trends}},
series AS (
    SELECT town, flat_type, arg_max(median_resale_price, quarter) AS last_median
    FROM mart
    WHERE quarter < DATE '2025-01-01' AND town IS NOT NULL AND flat_type IS NOT NULL
      AND median_resale_price > 0
    GROUP BY 1, 2
    HAVING count(*) >= 8)
SELECT town, flat_type, quarter, last_median, median_resale_price AS actual_median
FROM (SELECT *, make_date(2025, unnest([1, 4, 7, 10]), 1) AS quarter FROM series)
LEFT JOIN mart USING (town, flat_type, quarter)
