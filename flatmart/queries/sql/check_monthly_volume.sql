WITH staged AS MATERIALIZED {{stage_prices}},
counts AS (SELECT town, month, count(*) AS sales FROM staged GROUP BY ALL),
real_months AS (
    SELECT month FROM staged GROUP BY month
    QUALIFY month <= max(ingested_at AT TIME ZONE 'UTC')
         OR count(*) > greatest(0.01 * max(count(*)) OVER (), 1)),
calendar AS (
    SELECT town,
           unnest(generate_series(min(month), (SELECT max(month) FROM real_months),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM counts
    GROUP BY town)
SELECT c.town, c.month, coalesce(sales, 0) AS row_count,
       avg(coalesce(sales, 0)) OVER year_before AS usual_count
FROM calendar c LEFT JOIN counts n ON c.town IS NOT DISTINCT FROM n.town AND c.month = n.month
WINDOW year_before AS (PARTITION BY c.town ORDER BY c.month
                       ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY usual_count >= 20 AND row_count / usual_count NOT BETWEEN 0.5 AND 1.75
