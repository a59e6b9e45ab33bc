WITH prices AS MATERIALIZED {{stage_prices}},
periods AS (
    SELECT *
    FROM prices JOIN (SELECT DISTINCT month AS as_of_month FROM prices)
      ON month BETWEEN as_of_month - INTERVAL 24 MONTH AND as_of_month)
SELECT * EXCLUDE (ratio) FROM {{affordability_figures}}
