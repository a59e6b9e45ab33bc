WITH counted AS (
    SELECT date_trunc('quarter', month)::DATE AS quarter, count(*) AS raw_rows,
           count(month) FILTER (raw.resale_price IS NOT NULL) AS staged_rows
    FROM {{cleaned_rows}}
    GROUP BY 1),
trends AS (SELECT quarter, sum(transaction_count) AS n FROM {{mart_price_trends}} GROUP BY 1),
monthly AS (
    SELECT date_trunc('quarter', month)::DATE AS quarter, sum(transaction_count) AS n
    FROM {{mart_by_month}}
    GROUP BY 1)
SELECT counted.*, raw_rows - staged_rows AS dropped_rows,
       coalesce(trends.n, 0)::BIGINT AS trend_rows, coalesce(monthly.n, 0)::BIGINT AS monthly_rows,
       trend_rows = staged_rows AND monthly_rows = staged_rows AS balanced
FROM counted LEFT JOIN trends USING (quarter) LEFT JOIN monthly USING (quarter)
