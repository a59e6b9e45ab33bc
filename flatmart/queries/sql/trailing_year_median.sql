WITH sales AS MATERIALIZED {{sale_features}}
SELECT m.month, town, flat_type, count(*) AS sale_count, count(DISTINCT s.month) AS active_months,
       {{value_at resale_price 1 4}} AS q1_price, {{value_at resale_price 1 2}} AS median_price,
       {{value_at resale_price 3 4}} AS q3_price
FROM (SELECT DISTINCT month, town, flat_type FROM sales) m JOIN sales s USING (town, flat_type)
WHERE date_diff('month', s.month, m.month) BETWEEN 0 AND 11
GROUP BY 1, 2, 3
