WITH sales AS MATERIALIZED {{sales_by_year}},
cuts AS (
    SELECT sale_year, count(*) AS n, {{value_at price_per_sqm 1 3}} AS low_cut,
           {{value_at price_per_sqm 2 3}} AS middle_cut
    FROM sales
    GROUP BY 1)
SELECT sale_year, flat_type,
       (least(floor(resale_price / 100000), 10) * 100000)::BIGINT AS price_band,
       CASE WHEN price_per_sqm <= low_cut THEN 'low' WHEN price_per_sqm <= middle_cut THEN 'middle'
            ELSE 'high' END AS cost_level,
       count(*) AS sale_count, count(*) / any_value(n) AS share_of_year,
       avg(floor_area_sqm) AS avg_floor_area_sqm
FROM sales JOIN cuts USING (sale_year)
GROUP BY 1, 2, 3, 4
