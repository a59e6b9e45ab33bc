WITH compared AS MATERIALIZED (
    SELECT *, price_per_sqm / quantile_disc(price_per_sqm, 0.5)
                  OVER (PARTITION BY sale_year, town, flat_type) AS relative_price
    FROM {{sales_by_year}})
SELECT factor, flat_type, band_start::INT AS band_start, count(*) AS sale_count,
       {{value_at relative_price 1 2}} AS median_relative_price
FROM (SELECT *, 'storey' AS factor, floor(storey_mid / 5) * 5 AS band_start FROM compared
      UNION ALL
      SELECT *, 'lease', lease_months // 120 * 10 FROM compared)
WHERE band_start IS NOT NULL
GROUP BY 1, 2, 3
