SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
       floor(longitude * cells_per_degree)::BIGINT AS cell_x, sale_year, count(*) AS sale_count,
       count(DISTINCT street_name) AS street_count,
       {{value_at price_per_sqm 1 2}} AS median_price_per_sqm
FROM (SELECT *, unnest([10, 100]) AS cells_per_degree
      FROM {{sales_by_year}} JOIN {{street_points}} USING (street_name))
GROUP BY 1, 2, 3, 4
