SELECT town, flat_type, month, max(resale_price) AS record_price,
       max(max(resale_price)) OVER (PARTITION BY town, flat_type ORDER BY month
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
FROM {{sale_features}}
GROUP BY 1, 2, 3
QUALIFY previous_record IS NULL OR record_price > previous_record
