SELECT *, failures = 0 AS passed
FROM (FROM {{null_counts stage_prices}}
      WHERE column_name IN ('month', 'town', 'flat_type', 'resale_price', 'floor_area_sqm',
                            'street_name')
      UNION ALL
      FROM {{null_counts stage_locations}}
      WHERE column_name IN ('street_name', 'latitude', 'longitude')
      UNION ALL
      FROM {{null_counts mart_by_month}}
      WHERE column_name IN ('month', 'town', 'flat_type', 'transaction_count', 'avg_resale_price',
                            'median_resale_price')
      UNION ALL
      FROM {{null_counts mart_affordability}}
      WHERE column_name IN ('town', 'flat_type', 'affordability_index')
      UNION ALL
      FROM {{null_counts mart_price_trends}}
      WHERE column_name IN ('quarter', 'town', 'flat_type', 'median_resale_price')
      UNION ALL
      SELECT 'stage_locations', 'street_name', 'unique', count(*) FROM {{check_duplicate_streets}}
      UNION ALL
      SELECT 'stage_prices', 'flat_type', 'accepted_values', count(*) FROM {{check_flat_types}})
