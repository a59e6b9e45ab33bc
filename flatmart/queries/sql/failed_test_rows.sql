SELECT *, concat_ws(',',
           if(town IS NULL, 'not_null:town', NULL),
           if(flat_type IS NULL, 'not_null:flat_type', NULL),
           if(resale_price IS NULL, 'not_null:resale_price', NULL),
           if(floor_area_sqm IS NULL, 'not_null:floor_area_sqm', NULL),
           if(street_name IS NULL, 'not_null:street_name', NULL),
           if(NOT {{is_accepted_type flat_type}}, 'accepted_values:flat_type', NULL)) AS failed_tests
FROM {{stage_prices}}
WHERE failed_tests <> ''
