SELECT raw.*,
       concat_ws(',',
           if(raw.month IS NULL, 'month_null', NULL),
           if(raw.month IS NOT NULL AND c.month IS NULL, 'month_unreadable', NULL),
           if(raw.resale_price IS NULL, 'price_null', NULL),
           if(raw.resale_price IS NOT NULL AND c.resale_price IS NULL, 'price_unreadable', NULL),
           if(raw.floor_area_sqm IS NOT NULL AND c.floor_area_sqm IS NULL, 'area_unreadable', NULL),
           if(raw.lease_commence_date IS NOT NULL AND c.lease_commence_date IS NULL,
              'lease_year_unreadable', NULL)) AS faults,
       c.month IS NULL OR raw.resale_price IS NULL AS dropped
FROM {{cleaned_rows}} c
WHERE faults <> ''
