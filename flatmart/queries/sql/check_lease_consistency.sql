SELECT month, town, flat_type, block, street_name, floor_area_sqm, resale_price, remaining_lease,
       lease_commence_date,
       year(month + to_months({{lease_months remaining_lease}}))::INT - 99 AS implied_commence_year
FROM {{stage_prices}}
WHERE lease_commence_date NOT BETWEEN implied_commence_year - 1 AND implied_commence_year + 1
