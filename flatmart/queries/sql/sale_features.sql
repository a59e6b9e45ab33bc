SELECT month, town, if(flat_type = 'MULTI GENERATION', 'MULTI-GENERATION', flat_type) AS flat_type,
       block, street_name, flat_model, floor_area_sqm, resale_price,
       resale_price / floor_area_sqm AS price_per_sqm,
       CASE WHEN TRY_CAST(storeys.a AS INT) <= TRY_CAST(storeys.b AS INT)
            THEN (TRY_CAST(storeys.a AS INT) + TRY_CAST(storeys.b AS INT)) / 2 END AS storey_mid,
       {{lease_months remaining_lease}} AS lease_months
FROM (SELECT *,
             regexp_extract(storey_range, '^([0-9]{1,3}) [Tt][Oo] ([0-9]{1,3})$',
                            ['a', 'b']) AS storeys
      FROM {{stage_prices}}
      WHERE town <> '' AND flat_type <> '' AND resale_price > 0 AND floor_area_sqm > 0)
