SELECT {{named_field month}} AS month, {{named_field town}} AS town,
       {{named_field flat_type}} AS flat_type, {{named_field block}} AS block,
       {{named_field street_name}} AS street_name, {{named_field storey_range}} AS storey_range,
       {{named_field floor_area_sqm}} AS floor_area_sqm, {{named_field flat_model}} AS flat_model,
       {{named_field lease_commence_date}} AS lease_commence_date,
       {{named_field remaining_lease}} AS remaining_lease,
       {{named_field resale_price}} AS resale_price, arrived_at AS ingested_at, file_id
FROM {{download_fields}}
WHERE len(missing) = 0 AND is_data AND fits
