-- Every raw row cleaned and typed, with the original as `raw`.
SELECT {{as_month raw.month}} AS month,
       upper({{trimmed raw.town}}) AS town,
       upper({{trimmed raw.flat_type}}) AS flat_type,
       {{trimmed raw.block}} AS block,
       upper({{trimmed raw.street_name}}) AS street_name,
       {{trimmed raw.storey_range}} AS storey_range,
       {{as_numeral area}} AS floor_area_sqm,
       upper({{trimmed raw.flat_model}}) AS flat_model,
       CASE WHEN regexp_full_match(lease_year, '[+-]?[0-9]+')
            THEN TRY_CAST(lease_year AS BIGINT) END AS lease_commence_date,
       {{trimmed raw.remaining_lease}} AS remaining_lease,
       {{as_numeral price}} AS resale_price,
       raw.ingested_at AS ingested_at,
       raw
FROM (SELECT r AS raw, {{trimmed floor_area_sqm}} AS area, {{trimmed resale_price}} AS price,
             {{trimmed lease_commence_date}} AS lease_year
      FROM resale_raw r)
