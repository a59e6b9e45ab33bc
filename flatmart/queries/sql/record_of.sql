-- The source columns of a row as one value, in which null equals null.
to_json([$1.month, $1.town, $1.flat_type, $1.block, $1.street_name, $1.storey_range,
         $1.floor_area_sqm, $1.flat_model, $1.lease_commence_date, $1.remaining_lease,
         $1.resale_price])
