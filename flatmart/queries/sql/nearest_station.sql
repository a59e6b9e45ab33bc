SELECT street_name, amenity_id, amenity_name,
       if(amenity_id IS NULL, NULL, {{distance_m s a}}) AS distance_m
FROM {{street_points}} s LEFT JOIN {{valid_amenities}} a ON kind = 'STATION'
QUALIFY row_number() OVER (PARTITION BY street_name ORDER BY distance_m, amenity_id) = 1
