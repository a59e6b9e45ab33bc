SELECT prices.*, latitude, longitude
FROM {{stage_prices}} prices LEFT JOIN {{street_points}} USING (street_name)
