SELECT resale_raw.*, latitude, longitude
FROM resale_raw LEFT JOIN {{geocode_streets}} USING (street_name)
