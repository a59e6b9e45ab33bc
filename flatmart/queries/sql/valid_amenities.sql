-- The amenities that have a valid point, with their kind cleaned.
SELECT * REPLACE (upper({{trimmed kind}}) AS kind) FROM amenities WHERE {{is_valid_point amenities}}
