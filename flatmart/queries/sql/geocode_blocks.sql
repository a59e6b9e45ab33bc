WITH blocks AS (
    SELECT street_name, upper(block) AS block, count(*) AS row_count
    FROM {{stage_prices}}
    WHERE street_name <> '' AND block <> ''
    GROUP BY 1, 2),
addresses AS (
    SELECT upper({{trimmed street_name}}) AS street_name, upper({{trimmed block}}) AS block,
           arg_min(latitude, point_id) AS latitude, arg_min(longitude, point_id) AS longitude
    FROM gazetteer
    WHERE {{is_valid_point gazetteer}}
    GROUP BY 1, 2)
SELECT blocks.*, coalesce(a.latitude, s.latitude) AS latitude,
       coalesce(a.longitude, s.longitude) AS longitude,
       CASE WHEN a.latitude IS NOT NULL THEN 'block' WHEN s.latitude IS NOT NULL THEN 'street'
            ELSE 'none' END AS match_level
FROM blocks
LEFT JOIN addresses a USING (street_name, block)
LEFT JOIN {{street_points}} s USING (street_name)
