WITH counted AS MATERIALIZED (
    SELECT town, street_name, count(*) AS row_count, count(latitude) > 0 AS located,
           regexp_replace(street_name, '[^0-9]', '', 'g') AS digits
    FROM {{stage_prices}} LEFT JOIN {{street_points}} USING (street_name)
    WHERE town <> '' AND street_name <> ''
    GROUP BY 1, 2),
-- DuckDB measures edits in bytes, so wider letters become lower-case ones, which no name contains.
wide AS (
    SELECT coalesce(string_agg(DISTINCT letter, ''), '') AS letters
    FROM (SELECT unnest(regexp_extract_all(street_name, '[^\x00-\x7F]')) AS letter FROM counted)),
names AS MATERIALIZED (
    SELECT *, translate(street_name, (FROM wide), 'abcdefghijklmnopqrstuvwxyz') AS narrow
    FROM counted),
best AS (
    SELECT u.town, u.street_name, k.street_name AS matched_street,
           if(abs(length(u.narrow) - length(k.narrow)) <= 2,
              levenshtein(u.narrow, k.narrow), NULL)::INT AS edit_distance
    FROM names u JOIN names k USING (town, digits)
    WHERE k.located AND NOT u.located AND edit_distance <= 2
    QUALIFY row_number() OVER (PARTITION BY u.town, u.street_name
                               ORDER BY edit_distance, k.row_count DESC, k.street_name) = 1)
SELECT town, street_name, row_count, matched_street, edit_distance
FROM names LEFT JOIN best USING (town, street_name)
WHERE NOT located
