-- A lookup row for each street in `searched`.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY street_name ORDER BY requested_at, response_id) AS n
    FROM geocode_responses
    QUALIFY n <= 3),
deciding AS (
    SELECT street_name,
           if((http_status < 400 OR http_status = 429) AND json_valid(body), body, NULL) AS answer
    FROM attempts
    WINDOW street AS (PARTITION BY street_name)
    QUALIFY n = coalesce(min(n) FILTER (http_status <> 429) OVER street, max(n) OVER street)),
judged AS (
    SELECT street_name, json_extract(answer, '$.results[0]') AS entry, {{hit_point entry}} AS hit,
           CASE WHEN list_count(hit) = 2 THEN 'OK'
                WHEN json_type(answer) = 'OBJECT'
                 AND coalesce(json_extract(answer, '$.results')::TEXT, 'null') IN ('null', '[]')
                THEN 'NOT_FOUND'
                ELSE 'ERROR' END AS geocode_status
    FROM searched LEFT JOIN deciding USING (street_name))
SELECT street_name, if(geocode_status = 'OK', hit[1], NULL) AS latitude,
       if(geocode_status = 'OK', hit[2], NULL) AS longitude, geocode_status,
       TIMESTAMPTZ '2026-03-05 02:00:00+00' AS geocoded_at
FROM judged
