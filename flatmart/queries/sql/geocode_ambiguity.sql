WITH entries AS (
    SELECT response_id, street_name, unnest(results) AS entry,
           generate_subscripts(results, 1) AS place
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.results[*]') AS results
          FROM geocode_responses
          WHERE http_status = 200)),
hits AS (
    SELECT *, first(h) OVER (PARTITION BY response_id ORDER BY place) AS first_hit
    FROM (SELECT *, {{hit_point entry}}[1] AS latitude, {{hit_point entry}}[2] AS longitude
          FROM entries) h
    WHERE {{is_valid_point h}})
SELECT response_id, street_name, count(*) AS hit_count,
       max({{distance_m first_hit hits}}) AS spread_m, spread_m > 1000 AS ambiguous
FROM hits
GROUP BY 1, 2
HAVING hit_count >= 2
