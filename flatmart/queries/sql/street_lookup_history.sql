WITH runs AS (
    SELECT geocoded_at, row_number() OVER in_order AS run_no, lead(geocoded_at) OVER in_order AS next
    FROM (SELECT DISTINCT geocoded_at FROM lookup_runs)
    WINDOW in_order AS (ORDER BY geocoded_at)),
islands AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY street_name, latitude, longitude, geocode_status ORDER BY run_no) AS island
    FROM lookup_runs JOIN runs USING (geocoded_at))
SELECT street_name,
       row_number() OVER (PARTITION BY street_name ORDER BY min(run_no))::INTEGER AS version_no,
       latitude, longitude, geocode_status,
       min(geocoded_at) AS valid_from, last(next ORDER BY run_no) AS valid_to
FROM islands
GROUP BY street_name, latitude, longitude, geocode_status, island
