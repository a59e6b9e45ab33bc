SELECT (row_number() OVER (ORDER BY street_name))::INT AS street_rank, * EXCLUDE (geocoded_at)
FROM {{geocode_streets}}
QUALIFY street_rank <= 10
