SELECT timezone('UTC', ingested_at)::DATE AS ingest_date, count(*) AS raw_rows,
       count(*) FILTER (NOT staged) AS dropped_rows,
       count(*) FILTER (staged AND (town IS NULL OR flat_type IS NULL OR street_name IS NULL
                                    OR floor_area_sqm IS NULL OR resale_price IS NULL)) AS null_rows,
       count(*) FILTER (staged AND NOT {{is_accepted_type flat_type}}) AS bad_type_rows
FROM (SELECT *, month IS NOT NULL AND raw.resale_price IS NOT NULL AS staged FROM {{cleaned_rows}})
GROUP BY 1
