WITH cells AS (
    SELECT column_name, value, count(value) OVER (PARTITION BY column_name, value) AS frequency
    FROM resale_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (ingested_at))))
SELECT column_name, count(frequency) - count(value) AS null_count,
       count(*) FILTER ({{trimmed value}} = '') AS blank_count,
       count(*) FILTER ({{trimmed value}} <> value) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM unnest({{source_columns}}) names(column_name) LEFT JOIN cells USING (column_name)
GROUP BY column_name
