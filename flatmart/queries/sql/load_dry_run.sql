SELECT file_id, len(missing) = 0 AS accepted,
       coalesce(array_to_string(missing, ','), '') AS missing_columns,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (len(missing) = 0 AND is_data AND fits) AS record_count,
       count(*) FILTER (len(missing) = 0 AND is_data AND NOT fits) AS quarantined_lines
FROM {{download_fields}}
GROUP BY file_id, missing
