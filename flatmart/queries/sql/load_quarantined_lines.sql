SELECT file_id::TEXT AS file_name, line_no, line AS line_text,
       CASE WHEN regexp_matches(line, '[\r\n]') THEN 'line_break'
            WHEN fields IS NULL THEN 'broken_quoting'
            ELSE 'surplus_fields' END AS fault
FROM {{download_fields}}
WHERE len(missing) = 0 AND is_data AND NOT fits
