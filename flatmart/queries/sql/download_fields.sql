-- Every line split into fields (null if it is malformed), beside the header of its file.
WITH lines AS (
    SELECT file_id, line_no, max(fetched_at) OVER file AS arrived_at,
           line_no = min(line_no) OVER file AS is_header,
           if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line
    FROM download_lines
    WINDOW file AS (PARTITION BY file_id)),
split AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"\r\n]|"")*"|[^",\r\n]*)', 1) AS pieces,
           CASE WHEN array_to_string(pieces, ',') = line
                THEN [if(p LIKE '"%', replace(p[2:-2], '""', '"'), p) FOR p IN pieces] END AS fields
    FROM lines)
SELECT l.*, h.fields AS header,
       list_sort([c FOR c IN {{source_columns}} IF list_position(h.fields, c) IS NULL]) AS missing,
       NOT l.is_header AND l.line <> '' AS is_data,
       coalesce(len(l.fields) <= len(h.fields), false) AS fits
FROM split l JOIN split h ON l.file_id = h.file_id AND h.is_header
