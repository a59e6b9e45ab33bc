-- The first day of a month written as year, hyphen and month; null for any other text.
CASE WHEN regexp_full_match({{trimmed $1}}, '[0-9]{4}-(0?[1-9]|1[0-2])')
      AND NOT starts_with({{trimmed $1}}, '0000')
     THEN CAST({{trimmed $1}} || '-01' AS DATE) END
