-- The months in a trimmed remaining lease; null for any other text.
CASE WHEN regexp_full_match(lower($1), '[0-9]{1,3}( years?( [0-9]{1,3} months?)?)?')
     THEN 12 * TRY_CAST(split_part($1, ' ', 1) AS INT)
          + coalesce(TRY_CAST(split_part($1, ' ', 3) AS INT), 0) END
