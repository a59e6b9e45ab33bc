-- The field of a line under a header name; null if it is absent or stands for a missing value.
CASE WHEN fields[list_position(header, '$1')]
          NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
     THEN fields[list_position(header, '$1')] END
