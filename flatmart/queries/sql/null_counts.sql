-- The number of nulls in every column of a model.
SELECT '$1' AS model, column_name, 'not_null' AS test, failures
FROM (SELECT count(*) - count(COLUMNS(*)) FROM {{$1}})
UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
