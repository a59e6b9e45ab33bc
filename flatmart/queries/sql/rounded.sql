-- A value rounded to six decimals and then to the wanted number, halves away from zero.
coalesce(CAST(round(TRY_CAST($1 AS DECIMAL(24, 6)), $2) AS DOUBLE), $1)
