SELECT street_name, lookup_rows, count(month) AS staged_rows,
       staged_rows * (lookup_rows - 1) AS extra_rows
FROM (SELECT street_name, count(street_name) AS lookup_rows FROM {{stage_locations}} GROUP BY 1)
LEFT JOIN {{stage_prices}} USING (street_name)
WHERE lookup_rows > 1
GROUP BY 1, 2
