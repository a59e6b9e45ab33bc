-- The usable sales with their calendar year.
SELECT *, year(month)::INT AS sale_year FROM {{sale_features}}
