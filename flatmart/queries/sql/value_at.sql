-- Aggregate: of n non-null values in ascending order, the one at ceil(n * numerator / denominator).
list_sort(list($1) FILTER ($1 IS NOT NULL))[(count($1) * $2 + $3 - 1) // $3]
