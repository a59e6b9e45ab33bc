"""Predefined queries: each takes a SparkSession and an input directory, and returns a DataFrame.

Queries call the library with the parameters in `settings`. A query that wraps a job runs the real
job in a scratch warehouse and returns its stored output. The `sql` directory holds the equivalent
DuckDB SQL for each query that has an exact result.
"""
