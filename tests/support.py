"""Test helpers for building inputs, running SQL over Parquet tables and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flatmart import schemas

INGESTED_AT = datetime(2024, 2, 3, 4, 5, 6, 789012, tzinfo=UTC)
HEADER = ",".join(schemas.SOURCE_COLUMNS)

_DEFAULT_SALE = {
    "month": "2024-01",
    "town": "ALDERBY",
    "flat_type": "4 ROOM",
    "block": "12",
    "street_name": "MILL RD",
    "storey_range": "04 TO 06",
    "floor_area_sqm": "100",
    "flat_model": "Classic",
    "lease_commence_date": "1990",
    "remaining_lease": "65 years",
    "resale_price": "400000",
    "ingested_at": INGESTED_AT,
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory containing the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_sale(**overrides) -> dict:
    """Build a raw sale row from valid defaults with `overrides` applied."""
    return _DEFAULT_SALE | overrides


def make_csv_line(**overrides) -> str:
    """Build a sale as a CSV line. Values are not quoted or escaped."""
    row = make_sale(**overrides)
    return ",".join(row[column] for column in schemas.SOURCE_COLUMNS)


def make_lookup_row(
    street_name: str, latitude=1.0, longitude=2.0, status="OK", geocoded_at=INGESTED_AT
) -> tuple:
    """Build a row for the street lookup table."""
    return street_name, latitude, longitude, status, geocoded_at


def make_download_lines(*files: Sequence[str]) -> list[tuple]:
    """Build `download_lines` rows from lists of lines, numbering files and lines from 1."""
    return [
        (file_id, line_no, line, INGESTED_AT)
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str = schemas.RAW
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by a key that ignores small floating-point differences."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    rows = rows.to_pylist() if isinstance(rows, pa.Table) else rows

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            repr(None if isinstance(value, float) else str(value)) for value in row
        ]
        return non_float_key, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    tuples = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within `tolerance`."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(rows: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    actual = rows.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def executed_plan(rows: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def partition_sizes(rows: DataFrame) -> list[int]:
    counts_df = rows.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    return [row["count"] for row in counts_df.collect()]


def snapshot_files(directory: str) -> dict[Path, bytes]:
    """Map every file under a directory to its contents, so tests can detect changes."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_arguments, **_options):
    raise SimulatedCrash
