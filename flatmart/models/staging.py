"""Staging models that convert raw strings to cleaned, typed rows."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.functions.text import (
    clean_name,
    parse_integer,
    parse_month,
    parse_number,
    trim_space,
)
from flatmart.operators.reuse import compute_once
from flatmart.schemas import CLEANED_ROWS, MART_INPUT, OK, SOURCE_COLUMNS

CLEANERS = {
    "month": parse_month,
    "town": clean_name,
    "flat_type": clean_name,
    "block": trim_space,
    "street_name": clean_name,
    "storey_range": trim_space,
    "floor_area_sqm": parse_number,
    "flat_model": clean_name,
    "lease_commence_date": parse_integer,
    "remaining_lease": trim_space,
    "resale_price": parse_number,
}


@cache
def clean_column(column: str) -> Column:
    """Return the cleaning expression for a raw column."""
    return CLEANERS[column](F.col(column))


def is_unparseable(column: str) -> Column:
    """True where a raw column is non-null but cannot be parsed."""
    return F.col(column).isNotNull() & clean_column(column).isNull()


def is_dropped() -> Column:
    """True for the raw rows that `stage_prices` filters out."""
    return F.col("resale_price").isNull() | clean_column("month").isNull()


def stage_prices(raw_df: DataFrame, filtered_on: Sequence[str] = ()) -> DataFrame:
    """Clean and cast the raw transactions that have a valid month and a non-null raw price.

    A row with an unparseable price is kept with a null price, as it still counts as a transaction.
    `filtered_on` lists columns that the caller will filter on, so that they are cleaned only once.
    """
    cleaned_columns = {
        column: clean_column(column) for column in CLEANERS if column in raw_df.columns
    }
    staged = raw_df.filter("resale_price IS NOT NULL").withColumns(cleaned_columns)
    return compute_once(staged, ["month", *filtered_on]).filter("month IS NOT NULL")


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Project every raw row to the cleaned mart columns and lineage metadata that builds need.

    The result is stored by month, so cleaning runs once for all marts. It also identifies which
    loads may contain a record.
    """
    lineage_columns = {
        "has_month": F.isnotnull("month"),
        "has_price": F.isnotnull("resale_price"),
        "record_hash": F.xxhash64(*SOURCE_COLUMNS),
    }
    cleaned_columns = {column: clean_column(column) for column in MART_INPUT.names}
    return (
        raw_df.withColumns(lineage_columns)
        .withColumns(cleaned_columns)
        .select(*CLEANED_ROWS.names)
    )


def is_staged() -> Column:
    """True for the rows of `clean_rows` that `stage_prices` keeps."""
    return F.isnotnull("month") & F.col("has_price")


def select_staged_prices(cleaned_df: DataFrame) -> DataFrame:
    """Filter `clean_rows` output to the rows `stage_prices` returns, with fewer columns."""
    return cleaned_df.filter(is_staged()).select(*MART_INPUT.names, "ingested_at")


def find_invalid_month_rows(cleaned_df: DataFrame) -> DataFrame:
    """Return the rows of `clean_rows` that would be staged if their month could be parsed."""
    return cleaned_df.filter("month IS NULL AND has_month AND has_price")


def stage_locations(lookup: DataFrame) -> DataFrame:
    """Return the successfully geocoded streets with normalised names.

    Raw spellings that normalise to the same name are not deduplicated; the `unique` test reports
    them.
    """
    geocoded = lookup.filter(F.col("geocode_status") == OK)
    return geocoded.withColumn("street_name", clean_column("street_name"))


def faulty_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that staging drops or partly nulls, adding `faults` and `dropped`."""
    checks = {
        "month_null": F.col("month").isNull(),
        "month_unreadable": is_unparseable("month"),
        "price_null": F.col("resale_price").isNull(),
        "price_unreadable": is_unparseable("resale_price"),
        "area_unreadable": is_unparseable("floor_area_sqm"),
        "lease_year_unreadable": is_unparseable("lease_commence_date"),
    }
    return filter_failed_checks(raw_df, checks, "faults").withColumn(
        "dropped", is_dropped()
    )


def filter_failed_checks(
    df: DataFrame, checks: Mapping[str, Column], column: str
) -> DataFrame:
    """Return the rows that fail any check, listing all failed checks in `column`.

    `checks` maps each check name to a condition that is true on failure.
    """
    failed_checks = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in checks.items()]
    )
    return compute_once(df.withColumn(column, failed_checks), [column]).filter(
        F.col(column) != ""
    )
