"""Audit reports for diagnosing test failures and inspecting ingested data."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.calendar import month_number, utc_day
from flatmart.functions.text import trim_space
from flatmart.models.changes import counted_first_loads, find_reload_candidates
from flatmart.models.marts import with_quarter
from flatmart.models.staging import clean_column, is_staged, stage_prices
from flatmart.quality.suite import (
    ACCEPTED_FLAT_TYPES,
    is_unaccepted_value,
    find_duplicate_values,
)
from flatmart.schemas import SOURCE_COLUMNS

# A load is expected to contain the previous month's data; anything older is late-arriving.
LATE_AFTER_MONTHS = 1


def find_duplicate_streets(prices: DataFrame, locations: DataFrame) -> DataFrame:
    """Find streets with multiple staged locations and their monthly mart fan-out (`extra_rows`)."""
    duplicates = find_duplicate_values(locations, "street_name").withColumnRenamed(
        "count", "lookup_rows"
    )
    sale_counts = prices.groupBy("street_name").agg(F.count("*").alias("staged_rows"))
    joined = duplicates.join(sale_counts, "street_name", "left").fillna(0)
    return joined.selectExpr("*", "staged_rows * (lookup_rows - 1) AS extra_rows")


def find_unknown_flat_types(prices: DataFrame) -> DataFrame:
    """Return flat types outside the accepted list, with their row counts and month ranges."""
    unknown = prices.filter(is_unaccepted_value("flat_type", ACCEPTED_FLAT_TYPES))
    return unknown.groupBy("flat_type").agg(
        F.count("*").alias("row_count"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def reconcile(
    cleaned_df: DataFrame, trends_mart: DataFrame, monthly_mart: DataFrame
) -> DataFrame:
    """Count rows per layer and quarter, and check that both marts match the staged count.

    Raw rows without a parseable month are grouped under a null quarter.
    """
    staged_flag = is_staged().cast("long").alias("staged_rows")
    layers = [
        with_quarter(cleaned_df).select(
            "quarter", F.lit(1).alias("raw_rows"), staged_flag
        ),
        trends_mart.selectExpr("quarter", "transaction_count AS trend_rows"),
        with_quarter(monthly_mart).selectExpr(
            "quarter", "transaction_count AS monthly_rows"
        ),
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), layers)
    sum_exprs = [F.sum(column).alias(column) for column in unioned.columns[1:]]
    quarterly_counts = unioned.groupBy("quarter").agg(*sum_exprs).fillna(0)
    return quarterly_counts.selectExpr(
        "quarter",
        "raw_rows",
        "staged_rows",
        "raw_rows - staged_rows AS dropped_rows",
        "trend_rows",
        "monthly_rows",
        "trend_rows = staged_rows AND monthly_rows = staged_rows AS balanced",
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each source column: null, blank, padded and distinct counts, max length and mode."""
    unpivoted = raw.unpivot([], list(SOURCE_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    mode_expr = "min(struct(-count, value)) FILTER (WHERE value IS NOT NULL)"
    profile = (
        value_counts.withColumn("trimmed", trim_space(F.col("value")))
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(if(trimmed = '', count, 0)) AS blank_count"),
            F.expr("sum(if(trimmed != value, count, 0)) AS padded_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(f"({mode_expr}).value AS top_value"),
            F.expr("max(if(value IS NULL, 0, count)) AS top_count"),
        )
    )
    all_columns = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(SOURCE_COLUMNS))).alias("column_name")
    )
    count_columns = [column for column in profile.columns if column.endswith("_count")]
    return all_columns.join(profile, "column_name", "left").fillna(0, count_columns)


def _ingestion_lag_months() -> Column:
    return month_number(utc_day("ingested_at")) - month_number("month")


def audit_loads(raw: DataFrame) -> DataFrame:
    """Summarise each load: month range, late-arriving rows and duplicates of earlier loads."""
    load_stats = (
        raw.withColumn("month", clean_column("month"))
        .groupBy("ingested_at")
        .agg(
            F.count("*").alias("row_count"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count_if(_ingestion_lag_months() > LATE_AFTER_MONTHS).alias("late_rows"),
        )
    )
    reload_candidates = find_reload_candidates(raw)
    first_load_offsets = counted_first_loads(reload_candidates).selectExpr(
        "ingested_at", "-copies AS copies"
    )
    reload_counts = (
        reload_candidates.selectExpr("ingested_at", "1L AS copies")
        .unionByName(first_load_offsets)
        .groupBy("ingested_at")
        .agg(F.sum("copies").alias("reloads"))
    )
    audit = load_stats.join(reload_counts, "ingested_at", "left").selectExpr(
        *load_stats.columns,
        "if(ingested_at IS NULL, row_count, coalesce(reloads, 0)) AS reloaded_rows",
    )
    return audit.withColumn("is_rerun", F.expr("reloaded_rows = row_count"))


def compute_reporting_delays(raw: DataFrame) -> DataFrame:
    """Count sales by year and first-load lag (`delay_months`), with the year's cumulative share."""
    sales = stage_prices(counted_first_loads(raw))
    counts = sales.groupBy(
        F.year("month").alias("sale_year"),
        _ingestion_lag_months().alias("delay_months"),
    ).agg(F.sum("copies").alias("sale_count"))
    year_window = Window.partitionBy("sale_year")
    total_sales = F.sum("sale_count")
    cumulative_sales = total_sales.over(year_window.orderBy("delay_months"))
    return counts.withColumn(
        "share_known", cumulative_sales / total_sales.over(year_window)
    )
