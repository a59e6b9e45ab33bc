"""Estimate flat values from recent comparable sales: same street and flat type, similar floor area.

Most streets have only a few sales per flat type each year, so a window over prior sales is enough.
On a high-volume street that window would be quadratic and run in a single task. Those sales are
instead pre-aggregated by month and floor area, and valued with the `operators.quantiles` steps,
using a range join binned by time and area to distribute the work.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.calendar import month_number
from flatmart.functions.text import has_text
from flatmart.models.features import SALE_COLUMNS
from flatmart.operators import quantiles
from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize

_MARKET_KEYS = ("street_name", "flat_type")
_SUBJECT_KEYS = (*_MARKET_KEYS, "period", "floor_area_sqm")
_MONTHS_PER_BUCKET = 4


@dataclass(frozen=True)
class ComparableCriteria:
    """Lookback window, floor area tolerance, and high-volume threshold per street and flat type."""

    months: int = 12
    area_sqm: float = 5.0
    busy_above: int = 500


def estimate_sale_values(
    sales: DataFrame, criteria: ComparableCriteria = ComparableCriteria()
) -> DataFrame:
    """Count each sale's comparables and estimate its price from their median price per sqm."""
    sales = materialize(
        sales.select(
            *SALE_COLUMNS, "price_per_sqm", month_number("month").alias("period")
        )
    )
    market_counts = sales.filter(has_text("street_name")).groupBy(*_MARKET_KEYS).count()
    high_volume_markets = materialize(
        market_counts.filter(F.col("count") > criteria.busy_above)
    )
    joined = join_lookup(sales, high_volume_markets, _MARKET_KEYS)
    is_high_volume = F.col("count").isNotNull()
    is_missing_street = F.expr("coalesce(street_name, '') = ''")

    low_volume_sales = joined.filter(~is_high_volume & ~is_missing_street).drop("count")
    other_sales = joined.filter(is_high_volume | is_missing_street).drop("count")
    medians = _compute_high_volume_medians(joined.filter(is_high_volume), criteria)
    estimates = _estimate_low_volume_values(low_volume_sales, criteria).unionByName(
        join_lookup(other_sales, medians, _SUBJECT_KEYS)
    )
    return estimates.selectExpr(
        *SALE_COLUMNS,
        "coalesce(comparables, 0L) AS comparable_count",
        "floor_area_sqm * median AS estimated_price",
    )


def _estimate_low_volume_values(
    sales: DataFrame, criteria: ComparableCriteria
) -> DataFrame:
    """Compute comparable medians over a window; arrays hold at most `criteria.busy_above` sales."""
    lookback_window = (
        Window.partitionBy(*_MARKET_KEYS)
        .orderBy("period")
        .rangeBetween(-criteria.months, -1)
    )
    prior_sales = F.collect_list(F.struct("floor_area_sqm", "price_per_sqm")).over(
        lookback_window
    )
    area_filter = (
        f"sale -> abs(sale.floor_area_sqm - floor_area_sqm) <= {criteria.area_sqm}"
    )
    return (
        sales.withColumn("earlier", prior_sales)
        .withColumn(
            "prices",
            F.expr(f"sort_array(filter(earlier, {area_filter}).price_per_sqm)"),
        )
        .selectExpr(
            *sales.columns,
            "bigint(array_size(prices)) AS comparables",
            "get(prices, (array_size(prices) - 1) >> 1) AS median",
        )
    )


def _compute_high_volume_medians(
    sales: DataFrame, criteria: ComparableCriteria
) -> DataFrame:
    """Return the `comparables` count and `median` for each market, month and area with sales."""
    fractions = {"median": quantiles.MEDIAN}
    aggregations = {"row_count": "sum"}
    total_count = F.sum("copies").alias("copies")
    value_counts = materialize(
        sales.groupBy(*_SUBJECT_KEYS, F.col("price_per_sqm").alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "bucket", quantiles.log_bucket("value", quantiles.buckets_per_e_fold(sales))
        )
    )
    bucket_counts = value_counts.groupBy(*_SUBJECT_KEYS, "bucket").agg(total_count)
    histogram = (
        _join_comparables(
            value_counts.select(*_SUBJECT_KEYS).distinct(), bucket_counts, criteria
        )
        .groupBy(*_SUBJECT_KEYS, "bucket")
        .agg(F.sum("copies").alias("row_count"))
    )
    targets = quantiles.target_buckets(
        histogram, _SUBJECT_KEYS, fractions, aggregations
    )
    candidates = (
        _join_comparables(
            targets.select("*", "target.*"), value_counts, criteria, "bucket"
        )
        .groupBy(*targets.columns, "value")
        .agg(total_count)
    )
    medians = quantiles.select_quantile_values(candidates, fractions, aggregations)
    return medians.selectExpr(*_SUBJECT_KEYS, "row_count AS comparables", "median")


def _join_comparables(
    subjects: DataFrame,
    sales: DataFrame,
    criteria: ComparableCriteria,
    *extra_join_keys: str,
) -> DataFrame:
    """Range join by bin: each subject has one bin; sales are replicated to bins they can match."""
    period = F.col("period")
    area = F.col("floor_area_sqm")
    tolerance = criteria.area_sqm + 1e-6

    def to_time_bin(month: Column) -> Column:
        return F.floor(month / _MONTHS_PER_BUCKET)

    def to_area_bin(area_sqm: Column) -> Column:
        return F.floor(area_sqm / max(criteria.area_sqm, 1.0))

    time_bins = F.sequence(
        to_time_bin(period + 1), to_time_bin(period + criteria.months)
    )
    replicated_sales = (
        sales.withColumn("season", F.explode(time_bins))
        .withColumn(
            "size",
            F.explode(
                F.sequence(to_area_bin(area - tolerance), to_area_bin(area + tolerance))
            ),
        )
        .withColumnsRenamed({"period": "sold_period", "floor_area_sqm": "sold_area"})
    )
    binned_subjects = subjects.withColumns(
        {"season": to_time_bin(period), "size": to_area_bin(area)}
    )
    return (
        join_lookup(
            replicated_sales,
            binned_subjects,
            [*_MARKET_KEYS, *extra_join_keys, "season", "size"],
            "inner",
        )
        .filter(F.col("sold_period").between(period - criteria.months, period - 1))
        .filter(F.abs(F.col("sold_area") - area) <= criteria.area_sqm)
    )
