"""The three marts: monthly statistics, affordability and quarterly trends.

Every metric except the median is a ratio of two sums, so staged rows are first converted to
*measures*: a price, a weight and additive columns. Measures can be aggregated in any order and at
any grain, which lets a single scan compute both means and exact medians. The streaming job also
stores its state in this form.

Medians are exact unless an `accuracy` is given; see `operators.quantiles.approx_quantiles`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatmart import schemas
from flatmart.functions.calendar import month_number, quarter_start, utc_now
from flatmart.functions.numeric import percent_change, stable_round
from flatmart.operators.joins import (
    Lookup,
    is_broadcastable,
    join_materialized_lookup,
    materialize_for_broadcast,
)
from flatmart.operators.quantiles import (
    MEDIAN,
    Sums,
    exact_quantiles,
    approx_quantiles,
    trailing_quantiles,
)
from flatmart.operators.sizes import (
    fits_one_task,
    repartition_by_range,
    estimate_sort_partitions,
)

SERIES_KEYS = ("town", "flat_type")
MONTH_GRAIN = ("month", *SERIES_KEYS)
QUARTER_GRAIN = ("quarter", *SERIES_KEYS)

AFFORDABILITY_MONTHS = 24
DEFAULT_MEDIAN_ACCURACY = 1_000

_UNIT_PRICE = "try_divide(resale_price, floor_area_sqm)"
_PRICE_SUMS = {"price_total": "resale_price"}
_AREA_SUMS = _PRICE_SUMS | {
    "area_total": "floor_area_sqm",
    "area_count": "if(floor_area_sqm IS NULL, 0, 1L)",
    "unit_price_total": _UNIT_PRICE,
    "unit_price_count": f"if({_UNIT_PRICE} IS NULL, 0, 1L)",
}
_COORDINATE_SUMS = (
    "latitude_total",
    "latitude_count",
    "longitude_total",
    "longitude_count",
)
_WEIGHT = "coalesce(matches, 1)"
_WEIGHTED_SUMS = {name: f"{expr} * weight" for name, expr in _AREA_SUMS.items()}
_GEOCODED_SUMS = _WEIGHTED_SUMS | {name: name for name in _COORDINATE_SUMS}
_JOINED_SUMS = _GEOCODED_SUMS | {
    name: f"{expr} * {_WEIGHT}" for name, expr in _AREA_SUMS.items()
}
MONTHLY_SUMS = tuple(_GEOCODED_SUMS)
_MEDIAN = {"median": MEDIAN}


def _totals(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sums,
    accuracy: int | None,
    weight: str | None = None,
    lookup: Lookup | None = None,
    **planning_hints: DataFrame,
) -> DataFrame:
    options = {"weight": weight, "sums": sums, "related": SERIES_KEYS, "lookup": lookup}
    if accuracy is None:
        return exact_quantiles(
            df, keys, "resale_price", _MEDIAN, **options, **planning_hints
        )
    return approx_quantiles(df, keys, "resale_price", _MEDIAN, accuracy, **options)


def _mean(measure: str) -> Column:
    return F.expr(f"try_divide({measure}_total, {measure}_count)")


def _price_metrics() -> dict[str, Column]:
    return {
        "transaction_count": F.col("row_count"),
        "avg_resale_price": stable_round(F.try_divide("price_total", "value_count")),
        "median_resale_price": stable_round("median"),
    }


def _area_metrics() -> dict[str, Column]:
    return {
        "avg_floor_area_sqm": stable_round(_mean("area"), 1),
        "avg_price_per_sqm": stable_round(_mean("unit_price")),
    }


def _build_street_lookup(locations: DataFrame) -> Lookup:
    streets = locations.groupBy("street_name").agg(
        F.expr("count(*) AS matches"),
        *[F.expr(f"sum({axis}) AS {axis}_total") for axis in schemas.POINT.names],
        *[F.expr(f"count({axis}) AS {axis}_count") for axis in schemas.POINT.names],
    )
    return Lookup(materialize_for_broadcast(streets), ["street_name"])


def enrich_with_locations(prices: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each staged sale with its `weight` in the monthly mart and its coordinate totals.

    A sale counts once for every staged location of its street. Locations are aggregated per street
    before the join, so multiple matches increase the weight instead of causing join fan-out.
    """
    return _join_street_lookup(
        prices.select(*schemas.MART_INPUT.names), _build_street_lookup(locations)
    )


def _join_street_lookup(sales: DataFrame, streets: Lookup) -> DataFrame:
    return join_materialized_lookup(
        sales, *streets, tasks=estimate_sort_partitions(sales)
    ).selectExpr(
        *MONTH_GRAIN,
        "resale_price",
        "floor_area_sqm",
        f"{_WEIGHT} AS weight",
        *_COORDINATE_SUMS,
    )


def to_monthly_measures(enriched_sales: DataFrame) -> DataFrame:
    """Convert the output of `enrich_with_locations` to per-sale measures for the monthly mart."""
    sum_exprs = [f"{expr} AS {name}" for name, expr in _GEOCODED_SUMS.items()]
    return enriched_sales.selectExpr(*MONTH_GRAIN, "resale_price", "weight", *sum_exprs)


def build_monthly_measures(prices: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the monthly mart's measures for each staged sale."""
    return to_monthly_measures(enrich_with_locations(prices, locations))


def _compute_monthly_metrics(totals: DataFrame) -> DataFrame:
    mean_coordinates = {axis: _mean(axis) for axis in schemas.POINT.names}
    metrics = totals.withColumns(_price_metrics() | _area_metrics() | mean_coordinates)
    return metrics.select(*schemas.MART_BY_MONTH.names)


def aggregate_monthly_measures(
    measures: DataFrame, accuracy: int | None = None, **planning_hints: DataFrame
) -> DataFrame:
    """Build the monthly mart from `build_monthly_measures` output or its partial sums per price.

    `planning_hints` accepts the `like` and `source` arguments of `exact_quantiles`.
    """
    totals = _totals(
        measures, MONTH_GRAIN, MONTHLY_SUMS, accuracy, "weight", **planning_hints
    )
    return _compute_monthly_metrics(totals)


def by_month(
    prices: DataFrame, locations: DataFrame, accuracy: int | None = None
) -> DataFrame:
    """Compute sale count, prices, floor area and mean coordinates per month, town and flat type."""
    sales = prices.select(*schemas.MART_INPUT.names)
    streets = _build_street_lookup(locations)
    if (
        accuracy is not None
        and is_broadcastable(streets.rows)
        and not fits_one_task(prices)
    ):
        # Groups may span all input partitions. Repartition so every task doesn't emit a sketch of each.
        enriched_sales = repartition_by_range(
            _join_street_lookup(sales, streets), *SERIES_KEYS, F.spark_partition_id()
        )
        return _compute_monthly_metrics(
            _totals(enriched_sales, MONTH_GRAIN, _GEOCODED_SUMS, accuracy, "weight")
        )
    return _compute_monthly_metrics(
        _totals(sales, MONTH_GRAIN, _JOINED_SUMS, accuracy, _WEIGHT, streets)
    )


def _compute_affordability_metrics(totals: DataFrame) -> DataFrame:
    """Add the metrics, deriving the index from the rounded values so readers can reproduce it."""
    affordability_index = stable_round(
        F.try_divide("median_resale_price", "avg_floor_area_sqm")
    )
    metrics = totals.withColumns(_price_metrics() | _area_metrics())
    return metrics.withColumn("affordability_index", affordability_index)


def affordability(
    prices: DataFrame,
    as_of: date | None = None,
    months: int = AFFORDABILITY_MONTHS,
    accuracy: int | None = None,
) -> DataFrame:
    """Compute recent prices, floor area and the affordability index by town and flat type.

    The index is the median price divided by the mean floor area. The lookback window starts
    `months` before the month of `as_of` (default: today in UTC) and has no upper bound.
    """
    current_month = (as_of or utc_now().date()).replace(day=1)
    recent_prices = prices.filter(
        F.col("month") >= F.add_months(F.lit(current_month), -months)
    )
    totals = _totals(recent_prices, SERIES_KEYS, _AREA_SUMS, accuracy)
    return _compute_affordability_metrics(totals).select(
        *schemas.MART_AFFORDABILITY.names
    )


def affordability_history(
    prices: DataFrame, months: int = AFFORDABILITY_MONTHS
) -> DataFrame:
    """Compute a month-end snapshot of the affordability mart for every month with sales."""
    prices = prices.withColumn("period", month_number("month"))
    totals = trailing_quantiles(
        prices, SERIES_KEYS, months + 1, "resale_price", _MEDIAN, sums=_AREA_SUMS
    )
    # Years have four digits, so there are fewer than 120,000 months to broadcast.
    months_with_sales = F.broadcast(
        prices.selectExpr("period", "month AS as_of_month").distinct()
    )
    metrics = _compute_affordability_metrics(totals.join(months_with_sales, "period"))
    return metrics.select(*schemas.AFFORDABILITY_HISTORY.names)


def with_quarter(df: DataFrame) -> DataFrame:
    """Add a `quarter` column with the first day of the quarter containing `month`."""
    return df.withColumn("quarter", quarter_start("month"))


def aggregate_quarterly_prices(
    prices: DataFrame, accuracy: int | None = None
) -> DataFrame:
    """Compute sale count, mean price and median price per quarter, town and flat type."""
    totals = _totals(with_quarter(prices), QUARTER_GRAIN, _PRICE_SUMS, accuracy)
    metrics = _price_metrics()
    return totals.withColumns(metrics).select(*QUARTER_GRAIN, *metrics)


def with_quarterly_change(quarterly_prices: DataFrame) -> DataFrame:
    """Compare each median with that of the series' previous available quarter, even across gaps."""
    prev_median = F.lag("median_resale_price").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("quarter")
    )
    change_pct = percent_change(
        F.col("median_resale_price"), F.col("prev_quarter_median")
    )
    with_prev_median = quarterly_prices.withColumn("prev_quarter_median", prev_median)
    return with_prev_median.withColumn("qoq_change_pct", stable_round(change_pct, 2))


def price_trends(prices: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Compute quarterly prices and the quarter-over-quarter change in the median."""
    return with_quarterly_change(aggregate_quarterly_prices(prices, accuracy))
