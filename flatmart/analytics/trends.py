"""Gap-filled, smoothed and record-high price series that are easier to interpret than the marts.

Window functions here run over one row per month or quarter of a series, never over individual sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.calendar import month_number, month_from_number
from flatmart.functions.numeric import percent_change
from flatmart.models.marts import SERIES_KEYS
from flatmart.operators.quantiles import (
    LOWER_QUARTILE,
    MEDIAN,
    UPPER_QUARTILE,
    trailing_quantiles,
)

TRAILING_MONTHS = 12


def calendar_trends(trends: DataFrame) -> DataFrame:
    """Fill in missing quarters and compute quarter-over-quarter and year-over-year changes."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("quarter")
    months_to_next = month_number(F.lead("quarter").over(series_window)) - month_number(
        "quarter"
    )
    gap_filled = (
        trends.withColumn("span", F.coalesce(months_to_next, F.lit(3)))
        .selectExpr("*", "explode(sequence(0, span - 3, 3)) AS months_later")
        .selectExpr(
            "add_months(quarter, months_later) AS quarter",
            *SERIES_KEYS,
            "if(months_later = 0, transaction_count, 0) AS transaction_count",
            "if(months_later = 0, median_resale_price, NULL) AS median_resale_price",
        )
    )
    median = F.col("median_resale_price")
    return gap_filled.withColumns(
        {
            "carried_median": F.last(median, ignorenulls=True).over(series_window),
            "qoq_change_pct": percent_change(
                median, F.lag(median, 1).over(series_window)
            ),
            "yoy_change_pct": percent_change(
                median, F.lag(median, 4).over(series_window)
            ),
        }
    )


def trailing_quartiles(sales: DataFrame, months: int = TRAILING_MONTHS) -> DataFrame:
    """Return price quartiles over the trailing `months` for each series and month with sales."""
    fractions = {
        "q1_price": LOWER_QUARTILE,
        "median_price": MEDIAN,
        "q3_price": UPPER_QUARTILE,
    }
    sales_with_period = sales.withColumn("period", month_number("month"))
    quartiles = trailing_quantiles(
        sales_with_period, SERIES_KEYS, months, "resale_price", fractions
    )
    trailing_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("period").rangeBetween(1 - months, 0)
    )
    return quartiles.filter("latest_count > 0").select(
        month_from_number("period").alias("month"),
        *SERIES_KEYS,
        F.expr("row_count AS sale_count"),
        F.count("*").over(trailing_window).alias("active_months"),
        *fractions,
    )


def record_high_prices(sales: DataFrame) -> DataFrame:
    """Return the months in which a series reached a new record-high price.

    A sale that is not a record high can never become one, so the result can be updated
    incrementally from the previous record highs and the new sales alone.
    """
    monthly_highs = sales.groupBy(*SERIES_KEYS, "month").agg(
        F.max("resale_price").alias("record_price")
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    with_previous = monthly_highs.withColumn(
        "previous_record", F.max("record_price").over(preceding_window)
    )
    return with_previous.filter(
        "previous_record IS NULL OR record_price > previous_record"
    )
