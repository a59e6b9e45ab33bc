"""Forecast the quarterly median price per town and flat type.

Individual series are too noisy to estimate a trend, so a pooled trend is fitted across all series.
Only the level is estimated per series, as an exponentially weighted mean of its trend-adjusted log
medians. The defaults performed best in backtests on 2021 to 2024.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.calendar import month_number
from flatmart.models.marts import QUARTER_GRAIN, SERIES_KEYS

HORIZON_QUARTERS = 4
MIN_HISTORY_QUARTERS = 8
TREND_QUARTERS = 8
# The level weights each quarter by transaction_count * DECAY ** age, with age in quarters.
DECAY = 0.7


def market_growth(
    history_df: DataFrame, lookback_quarters: int = TREND_QUARTERS
) -> float:
    """Estimate the recent within-series slope of `log_price` on `time`, weighted by sales count."""
    window = Window.partitionBy(*SERIES_KEYS)
    weight = F.col("transaction_count")
    centred_df = history_df.filter(F.col("time") >= -lookback_quarters).withColumns(
        {
            name: F.col(name)
            - F.sum(F.col(name) * weight).over(window) / F.sum(weight).over(window)
            for name in ("time", "log_price")
        }
    )
    time = F.col("time")
    log_price = F.col("log_price")
    slope = F.try_divide(F.sum(weight * time * log_price), F.sum(weight * time * time))
    return centred_df.agg(slope).first()[0] or 0.0


def forecast_medians(
    trends_df: DataFrame,
    first_quarter: date,
    horizon: int = HORIZON_QUARTERS,
    min_history: int = MIN_HISTORY_QUARTERS,
) -> DataFrame:
    """Forecast `horizon` quarters from the rows of the trends mart before `first_quarter`.

    Each row also includes the last observed median and, where available, the actual median.
    """
    history_df = (
        trends_df.dropna(subset=list(SERIES_KEYS))
        .filter((F.col("quarter") < first_quarter) & (F.col("median_resale_price") > 0))
        .withColumn(
            "time", (month_number("quarter") - month_number(F.lit(first_quarter))) / 3
        )
        .withColumn("log_price", F.ln("median_resale_price"))
    )
    growth = market_growth(history_df)
    age = F.max("time").over(Window.partitionBy(*SERIES_KEYS)) - F.col("time")
    detrended_log_price = F.col("log_price") - growth * F.col("time")
    levels_df = (
        history_df.withColumn("weight", F.col("transaction_count") * F.pow(DECAY, age))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("quarters"),
            F.max_by("median_resale_price", "quarter").alias("last_median"),
            (F.sum(F.col("weight") * detrended_log_price) / F.sum("weight")).alias(
                "level"
            ),
        )
        .filter(F.col("quarters") >= min_history)
    )
    forecast_df = levels_df.selectExpr(
        "*", f"explode(sequence(0, {horizon - 1})) AS time"
    ).withColumns(
        {
            "quarter": F.add_months(F.lit(first_quarter), 3 * F.col("time")),
            "forecast_median": F.exp(F.col("level") + growth * F.col("time")),
        }
    )
    actuals_df = trends_df.selectExpr(
        *QUARTER_GRAIN, "median_resale_price AS actual_median"
    )
    return forecast_df.join(actuals_df, list(QUARTER_GRAIN), "left").select(
        *SERIES_KEYS, "quarter", "last_median", "actual_median", "forecast_median"
    )
