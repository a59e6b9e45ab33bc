"""Rounding, safe arithmetic and aggregation helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Totals = Mapping[str, str]
"""Maps each column to the SQL aggregate function that merges its partial results."""


def build_aggregates(totals: Totals) -> list[Column]:
    """Build an aggregate expression for each column in `totals`, keeping the column name."""
    return [
        F.expr(f"{agg_func}({column}) AS {column}")
        for column, agg_func in totals.items()
    ]


def stable_round(value: Column | str, decimals: int = 0) -> Column:
    """Round half away from zero, with the same result regardless of partitioning.

    Summation order causes floating-point error in a mean, so an exact half could round either way.
    Rounding to six decimals first removes that error.
    """
    return F.round(F.round(value, 6), decimals)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous` to `current`, or null if `previous` is zero."""
    return F.try_divide(current - previous, previous) * 100


def round_down_to(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return F.floor(value / step) * step


def clamp(value: Column, limit: float) -> Column:
    """Clamp `value` to the range `[-limit, limit]`."""
    return F.greatest(F.least(value, F.lit(limit)), F.lit(-limit))
