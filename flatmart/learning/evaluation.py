"""Evaluate predictions against actual values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PERCENTILE_ACCURACY = 10_000


def median_relative_errors(
    df: DataFrame, actual_column: str, prediction_columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the median of |prediction - actual| / actual for each prediction column.

    Only rows with a positive actual value are included. The median is approximate, which is
    sufficient for reporting.
    """
    actual = F.col(actual_column)
    errors = [
        F.percentile_approx(
            F.abs(F.col(name) - actual) / actual, 0.5, _PERCENTILE_ACCURACY
        ).alias(name)
        for name in prediction_columns
    ]
    return df.filter(actual > 0).agg(*errors).first().asDict()
