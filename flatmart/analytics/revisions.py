"""Measure how late-arriving rows changed each monthly median after it was first published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.functions.numeric import percent_change
from flatmart.models.changes import counted_first_loads
from flatmart.models.marts import MONTH_GRAIN, SERIES_KEYS
from flatmart.models.staging import stage_prices
from flatmart.operators.joins import join_null_safe
from flatmart.operators.quantiles import MEDIAN, exact_quantiles
from flatmart.operators.reuse import materialize


def median_revisions(raw: DataFrame) -> DataFrame:
    """Return the first and final count and median for each group with rows from multiple loads."""
    staged = stage_prices(counted_first_loads(raw))
    sales = materialize(
        staged.select(*MONTH_GRAIN, "ingested_at", "resale_price", "copies")
    )

    def compute_medians(*keys: str) -> DataFrame:
        return exact_quantiles(
            sales,
            keys,
            "resale_price",
            {"median": MEDIAN},
            "copies",
            related=SERIES_KEYS,
            source=raw,
        )

    earliest_load = F.min(F.struct("ingested_at", "row_count", "median"))
    first_medians = (
        compute_medians(*MONTH_GRAIN, "ingested_at")
        .groupBy(*MONTH_GRAIN)
        .agg(earliest_load.alias("earliest"), F.count("*").alias("loads"))
        .filter("loads > 1")
        .selectExpr(
            *MONTH_GRAIN,
            "earliest.ingested_at AS first_ingested_at",
            "earliest.row_count AS first_count",
            "earliest.median AS first_median",
        )
    )
    final_medians = compute_medians(*MONTH_GRAIN).selectExpr(
        *MONTH_GRAIN, "row_count AS final_count", "median AS final_median"
    )
    revision_pct = percent_change(F.col("final_median"), F.col("first_median"))
    return join_null_safe(first_medians, final_medians, MONTH_GRAIN).withColumn(
        "revision_pct", revision_pct
    )
