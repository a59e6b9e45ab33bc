"""Quarterly price indices per town, adjusted for changes in the sales mix."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.calendar import month_number, month_from_number, quarter_start
from flatmart.functions.text import has_text
from flatmart.models.marts import QUARTER_GRAIN, SERIES_KEYS, with_quarter
from flatmart.operators.quantiles import exact_median
from flatmart.operators.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

BASE_INDEX = 100.0

_UNIT_KEYS = ("town", "street_name", "block", "flat_type")
_EQUATION_TERMS_SCHEMA = "town string, period int, other_period int, coefficient double, constant double, sales long"


def mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres index from each flat type's median price per square metre.

    Each quarter is linked to the town's previous one through the flat types sold in both, weighted
    by their previous sale counts. If they share no flat type, the index is carried forward.
    """
    medians = exact_median(with_quarter(sales), QUARTER_GRAIN, "price_per_sqm", "price")
    town_window = Window.partitionBy("town").orderBy("quarter")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("quarter")
    lagged = medians.withColumn("step", F.dense_rank().over(town_window)).withColumn(
        "last", F.lag(F.struct("step", "sale_count", "price")).over(series_window)
    )
    matched_filter = "FILTER (WHERE last.step = step - 1)"
    current_cost = f"sum(last.sale_count * price) {matched_filter}"
    previous_cost = f"sum(last.sale_count * last.price) {matched_filter}"
    links = lagged.groupBy("town", "quarter").agg(
        F.expr("sum(sale_count) AS sale_count"),
        F.expr(
            f"coalesce(try_divide({current_cost}, {previous_cost}), 1) AS link_ratio"
        ),
    )
    return links.withColumn(
        "price_index", BASE_INDEX * F.product("link_ratio").over(town_window)
    )


def same_block_index(sales: DataFrame) -> DataFrame:
    """Compute a repeat-sales index, treating each flat type within a block as a *unit*.

    Per town, log price per square metre is regressed on unit and quarter fixed effects. The unit
    effects are absorbed per unit, in parallel, leaving one equation per quarter; only those are
    shuffled to the task that solves the town's system. The index is null for quarters not
    connected to the town's first quarter by a chain of shared units.
    """
    unit_quarters = (
        sales.where(has_text("street_name", "block"))
        .withColumn("block", F.upper("block"))
        .groupBy(*_UNIT_KEYS, month_number(quarter_start("month")).alias("period"))
        .agg(
            F.count("*").alias("sales"), F.sum(F.ln("price_per_sqm")).alias("log_total")
        )
    )
    # Range partitioning co-locates a small town's units while still splitting large towns. Each
    # unit's array has one entry per quarter, regardless of its sale count.
    units = (
        unit_quarters.repartitionByRange(*_UNIT_KEYS)
        .groupBy(*_UNIT_KEYS)
        .agg(F.expr("collect_list(struct(period, sales, log_total)) AS quarters"))
        .select("town", "quarters.period", "quarters.sales", "quarters.log_total")
        .sortWithinPartitions("town")
    )
    equations = (
        units.mapInArrow(_iter_equation_terms, _EQUATION_TERMS_SCHEMA)
        .groupBy("town", "period", "other_period")
        .agg(
            *[F.sum(term).alias(term) for term in ("coefficient", "constant", "sales")]
        )
    )
    effects = equations.groupBy("town").applyInPandas(
        _solve_town, "town string, period int, sale_count long, effect double"
    )
    return effects.select(
        "town",
        month_from_number("period").alias("quarter"),
        "sale_count",
        (BASE_INDEX * F.exp("effect")).alias("price_index"),
    )


def _iter_equation_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield equation terms for each town in each batch of units. Input must be sorted by town."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["town"]).run_ends.to_pylist()
        for start, end in pairwise([0, *run_ends]):
            yield _compute_town_terms(batch[start:end])


def _compute_town_terms(units: pa.RecordBatch) -> pa.RecordBatch:
    """Compute these units' contribution to the normal equations for a town's quarter effects."""
    periods, col_idx = np.unique(units["period"].flatten(), return_inverse=True)
    row_idx = np.repeat(np.arange(len(units)), units["period"].value_lengths())
    sale_counts, log_totals = np.zeros((2, len(units), len(periods)))
    sale_counts[row_idx, col_idx] = units["sales"].flatten()
    log_totals[row_idx, col_idx] = units["log_total"].flatten()

    shares = sale_counts / sale_counts.sum(axis=1, keepdims=True)
    matrix = np.diag(sale_counts.sum(axis=0)) - shares.T @ sale_counts
    constants = log_totals.sum(axis=0) - shares.T @ log_totals.sum(axis=1)
    i, j = np.nonzero((matrix != 0) | np.eye(len(periods), dtype=bool))
    return pa.record_batch(
        {
            "town": pa.repeat(units["town"][0], len(i)),
            "period": periods[i],
            "other_period": periods[j],
            "coefficient": matrix[i, j],
            "constant": np.where(i == j, constants[i], 0.0),
            "sales": np.where(i == j, sale_counts.sum(axis=0)[i], 0).astype("int64"),
        }
    )


def _solve_town(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve for the effects of quarters connected to the first, whose effect is fixed at 0."""
    quarters = terms[terms.period == terms.other_period].sort_values("period")
    coefficients = terms.pivot(
        index="period", columns="other_period", values="coefficient"
    )
    matrix = coefficients.fillna(0.0).to_numpy()

    connected = np.arange(len(matrix)) == 0
    while (frontier := (matrix[connected] != 0).any(axis=0) & ~connected).any():
        connected |= frontier
    free_idx = np.flatnonzero(connected)[1:]

    effects = np.where(connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], quarters.constant.values[free_idx]
    )
    return quarters[["town", "period"]].assign(
        sale_count=quarters.sales, effect=effects
    )
