"""Helpers for reusing intermediate results without recomputing them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.sources.filesystem import create_scratch_folder, scratch_scope
from flatmart.sources.parquet import write_parquet


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage by writing `df` to shared storage, which survives executor loss."""
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any scratch data it created."""
    path = (create_scratch_folder(spark, "rows") / "data").path
    with scratch_scope():
        df = compute()
        write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def compute_once(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the same rows with an optimization barrier on `columns` (default: all).

    Spark pushes a filter on a derived column below its projection, evaluating the column twice. It
    also prunes each branch of a plan separately, which prevents scan and shuffle reuse. Neither
    optimization crosses a generator, and a single-row generator has negligible cost. Column
    pruning and predicate pushdown still apply to the other columns.
    """
    barrier_cols = list(columns or df.columns)
    other_cols = [column for column in df.columns if column not in barrier_cols]
    generator = f"inline(array(struct({', '.join(barrier_cols)})))"
    return df.selectExpr(*other_cols, generator).selectExpr(*df.columns)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields, adding the same barrier as `compute_once`."""
    return df.selectExpr(f"inline(array({struct_col}))", f"* EXCEPT ({struct_col})")


def stack_columns(
    df: DataFrame, columns: Sequence[str], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot `columns` into rows, with their names in `label_col` and values in `value_col`.

    Unlike `unpivot`, this lets the branches of a plan reuse downstream shuffles.
    """
    pairs = [
        F.struct(F.lit(name).alias(label_col), F.col(name).alias(value_col))
        for name in columns
    ]
    return df.select("*", F.inline(F.array(*pairs))).drop(*columns)
