"""Write compressed Parquet, using concurrent writers to avoid sorting on partitioned writes."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from flatmart.operators.settings import override_default_conf

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS = 64


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "errorifexists",
    **options: str
) -> None:
    """Write `df` as zstd-compressed Parquet, optionally partitioned by one column."""
    with _enable_concurrent_writers(df.sparkSession) if partition_by else nullcontext():
        df.write.options(**options).parquet(
            path, mode, partition_by, compression="zstd"
        )


def _enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable concurrent output file writers.

    By default a task keeps one file open, so it sorts all its rows by partition and spills them.
    """
    return override_default_conf(
        spark, MAX_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS
    )
