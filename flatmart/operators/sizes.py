"""Size estimates for choosing between plans, read from the JVM because PySpark only prints them."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession

from flatmart.operators.settings import override_default_conf

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20
# Input size that a single task can handle if all rows have the same value.
_SINGLE_TASK_BYTES = 32 * 2**20
# Input size that a task can sort or group, as rows take about 30x their on-disk size in memory.
_SORT_BYTES_PER_TASK = 8 * 2**20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's `spark.sql.shuffle.partitions`."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`: close for stored tables, far too high after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def input_bytes(rows: DataFrame) -> int:
    """Return the on-disk size of the largest source table of `rows`."""
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(tables.apply(index).stats().sizeInBytes()) for index in range(tables.size())
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return True if the input fits in a single read partition, in which case skew is harmless."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(rows) <= conf.filesMaxPartitionBytes()


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate the partitions needed to sort or group `rows` in memory; 1 if the size is unknown.

    Spark would use the shuffle size, which is a poor estimate for highly compressible data.
    """
    size_bytes = input_bytes(rows)
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return (
        1 + size_bytes // _SORT_BYTES_PER_TASK
        if size_bytes < conf.defaultSizeInBytes()
        else 1
    )


def limit_split_size(rows: DataFrame) -> AbstractContextManager:
    """Return a context manager in which the file splits of `rows` fit in task memory.

    Spark's default split size suits tasks that do not buffer rows. Tasks that sort them, for a
    partitioned write or a shuffle into many partitions, would spill to disk.
    """
    num_partitions = (
        estimate_sort_partitions(rows) * _SORT_BYTES_PER_TASK // _SINGLE_TASK_BYTES
    )
    if num_partitions <= _default_parallelism(rows):
        return nullcontext()
    return override_default_conf(
        rows.sparkSession, MIN_PARTITIONS_SETTING, num_partitions
    )


def repartition_by_range(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Range-partition by `keys` so that each partition fits in task memory."""
    num_partitions = max(
        shuffle_partitions(rows.sparkSession), estimate_sort_partitions(rows)
    )
    return rows.repartitionByRange(num_partitions, *keys)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Rebalance `rows` only if the input is too small to be read by all cores."""
    is_small = input_bytes(rows) < _default_parallelism(rows) * _MIN_SPLIT_BYTES
    return rows.hint("rebalance") if is_small else rows


def rebalance_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Repartition by `column` for writing, splitting skewed partitions.

    Spark would coalesce a small input into one task, which would write all files sequentially.
    """
    if input_bytes(rows) < _SINGLE_TASK_BYTES:
        return rows.repartition(_default_parallelism(rows), column)
    return rows.hint("rebalance", column)


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
