"""Operators for duplicate records in a table without a primary key.

Heavily duplicated records are pre-aggregated to one row per load before the shuffle, and are only
expanded back into individual copies at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.operators.reuse import compute_once
from flatmart.operators.sizes import fits_one_task, repartition_by_range
from flatmart.operators.skew import find_hot_keys, is_hot_key, sample_for_skew

# Maximum number of copies of a record that a task generates in one chunk.
COPIES_PER_CHUNK = 1_000_000
# A record is a hot key if its copies make up more than 1/COMMON_RECORDS of the rows.
COMMON_RECORDS = 4096


def _pack_record(record_columns: Sequence[str]) -> Column:
    """Pack the columns into a struct, which Spark groups by much faster than a dozen strings."""
    return F.struct(*record_columns).alias("record")


def _count_records(df: DataFrame, group_column: str) -> DataFrame:
    """Return the row `count` per `record` struct and `group_column`.

    A large input is shuffled only once, even if it is later grouped by record. Only hot keys are
    pre-aggregated, as doing so for all records would barely reduce the data and would spill. The
    output is range-partitioned by record, so tables partitioned by the first column can be written
    without another shuffle.
    """
    if fits_one_task(df):
        return df.groupBy("record", group_column).count()
    counts = df.withColumn("count", F.lit(1).cast("long"))
    if hot_keys := find_hot_keys(
        sample_for_skew(df), ["record"], COMMON_RECORDS, least=10
    ):
        is_hot = is_hot_key(["record"], hot_keys)
        hot_counts = df.filter(is_hot).groupBy("record", group_column).count()
        counts = counts.filter(~is_hot).unionByName(hot_counts)
    return (
        repartition_by_range(counts, "record")
        .groupBy("record", group_column)
        .agg(F.sum("count").alias("count"))
    )


def count_first_load_copies(
    df: DataFrame, record_columns: Sequence[str], loaded_at_column: str
) -> DataFrame:
    """Return each distinct record with its earliest load time and its `copies` in that load."""
    counts_per_load = _count_records(
        df.select(_pack_record(record_columns), loaded_at_column), loaded_at_column
    )
    first_load_counts = counts_per_load.groupBy("record").agg(
        F.min(loaded_at_column).alias(loaded_at_column),
        F.min_by("count", loaded_at_column).alias("copies"),
    )
    return first_load_counts.select("record.*", loaded_at_column, "copies")


def exclude_known_records(
    record_counts: DataFrame, known_records: DataFrame, record_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `count_first_load_copies` whose record is not in `known_records`.

    Unlike an anti join, a single aggregation shuffles `known_records` once, deduplicates it before
    the shuffle, and builds no hash table that cannot spill.
    """
    metadata_columns = [
        column for column in record_counts.columns if column not in record_columns
    ]
    known_markers = known_records.select(
        _pack_record(record_columns), F.lit(0).alias("copies")
    )
    combined = record_counts.select(
        _pack_record(record_columns), *metadata_columns
    ).unionByName(known_markers, allowMissingColumns=True)
    min_per_record = combined.groupBy("record").agg(
        *[F.min(column).alias(column) for column in metadata_columns]
    )
    return min_per_record.filter("copies > 0").select("record.*", *metadata_columns)


def symmetric_difference(
    left: DataFrame, right: DataFrame, record_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct records found in exactly one table, with `is_left` marking the side."""
    combined = left.select(
        _pack_record(record_columns), F.lit(True).alias("is_left")
    ).union(right.select(_pack_record(record_columns), F.lit(False)))
    combined = (
        combined if fits_one_task(combined) else _count_records(combined, "is_left")
    )
    membership = combined.groupBy("record").agg(
        F.bool_and("is_left").alias("is_left"), F.bool_or("is_left").alias("any_left")
    )
    return membership.filter("is_left = any_left").select("record.*", "is_left")


def repeat_rows(record_counts: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row `copies` times and drop the `copies` column."""
    columns = [column for column in record_counts.columns if column != "copies"]
    record_counts = compute_once(record_counts)
    split_chunks = (
        record_counts.filter(f"copies > {chunk}")
        .selectExpr("*", f"explode(sequence(0, copies - 1, {chunk})) AS chunk_start")
        .repartition("chunk_start", *columns)
        .selectExpr(*columns, f"least(copies - chunk_start, {chunk}) AS copies")
    )
    all_chunks = record_counts.filter(f"copies <= {chunk}").unionByName(split_chunks)
    return all_chunks.selectExpr(
        *columns, "explode(array_repeat(0, int(copies))) AS copy"
    ).drop("copy")
