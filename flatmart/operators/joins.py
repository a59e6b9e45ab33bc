"""Joins that handle key skew on the large side."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from flatmart.operators.reuse import compute_once, materialize
from flatmart.operators.sizes import (
    get_broadcast_threshold,
    estimate_size_bytes,
    shuffle_partitions,
)

# Maximum number of keys to salt, most frequent first; any other key holds under 1/1024 of the rows.
HOT_KEYS = 1024
# Fraction of rows sampled to detect hot keys. The join itself uses every row.
HOT_KEY_SAMPLE_FRACTION = 0.02
# Hot key splits are sized so that this many fill a partition, which evens out hash collisions.
SPLITS_PER_PARTITION = 16
# Session config for the maximum bits in a runtime filter, which `prefilter` also respects.
FILTER_BITS_SETTING = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

_SOURCE_PARTITION_COLUMN = "origin_partition"


class Lookup(NamedTuple):
    """A table from `materialize_for_broadcast` with few rows per key, and its join keys."""

    rows: DataFrame
    keys: Sequence[str]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    tasks: int = 1,
) -> DataFrame:
    """Join `facts` to a lookup that has few rows per key; `how` is inner, left, semi or anti.

    The lookup is broadcast only if it is within the session's broadcast threshold. If its estimated
    size is over the threshold, it is materialized to get its actual size. If it is still too large,
    both sides are shuffled and the hot keys of `facts` are salted across all partitions. The
    partition count is the session's shuffle partition count, or `tasks` if greater.
    """
    return join_materialized_lookup(
        facts, materialize_for_broadcast(lookup), keys, how, tasks
    )


def materialize_for_broadcast(lookup: DataFrame) -> DataFrame:
    """Materialize `lookup` if its actual size may allow a broadcast that its estimate rules out."""
    if (
        not is_broadcastable(lookup)
        and get_broadcast_threshold(lookup.sparkSession) >= 0
    ):
        return materialize(lookup)
    return lookup


def join_materialized_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    tasks: int = 1,
) -> DataFrame:
    """Like `join_lookup`, for an already materialized lookup whose size is known."""
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, tasks)


def join_copartitioned(
    facts: DataFrame, lookup: Lookup, partition_column: str, tasks: int
) -> DataFrame:
    """Partition `facts` by the integer `partition_column` and left-join the lookup per partition.

    The facts are shuffled once, without the lookup's columns, and can then be grouped by
    `partition_column`, which is overwritten with the partition ID. If the lookup is too large to
    broadcast, each partition receives only the lookup rows for its own keys. Those keys are
    deduplicated per partition, which avoids skew.
    """
    lookup_df, keys = lookup
    # A nullable column would add a filter to one branch, forcing a separate shuffle for that branch.
    partition_id = F.coalesce(F.pmod(partition_column, F.lit(tasks)), F.lit(0))
    partitioned_facts = facts.withColumn(
        partition_column, partition_id
    ).repartitionById(tasks, partition_column)
    if is_broadcastable(lookup_df):
        return partitioned_facts.join(F.broadcast(lookup_df), list(keys), "left")
    partitioned_facts = compute_once(
        partitioned_facts,
        [column for column in facts.columns if column != partition_column],
    )
    keys_per_partition = (
        partitioned_facts.select(partition_column, *keys)
        .distinct()
        .repartition(tasks, *keys)
    )
    partitioned_lookup = keys_per_partition.join(
        lookup_df.repartition(tasks, *keys), list(keys)
    ).repartitionById(tasks, partition_column)
    return partitioned_facts.join(
        partitioned_lookup.hint("shuffle_hash"), [partition_column, *keys], "left"
    )


def is_broadcastable(lookup: DataFrame) -> bool:
    """True if `lookup` is known to be within the session's broadcast threshold."""
    return estimate_size_bytes(lookup) <= get_broadcast_threshold(lookup.sparkSession)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, tasks: int = 1
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its share of the rows.

    The salt is a hash of the row and its source partition. Unlike a random salt it is deterministic
    across task retries, and unlike a hash of the row alone it spreads out duplicate rows. Spark
    cannot prune the hashed columns, so select only the required columns of `facts` beforehand.
    """
    default_partitions = shuffle_partitions(facts.sparkSession)

    def shuffle_join(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        if tasks > default_partitions:
            left = left.repartition(tasks, *join_keys)
            right = right.repartition(tasks, *join_keys)
        return left.join(right, list(join_keys), how)

    key_hash = F.xxhash64(*keys)
    salt_counts = _compute_salt_counts(facts, keys, max(tasks, default_partitions))
    if not salt_counts:
        return shuffle_join(facts, lookup, *keys)
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    num_salts = F.when(key_hash.isin(list(salt_counts)), salt_count_map[key_hash])

    source_partition = (
        F.col(_SOURCE_PARTITION_COLUMN)
        if _SOURCE_PARTITION_COLUMN in facts.columns
        else F.spark_partition_id()
    )
    deterministic_columns = [
        field.name for field in facts.schema if _has_deterministic_hash(field.dataType)
    ]
    salt = F.when(num_salts.isNull(), 0).otherwise(
        F.pmod(F.hash(source_partition, *deterministic_columns), num_salts)
    )
    lookup_salts = F.explode(F.sequence(F.lit(0), F.coalesce(num_salts, F.lit(1)) - 1))
    salted_lookup = lookup.withColumn("salt", lookup_salts)
    return shuffle_join(
        facts.withColumn("salt", salt), salted_lookup, *keys, "salt"
    ).drop("salt")


def _compute_salt_counts(
    facts: DataFrame, keys: Sequence[str], tasks: int
) -> dict[int, int]:
    total_splits = SPLITS_PER_PARTITION * tasks
    sample = facts.sample(fraction=HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*keys).alias("key")
    )
    frequencies = (
        sample.rollup("key").count().filter("count > 3").orderBy(F.desc("count"), "key")
    )
    counts = dict(frequencies.take(HOT_KEYS + 1))
    sample_size = counts.pop(None, None)
    salt_counts = {
        key: min(count, math.ceil(total_splits * count / sample_size))
        for key, count in counts.items()
    }
    return {key: count for key, count in salt_counts.items() if count > 1}


def _has_deterministic_hash(data_type: DataType) -> bool:
    """True if values of `data_type` hash the same when recomputed.

    Floating-point types are excluded because their low-order bits may differ when a sum is rerun.
    """
    if isinstance(data_type, StructType):
        return all(_has_deterministic_hash(field.dataType) for field in data_type)
    return isinstance(data_type, (StringType, IntegralType, DateType, TimestampType))


def with_source_partition(facts: DataFrame) -> DataFrame:
    """Add the current partition ID as a column so that chained lookup joins all salt by it.

    Otherwise, duplicate rows that land in the same partition in one join stay colocated in all
    later joins.
    """
    return facts.withColumn(_SOURCE_PARTITION_COLUMN, F.spark_partition_id())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality; `how` is inner, left, semi or anti."""
    joined = _with_key_struct(left, keys).join(
        _with_key_struct(right, keys).drop(*keys), "packed", how
    )
    return joined.drop("packed")


def filter_by_keys(
    facts: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `facts` whose keys occur in `keys_df`, using a null-safe semi join."""
    distinct_keys = _with_key_struct(keys_df.select(*keys).distinct(), keys).select(
        "packed"
    )
    return join_lookup(
        _with_key_struct(facts, keys), distinct_keys, ["packed"], "semi"
    ).drop("packed")


def _with_key_struct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the keys as a single struct column, since struct equality treats null fields as equal."""
    return df.withColumn("packed", F.struct(*keys))


def prefilter(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Drop most rows of `large_df` with no key match in `small_df`, without shuffling `large_df`.

    There are no false negatives, so a subsequent exact join gives the same result. Each key of
    `small_df` sets one bit in a broadcast bitmap. More keys mean more false positives, but the
    bitmap stays within the session's size limit for runtime filters. Nothing is dropped if
    `small_df` is not estimated to be smaller, or if broadcasts are disabled.
    """
    is_smaller = estimate_size_bytes(small_df) < estimate_size_bytes(large_df)
    return (
        filter_candidate_matches(large_df, small_df, keys) if is_smaller else large_df
    )


def filter_candidate_matches(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Like `prefilter` without Spark's size estimates, for callers that know the smaller side."""
    spark = large_df.sparkSession
    if get_broadcast_threshold(spark) < 0:
        return large_df
    bit_index = F.pmod(
        F.xxhash64(*keys), F.lit(int(spark.conf.get(FILTER_BITS_SETTING)))
    )
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    word_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    )
    bitmap = small_df.groupBy(word_index.alias("used_word")).agg(
        word_mask.alias("used_bits")
    )
    is_bit_set = (word_index == F.col("used_word")) & (
        F.bit_get("used_bits", bit_offset) == 1
    )
    return large_df.join(F.broadcast(bitmap), is_bit_set, "semi")
