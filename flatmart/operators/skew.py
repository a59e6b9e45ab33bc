"""Hot key detection for skewed data. Sampling only affects partitioning, not results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.operators.sizes import input_bytes

# Minimum sample size, as a fraction of the rows and in on-disk bytes. The larger one applies.
_LEAST_SHARE, _LEAST_BYTES = 0.01, 2**20


def get_sample_fraction(df: DataFrame) -> float:
    """Return the fraction of `df` that `sample_for_skew` samples."""
    return max(_LEAST_SHARE, _LEAST_BYTES / max(input_bytes(df), _LEAST_BYTES))


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Return a sample of `df` large enough to detect hot keys."""
    return df.sample(fraction=get_sample_fraction(df), seed=0)


def find_hot_keys(
    sample: DataFrame, keys: Sequence[str], num_partitions: int, least: float
) -> list[int]:
    """Return hashes of keys whose count exceeds both 1 / `num_partitions` of `sample` and `least`."""
    frequencies = sample.select(F.xxhash64(*keys).alias("key")).rollup("key").count()
    counts = dict(frequencies.orderBy(F.desc("count"), "key").take(num_partitions + 1))
    threshold = max(counts.pop(None, 0) / num_partitions, least)
    return [key for key, count in counts.items() if count > threshold]


def is_hot_key(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Check whether a row's key is among the `hashes` from `find_hot_keys`. Never null."""
    return F.xxhash64(*keys).isin(*hashes)
