"""Spark helpers for the text operators: wrap Arrow functions as UDFs and unpack their results."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import iter_batch_slices

# Bytes of text a task processes at once, to bound memory use. A longer text is processed alone.
CHUNK_BYTES = 4 * 2**20


def sanitize_text(text: Column | str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of `texts` that each hold at most `chunk_bytes`, or one oversized text."""
    return list(iter_batch_slices(pc.binary_length(texts).to_numpy(), chunk_bytes))


def map_texts(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_columns: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` as an Arrow UDF to chunks of whole, non-null texts and `extra_columns`."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extras = batch if extra_columns else [batch]
            for chunk in text_chunks(texts, chunk_bytes):
                yield function(
                    texts[chunk].cast(pa.string()), *(array[chunk] for array in extras)
                )
                pa.default_memory_pool().release_unused()

    return F.arrow_udf(process_batches, result_type)(
        sanitize_text(text), *extra_columns
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that is longer than any in `df`, so it cannot collide."""
    return "fields" + "_" * max(map(len, df.columns))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing those of the same name.

    The struct is wrapped in `explode` so that predicate pushdown cannot cause it to be evaluated
    twice.
    """
    name = unused_column_name(df)
    packed = df.withColumn(name, F.explode(F.array(struct)))
    return (
        packed.drop(*packed.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def document_key(id_column: str, text: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids; sorts by id.

    The hash is nullable to match the schema of a stored key. Otherwise, joining to a stored key
    would add a cast and reshuffle texts that are already partitioned by the key.
    """
    text_hash = F.when(F.isnotnull(text), F.hash(text))
    return F.struct(F.col(id_column).alias("id"), text_hash.alias("text_hash"))


def bounded_sample(
    df: DataFrame, key: str, limit: int, alike: Column | None = None
) -> DataFrame:
    """Sample one row for each of the `limit` smallest distinct key hashes, added as `sample_order`.

    If given, `alike` must be derived from the key, and the sample is deduplicated on it. The result
    does not depend on partitioning. Only hashes are sorted, so wide rows stay distributed across
    the cluster and unsampled rows are never shuffled.
    """
    hashed = df.select(F.xxhash64(key).alias("sample_order"), "*")
    min_hashes = (
        hashed.select("sample_order").distinct().orderBy("sample_order").limit(limit)
    )
    sampled = hashed.filter(
        F.col("sample_order") <= min_hashes.agg(F.max("sample_order")).first()[0]
    )
    dedup_key = F.col("sample_order") if alike is None else alike
    keyed = sampled.select(dedup_key.alias("kind"), F.struct("*").alias("row"))
    return keyed.groupBy("kind").agg(F.min("row").alias("row")).select("row.*")
