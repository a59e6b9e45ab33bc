"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated with Spark.

    P(c | context) = max(count - D, 0) / total + weight(context) * P(c | shorter context)

Lower orders use continuation counts: the number of distinct characters that precede an n-gram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart.llm.arrays import (
    look_up,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    window_hashes,
)
from flatmart.llm.columns import CHUNK_BYTES, text_chunks
from flatmart.llm.text import SPACE, to_code_points
from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize

# Each character needs several 8-byte values, so use smaller chunks than for word-level processing.
CHARACTER_CHUNK_BYTES = CHUNK_BYTES // 2
# Size of the uniform distribution that unigrams back off to, shared by all languages.
ALPHABET_SIZE = 2**16


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights, each keyed by sorted hashes."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded n-grams, one ending at each character: `codes` index into `distinct`.

    Letters and marks are lowercased, and runs of other characters collapse to a single space. Each
    text is left-padded with spaces as its initial context and ends with one space.
    """

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        chars, offsets = to_code_points(
            pc.binary_join_element_wise(" " * order, texts, " ", "")
        )
        chars = _build_case_fold_table(chars)[chars]
        keep_mask = chars != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[concat_ranges(offsets[:-1], np.full(len(texts), order - 1))] = True
        offsets -= np.searchsorted(np.flatnonzero(~keep_mask), offsets)
        chars = chars[keep_mask]
        lengths = np.diff(offsets) - (order - 1)
        starts = concat_ranges(offsets[:-1], lengths)
        codes, unique_idx = _factorize_hashes(window_hashes(chars, order)[starts])
        return cls(
            chars[starts[unique_idx, None] + np.arange(order)],
            codes,
            lengths_to_offsets(lengths),
        )

    def spelled(self) -> pa.Array:
        """Return the `distinct` n-grams as strings."""
        return pa.array(self.distinct.view(f"<U{self.distinct.shape[1]}").ravel())


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Count the n-grams in `text` per integer `group`, returning `group`, `gram` and `count`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("group")
            for chunk in text_chunks(batch["text"], CHARACTER_CHUNK_BYTES):
                ngrams = Grams.of(batch["text"][chunk].cast(pa.string()), order)
                groups = (
                    batch["group"][chunk]
                    .to_numpy()
                    .astype(np.int64)[offsets_to_parent_indices(ngrams.offsets)]
                )
                keys, counts = np.unique(
                    groups << 32 | ngrams.codes, return_counts=True
                )
                ngram_strings = ngrams.spelled().take(keys & 0xFFFFFFFF)
                yield pa.record_batch(
                    {"group": keys >> 32, "gram": ngram_strings, "count": counts}
                )

    counts = texts_df.mapInArrow(count_partition, "group long, gram string, count long")
    return counts.groupBy("group", "gram").agg(F.sum("count").alias("count"))


def estimate_models(counts_df: DataFrame, order: int) -> DataFrame:
    """Estimate one model per group from `count_ngrams` output, as a materialized n-gram table.

    The columns are `group`, `gram`, `length`, `count`, `share` (the discounted probability) and
    `weight` (the context's backoff weight). A context has at most one row per character of the
    alphabet, regardless of its frequency, which bounds the size of each window partition.
    """
    levels = [counts_df.select("group", "gram", "count")]
    for _ in range(order - 1):
        levels.append(
            levels[-1]
            .groupBy("group", F.substr("gram", F.lit(2)).alias("gram"))
            .count()
        )
    ngrams_df = materialize(
        reduce(DataFrame.union, levels).withColumn("length", F.length("gram"))
    )

    ngrams_df = join_lookup(
        ngrams_df, _estimate_discounts(ngrams_df), ["group", "length"]
    )
    context_window = Window.partitionBy("group", F.left("gram", F.col("length") - 1))
    total = F.sum("count").over(context_window)
    discounted_prob = (F.col("count") - F.col("discount")) / total
    backoff_weight = F.col("discount") * F.count("*").over(context_window) / total
    term_cols = discounted_prob.cast("float").alias("share"), backoff_weight.cast(
        "float"
    ).alias("weight")
    return materialize(ngrams_df.select("group", "gram", "length", "count", *term_cols))


def collect_models(
    model_df: DataFrame, num_models: int, order: int
) -> list[CharacterModel]:
    """Collect groups 0, 1, ... of `estimate_models` output to the driver as arrays.

    The caller must check that the table is small enough to collect.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = encode_ngrams(batch["gram"], order)
            hashes = [
                row_hashes(part).view(np.int64) for part in (ngrams, ngrams[:, :-1])
            ]
            yield pa.record_batch(
                [*hashes, *batch.columns[1:]], ["gram", "context", *value_cols]
            )

    value_cols = ["group", "share", "weight"]
    projected_df = model_df.withColumn("group", F.col("group").cast("smallint")).select(
        "gram", *value_cols
    )
    schema = "gram long, context long, group smallint, share float, weight float"
    collected = projected_df.mapInArrow(hash_partition, schema).toArrow()
    return [
        _pack_model(collected.filter(pc.field("group") == group))
        for group in range(num_models)
    ]


def ngram_surprisals(
    ngrams: np.ndarray, models: Sequence[CharacterModel]
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of the last character of each n-gram."""
    levels = []
    while ngrams.shape[1]:
        suffix_codes, unique_idx = _factorize_hashes(row_hashes(ngrams[:, 1:]))
        contexts = np.unique(row_hashes(ngrams[:, :-1]), return_inverse=True)
        levels.append(
            (np.unique(row_hashes(ngrams), return_inverse=True), contexts, suffix_codes)
        )
        ngrams = ngrams[unique_idx, 1:]

    for model in models:
        probability = np.full(1, 1 / ALPHABET_SIZE)
        for (
            (hashes, ngram_codes),
            (context_hashes, context_codes),
            suffix_codes,
        ) in reversed(levels):
            discounted_prob = look_up(model.grams, model.shares, hashes, 0)[ngram_codes]
            backoff_weight = look_up(model.contexts, model.weights, context_hashes, 1)[
                context_codes
            ]
            probability = discounted_prob + backoff_weight * probability[suffix_codes]
        yield -np.log2(probability)


def join_probabilities(
    query_df: DataFrame, model_df: DataFrame, num_models: int, length: int
) -> DataFrame:
    """Return each distinct `gram` in `query_df` with its `probabilities` under every model.

    Implements the `ngram_surprisals` recursion as joins on `estimate_models` output, so models can
    be any size. Each key has at most one row per character of the alphabet, which avoids skew.
    """
    ngrams_df = query_df.select("gram").distinct()
    if not length:
        return ngrams_df.withColumn(
            "probabilities", F.array_repeat(F.lit(1 / ALPHABET_SIZE), num_models)
        )
    join_keys = {
        "context": F.left("gram", F.lit(length - 1)),
        "shorter": F.substr("gram", F.lit(2)),
    }
    ngrams_df = ngrams_df.withColumns(join_keys)
    level_df = model_df.filter(f"length = {length}").withColumns(join_keys)
    lower_order_df = join_probabilities(
        ngrams_df.selectExpr("shorter AS gram"), model_df, num_models, length - 1
    )

    def build_term_lookup(key: str, term: str) -> DataFrame:
        entries = F.collect_set(F.struct(F.col("group").cast("int"), term))
        return level_df.groupBy(key).agg(F.map_from_entries(entries).alias(term))

    interpolation_expr = (
        "(p, model) -> coalesce(share[model], 0) + coalesce(weight[model], 1) * p"
    )
    return (
        ngrams_df.join(build_term_lookup("gram", "share"), "gram", "left")
        .join(build_term_lookup("context", "weight"), "context", "left")
        .join(lower_order_df.toDF("shorter", "lower"), "shorter")
        .selectExpr("gram", f"transform(lower, {interpolation_expr}) AS probabilities")
    )


def _estimate_discounts(ngrams_df: DataFrame) -> DataFrame:
    """Compute Ney's estimate of the discount D for each group and n-gram length."""
    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    return ngrams_df.groupBy("group", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )


def _pack_model(table: pa.Table) -> CharacterModel:
    ngrams, ngram_idx = np.unique(
        table["gram"].to_numpy().view(np.uint64), return_index=True
    )
    contexts, context_idx = np.unique(
        table["context"].to_numpy().view(np.uint64), return_index=True
    )
    discounted_probs, backoff_weights = (
        table[name].to_numpy() for name in ("share", "weight")
    )
    return CharacterModel(
        ngrams, discounted_probs[ngram_idx], contexts, backoff_weights[context_idx]
    )


def encode_ngrams(ngrams: pa.Array, order: int) -> np.ndarray:
    """Encode each n-gram as a row of code points, left-padded with zeros."""
    chars, offsets = to_code_points(ngrams)
    rows = np.zeros((len(ngrams), order), np.uint32)
    rows[np.arange(order) >= order - np.diff(offsets)[:, None]] = chars
    return rows


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of each row. Leading zeros do not affect the hash."""
    width = rows.shape[1]
    return (
        window_hashes(rows.ravel(), width)[::width]
        if width
        else np.zeros(len(rows), np.uint64)
    )


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `hashes`, returning the codes and one input index per distinct hash."""
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _build_case_fold_table(chars: np.ndarray) -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    code_points = np.flatnonzero(np.bincount(chars))
    unique_chars = pa.array(map(chr, code_points), pa.string())
    folded = pc.if_else(
        pc.match_substring_regex(unique_chars, r"\pL|\pM"),
        pc.utf8_lower(unique_chars),
        " ",
    )
    table = np.zeros(code_points[-1] + 1, np.uint32)
    table[code_points] = to_code_points(folded)[0]
    return table
