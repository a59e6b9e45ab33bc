"""Cross-entropy scoring of full texts under character models of any size, with no n-gram pruning."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import (
    list_sums,
    look_up,
    parent_indices_to_offsets,
    offsets_to_parent_indices,
    to_lists,
    to_structs,
)
from flatmart.llm.columns import (
    map_texts,
    sanitize_text,
    unused_column_name,
    with_struct_fields,
)
from flatmart.llm.language import kneser_ney
from flatmart.llm.language.kneser_ney import (
    CHARACTER_CHUNK_BYTES,
    CharacterModel,
    Grams,
)
from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize, materialize_with_cleanup

ScoreHandler = Callable[..., pa.Array]
"""Builds a struct array from texts, bits per character by model, lengths and any extra columns."""

_PARTIAL_SCORE_SCHEMA = (
    "length long, bits array<double>, rare array<struct<gram: string, count: long>>"
)


@dataclass(frozen=True)
class ArrayScorer:
    """Scorer that sends the full models to every task to avoid a shuffle."""

    order: int
    models: list[CharacterModel]

    def judged(
        self,
        df: DataFrame,
        handler: ScoreHandler,
        result_type: str,
        text_col: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Score each row, then add or replace the columns returned by `handler`."""
        order, models = self.order, self.models

        def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
            ngrams = Grams.of(texts, order)
            bits = _sum_text_surprisals(
                ngrams, kneser_ney.ngram_surprisals(ngrams.distinct, models)
            )
            return _call(handler, texts, bits, np.diff(ngrams.offsets), *columns)

        result_col = map_texts(
            score, result_type, text_col, *extra_cols, chunk_bytes=CHARACTER_CHUNK_BYTES
        )
        return with_struct_fields(df, result_col)


@dataclass(frozen=True)
class TableScorer:
    """Scorer that keeps the models in a distributed `table`.

    Tasks receive the sorted `hashes` of the most frequent n-grams and their surprisals (`bits`)
    under each model. All other n-grams are counted per text and joined against the table.
    """

    order: int
    table: DataFrame
    hashes: np.ndarray
    bits: np.ndarray

    def judged(
        self,
        df: DataFrame,
        handler: ScoreHandler,
        result_type: str,
        text_col: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Score each row, then add or replace the columns returned by `handler`."""

        def score(texts: pa.Array, totals: pa.Array, *columns: pa.Array) -> pa.Array:
            bits = totals.field("bits").flatten().to_numpy().reshape(len(texts), -1)
            return _call(
                handler, texts, bits, totals.field("length").to_numpy(), *columns
            )

        digest = F.unhex(F.md5(sanitize_text(text_col))).alias("digest")
        totals_col = unused_column_name(df)
        texts = df.select(digest, F.col(text_col).alias("text"))
        totals_df = materialize_with_cleanup(
            df.sparkSession, partial(self._totals, texts)
        )
        joined_df = join_lookup(
            df.select(digest, F.struct("*").alias("row")), totals_df, ["digest"]
        )
        scored_df = joined_df.select(
            "row.*", F.struct("bits", "length").alias(totals_col)
        )
        return with_struct_fields(
            scored_df, map_texts(score, result_type, text_col, totals_col, *extra_cols)
        ).drop(totals_col)

    def _totals(self, texts: DataFrame) -> DataFrame:
        """Return the text `length` and per-model total surprisal (`bits`) for each `digest`."""
        num_models = self.bits.shape[1]
        score_fn = partial(_compute_partial_scores, self.order, self.hashes, self.bits)
        partial_scores = map_texts(
            score_fn, _PARTIAL_SCORE_SCHEMA, "text", chunk_bytes=CHARACTER_CHUNK_BYTES
        )
        partial_scores = materialize(
            with_struct_fields(texts, partial_scores)
            .drop("text")
            .dropDuplicates(["digest"])
        )
        rare_df = partial_scores.select("digest", F.inline("rare"))
        surprisals_df = join_lookup(
            rare_df,
            _join_surprisals(rare_df, self.table, num_models, self.order),
            ["gram"],
        )
        weighted_bits = F.transform("bits", lambda bits: bits * F.col("count")).alias(
            "bits"
        )
        rare_scores_df = surprisals_df.select(
            "digest", F.lit(0).alias("length"), weighted_bits
        )
        total_bits = F.array(
            *(F.sum(F.col("bits")[model_idx]) for model_idx in range(num_models))
        )
        combined_df = partial_scores.drop("rare").unionByName(rare_scores_df)
        return combined_df.groupBy("digest").agg(
            F.sum("length").alias("length"), total_bits.alias("bits")
        )


Scorer = ArrayScorer | TableScorer


def build_scorer(
    model_df: DataFrame, num_models: int, order: int, max_ngrams_per_task: int
) -> Scorer:
    """Build a scorer for groups 0, 1, ... of `estimate_models` output.

    A task receives at most `max_ngrams_per_task` n-grams, each counted once per model. This limit
    does not affect the scores.
    """
    if model_df.count() <= max_ngrams_per_task:
        return ArrayScorer(
            order, kneser_ney.collect_models(model_df, num_models, order)
        )
    frequent_df = _select_frequent_ngrams(
        model_df.filter(f"length = {order}"), max_ngrams_per_task // num_models
    )
    surprisals = _join_surprisals(frequent_df, model_df, num_models, order).toArrow()
    hashes = kneser_ney.row_hashes(
        kneser_ney.encode_ngrams(surprisals["gram"].combine_chunks(), order)
    )
    bits = (
        surprisals["bits"].combine_chunks().flatten().to_numpy().reshape(-1, num_models)
    )
    sort_idx = np.argsort(hashes)
    return TableScorer(order, model_df, hashes[sort_idx], bits[sort_idx])


def _select_frequent_ngrams(ngrams_df: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` n-grams whose total count across groups meets a power-of-two cutoff."""
    magnitudes_df = ngrams_df.groupBy("gram").agg(
        F.floor(F.log2(F.sum("count"))).alias("magnitude")
    )
    magnitudes_df = materialize(magnitudes_df)
    for magnitude, count in sorted(
        magnitudes_df.groupBy("magnitude").count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return magnitudes_df.filter(F.col("magnitude") > magnitude)
    return magnitudes_df


def _join_surprisals(
    query_df: DataFrame, model_df: DataFrame, num_models: int, order: int
) -> DataFrame:
    probabilities_df = kneser_ney.join_probabilities(
        query_df, model_df, num_models, order
    )
    return probabilities_df.selectExpr(
        "gram", "transform(probabilities, p -> -log2(p)) AS bits"
    )


def _compute_partial_scores(
    order: int, hashes: np.ndarray, bits: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's length, total surprisal of n-grams in `hashes`, and counts of the rest."""
    ngrams = Grams.of(texts, order)
    lookup_idx = look_up(
        hashes, np.arange(len(hashes)), kneser_ney.row_hashes(ngrams.distinct), -1
    )
    frequent_bits = _sum_text_surprisals(
        ngrams, (np.append(column, 0)[lookup_idx] for column in bits.T)
    )
    occurrences = offsets_to_parent_indices(ngrams.offsets) << 32 | ngrams.codes
    keys, counts = np.unique(
        occurrences[(lookup_idx < 0)[ngrams.codes]], return_counts=True
    )
    rare_counts = to_structs(
        gram=ngrams.spelled().take(keys & 0xFFFFFFFF), count=counts
    )
    return to_structs(
        length=np.diff(ngrams.offsets),
        bits=to_lists(
            frequent_bits.ravel(), np.arange(len(texts) + 1) * frequent_bits.shape[1]
        ),
        rare=to_lists(rare_counts, parent_indices_to_offsets(keys >> 32, len(texts))),
    )


def _sum_text_surprisals(
    ngrams: Grams, bits_by_model: Iterable[np.ndarray]
) -> np.ndarray:
    """Sum n-gram surprisals into a matrix with one row per text and one column per model."""
    sums = [
        list_sums(bits.take(ngrams.codes), ngrams.offsets) for bits in bits_by_model
    ]
    return np.column_stack(sums)


def _call(
    handler: ScoreHandler,
    texts: pa.Array,
    bits: np.ndarray,
    lengths: np.ndarray,
    *extra_cols: pa.Array,
) -> pa.Array:
    return handler(texts, bits / np.maximum(lengths, 1)[:, None], lengths, *extra_cols)
