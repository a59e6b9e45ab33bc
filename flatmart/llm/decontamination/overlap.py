"""Detect n-gram overlap between documents and a benchmark, with one FM-index per document shard."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import (
    from_lists,
    merge_spans,
    parent_indices_to_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_lists,
    to_structs,
)
from flatmart.llm.columns import (
    CHUNK_BYTES,
    map_texts,
    sanitize_text,
    with_struct_fields,
)
from flatmart.llm.decontamination.fm_index import FMIndex
from flatmart.llm.text import NOT_ALPHANUMERIC, Words, remove_spans, apply_span_edits
from flatmart.operators.reuse import materialize

_SPANS_TYPE = "array<struct<first_word: long, end_word: long, start: long, end: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>, clean_text string"
# In a shard's index, `_SEPARATOR` terminates each document and word symbols start at `_FIRST_WORD`.
_SEPARATOR, _FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    *,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Mark where documents share `window` consecutive words with a `benchmark` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. An
    item shorter than `window` is matched as a single n-gram. These columns are added or replaced:

    - `n_words` and `n_hit`: the word count, and the number of words covered by a match;
    - `spans`: the merged matches, as word and code point offsets;
    - `item_ids`: the ids of the matched items, as sorted strings;
    - `clean_text`: the text with the spans removed;
    - `contaminated`: whether matches cover at least one word and at least `min_percent` of words.

    Null and empty texts have no words, texts are never truncated, and duplicate rows each get a
    result. Items with the same id count as one, and a null id is treated as the empty string.

    Documents are not shuffled. The benchmark is sent to tasks in blocks whose measured size is at
    most `block_bytes` plus one item; each additional block costs another pass over the documents.
    """
    annotated = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_index, block in enumerate(_split_benchmark(benchmark, block_bytes)):
        scan = partial(_scan_shard, _Phrases.of(block.toArrow(), window))
        result = map_texts(
            scan, _RESULT_SCHEMA, text, "spans", "item_ids", chunk_bytes=shard_bytes
        )
        annotated = with_struct_fields(
            materialize(annotated) if block_index else annotated, result
        )
    n_hit = F.col("n_hit")
    return annotated.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct("item_ids")),
            "clean_text": F.coalesce("clean_text", text),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * F.col("n_words")),
        }
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        sanitize_text("item_id").alias("id"), sanitize_text("text").alias("text")
    )
    items, num_blocks = items.distinct(), 1
    item_bytes = F.octet_length("id") + F.octet_length("text")
    while True:
        block_id = F.pmod(F.xxhash64("id", "text"), F.lit(num_blocks))
        sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        if sizes.filter(F.col("size") > block_bytes).isEmpty():
            return [items.filter(block_id == i) for i in range(num_blocks)]
        num_blocks *= 2


@dataclass(frozen=True)
class _Phrases:
    """The n-grams of a benchmark block, each stored as an end offset and length within `codes`."""

    codes: np.ndarray
    vocabulary: pa.Array
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Phrases":
        ids, texts = (
            column.combine_chunks().cast(pa.string()) for column in block.columns
        )
        words = Words.split(texts, NOT_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        items = offsets_to_parent_indices(lengths_to_offsets(ngram_counts))
        ends = concat_ranges(words.offsets[:-1] + lengths, ngram_counts)
        return cls(*words.encode(), ends, lengths[items], items, ids)


def _scan_shard(
    phrases: _Phrases, texts: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array
) -> pa.Array:
    """Search a shard for one benchmark block and merge in the matches from earlier blocks."""
    words = Words.split(texts, NOT_ALPHANUMERIC)
    (doc, first_word, end_word), (item_doc, item) = _find_occurrences(phrases, words)

    previous, offsets = from_lists(earlier_spans)
    doc, first_word, end_word = merge_spans(
        np.concatenate([doc, offsets_to_parent_indices(offsets)]),
        np.concatenate([first_word, previous.field("first_word")]),
        np.concatenate([end_word, previous.field("end_word")]),
    )
    start, end = words.locate(doc, first_word, end_word)
    merged = to_structs(first_word=first_word, end_word=end_word, start=start, end=end)
    spans = to_lists(merged, parent_indices_to_offsets(doc, len(texts)))

    previous, offsets = from_lists(earlier_items)
    item_doc = np.concatenate([item_doc, offsets_to_parent_indices(offsets)])
    order = np.argsort(item_doc)
    item_ids = pa.concat_arrays(
        [phrases.item_ids.take(item), previous.cast(pa.string())]
    ).take(order)
    return to_structs(
        n_words=words.counts,
        n_hit=np.bincount(doc, end_word - first_word, len(texts)).astype(np.int64),
        spans=spans,
        item_ids=to_lists(
            item_ids, parent_indices_to_offsets(item_doc[order], len(texts))
        ),
        clean_text=apply_span_edits(texts, spans, remove_spans),
    )


def _find_occurrences(phrases: _Phrases, words: Words) -> tuple[tuple, tuple]:
    """Return all (document, first word, end word) matches and distinct (document, item) pairs."""
    codes, vocabulary = words.encode()
    index = FMIndex(np.insert(codes + _FIRST_WORD, words.offsets[1:], _SEPARATOR))
    shard_codes = (
        pc.index_in(phrases.vocabulary, vocabulary).fill_null(-_FIRST_WORD).to_numpy()
    )
    symbols = shard_codes[phrases.codes] + _FIRST_WORD
    rows, counts = index.search(symbols, phrases.ends, phrases.lengths)

    # Duplicate phrases have the same index rows and length. Group them and locate each group once.
    matched = np.flatnonzero(counts)
    keys = rows[matched] << 32 | phrases.lengths[matched]
    matched = matched[np.argsort(keys)]
    _, group_starts, group_sizes = np.unique(
        np.sort(keys), return_index=True, return_counts=True
    )
    representatives = matched[group_starts]

    positions = index.locate(
        concat_ranges(rows[representatives], counts[representatives])
    )
    group = offsets_to_parent_indices(lengths_to_offsets(counts[representatives]))
    doc_starts = words.offsets[:-1] + np.arange(len(words.counts))
    doc = np.searchsorted(doc_starts, positions, "right") - 1
    first_word = positions - doc_starts[doc]

    item_doc, doc_groups = _distinct_pairs(doc, group)
    items = phrases.items[
        matched[concat_ranges(group_starts[doc_groups], group_sizes[doc_groups])]
    ]
    pairs = _distinct_pairs(np.repeat(item_doc, group_sizes[doc_groups]), items)
    return (
        doc,
        first_word,
        first_word + phrases.lengths[representatives][group],
    ), pairs


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)
