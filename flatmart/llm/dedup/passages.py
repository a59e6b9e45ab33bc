"""Passage deduplication: remove paragraphs and passages that appear in an earlier document."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatmart.llm.arrays import (
    iter_batch_slices,
    from_lists,
    list_sums,
    merge_spans,
    mix64,
    parent_indices_to_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_lists,
    to_structs,
    window_hashes,
)
from flatmart.llm.columns import document_key, map_texts, with_struct_fields
from flatmart.llm.dedup.excerpts import Excerpts, count_matching_words
from flatmart.llm.dedup.minhash import Banding, find_similar_edges
from flatmart.llm.text import WHITE_SPACE, Words, remove_spans, apply_span_edits
from flatmart.operators.components import connected_components
from flatmart.operators.joins import join_lookup, join_materialized_lookup, prefilter
from flatmart.operators.reuse import materialize, materialize_with_cleanup

_UNIT_FIELDS = "first: int, end: int, digest: long"
_UNITS_SCHEMA = f"paragraphs array<struct<{_UNIT_FIELDS}, bands: array<long>>>, excerpts array<struct<{_UNIT_FIELDS}>>"
_RESULT_SCHEMA = "n_removed_words long, removed array<struct<start: long, end: long>>, clean_text string"
_LOCAL_DEDUP_SCHEMA = f"copied array<struct<first: int, end: int>>, undecided array<struct<{_UNIT_FIELDS}>>"
# Words per batch for task-local deduplication. A longer range is still processed whole.
_LOCAL_DEDUP_WORDS = 2**19


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    tile_size: int = 256,
) -> DataFrame:
    """Deduplicate paragraphs and passages across documents.

    Returns each row's id, `n_removed_words`, the `removed` spans in code points, and `clean_text`.

    A paragraph is a line of at least `min_words` words, split on ASCII whitespace with A-Z
    lowercased. Paragraphs are linked if their MinHash bands collide and the Jaccard similarity of
    their shingles is at least `threshold`. The bands are tuned so that a pair at the threshold
    collides with probability `recall`. Each connected component is kept in the document with the
    smallest id and removed from all others. The same applies to verbatim passages of at least
    `min_words` words that begin or end mid-line, which are detected by their `excerpts`: no such
    passage remains intact in two documents. Text repeated only within one document is kept. Words,
    shingles and paragraphs are compared by 64-bit hashes.

    Null and empty texts are returned unchanged, and long texts are never truncated. Rows with the
    same id and text count as one document and get the same result. Null ids sort first, and a hash
    of the text breaks ties between equal ids. Other input columns are ignored.
    """
    if min_words < shingle_words:
        raise ValueError("min_words must be at least shingle_words")
    texts = docs.select(
        document_key(id_column, text).alias("doc"), F.col(text).alias("text")
    )
    excerpts = Excerpts(min_words)
    extract_units = partial(
        _extract_units, Banding.tuned(threshold, recall), shingle_words, excerpts
    )

    def find_removal_spans() -> DataFrame:
        units = materialize(
            with_struct_fields(
                texts, map_texts(extract_units, _UNITS_SCHEMA, "text")
            ).drop("text")
        )
        paragraphs = units.select("doc", F.inline("paragraphs"))
        paragraph_spans = _find_duplicate_paragraphs(
            texts, paragraphs, shingle_words, threshold, tile_size
        )
        run_spans = _find_duplicate_runs(
            texts, units.select("doc", F.inline("excerpts")), excerpts
        )
        span = F.struct("first", "end", "backwards", "margin")
        spans = run_spans.unionByName(paragraph_spans, allowMissingColumns=True)
        return spans.groupBy("doc").agg(F.collect_list(span).alias("cuts"))

    with_spans = join_materialized_lookup(
        texts, materialize_with_cleanup(docs.sparkSession, find_removal_spans), ["doc"]
    )
    affected_text = F.when(F.col("cuts").isNotNull(), F.col("text"))
    cleaned = with_struct_fields(
        with_spans,
        map_texts(
            partial(_remove_spans, min_words), _RESULT_SCHEMA, affected_text, "cuts"
        ),
    )
    return cleaned.select(
        F.col("doc.id").alias(id_column),
        "n_removed_words",
        "removed",
        F.coalesce("clean_text", "text").alias("clean_text"),
    )


def _find_duplicate_paragraphs(
    texts: DataFrame,
    paragraphs: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    occurrences = paragraphs.drop("bands")

    def load_shingles(digests: DataFrame) -> DataFrame:
        first_occurrences = occurrences.groupBy("digest").agg(
            F.min(F.struct("doc", "first", "end")).alias("at")
        )
        requested = materialize(first_occurrences.join(digests, "digest", "semi"))
        hashed_ranges = _read_ranges(texts, requested.select("at.*"), shingle_words)
        shingles = F.array_distinct("hashes").alias("shingles")
        return requested.join(hashed_ranges, "at").select("digest", shingles)

    components = connected_components(
        find_similar_edges(paragraphs, load_shingles, threshold, tile_size)
    )
    labelled = join_lookup(
        occurrences, components.toDF("digest", "component"), ["digest"]
    )
    canonicalized = labelled.selectExpr(
        "doc", "first", "end", "coalesce(component, digest) AS digest"
    )
    return _later_copies(materialize(canonicalized))


def _find_duplicate_runs(
    texts: DataFrame, units: DataFrame, excerpts: Excerpts
) -> DataFrame:
    """Return removal spans for excerpt runs matching their first occurrence, plus missed windows.

    Two documents may share a window that has only its excerpt in common with the first occurrence.
    To catch these, all windows are compared around each run that may be kept because it is short
    or its source is the same document.
    """
    runs = materialize(excerpts.runs(_find_later_occurrences(units)))
    boundaries = excerpts.ends(runs.filter("doc != source"))
    unresolved_runs = runs.filter(f"doc = source OR end - first < {excerpts.min_words}")
    ranges = boundaries.select("beyond.*").unionByName(
        excerpts.surroundings(unresolved_runs)
    )
    hashed_ranges = materialize(_read_ranges(texts, ranges, 1))

    margins = hashed_ranges.filter(f"at.end - at.first = {excerpts.reach}").toDF(
        "beyond", "margin"
    )
    extendable_spans = join_lookup(boundaries, margins, ["beyond"]).drop("beyond")
    window_spans = _find_duplicate_windows(hashed_ranges, excerpts.min_words)
    return extendable_spans.unionByName(window_spans, allowMissingColumns=True)


def _find_duplicate_windows(hashed_ranges: DataFrame, window_size: int) -> DataFrame:
    """Return removal spans for word windows that also occur in an earlier document's ranges.

    Each task deduplicates its own ranges first, so a window shared by many documents is shuffled
    and joined once per batch of ranges instead of once per document.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch["hashes"].value_lengths().to_numpy(), _LOCAL_DEDUP_WORDS
            ):
                yield _find_local_duplicates(batch[batch_slice], window_size)

    long_ranges = hashed_ranges.filter(F.size("hashes") >= window_size).select(
        "at.doc", "at.first", F.xxhash64("at.doc").alias("doc_hash"), "hashes"
    )
    schema = StructType(
        [long_ranges.schema["doc"], *StructType.fromDDL(_LOCAL_DEDUP_SCHEMA)]
    )
    local_results = materialize(
        long_ranges.sortWithinPartitions("doc").mapInArrow(
            deduplicate_partition, schema
        )
    )
    global_duplicates = _later_copies(
        local_results.select("doc", F.inline("undecided"))
    )
    return global_duplicates.unionByName(
        local_results.select("doc", F.inline("copied"))
    )


def _find_local_duplicates(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return each range's `copied` spans and `undecided` windows. `batch` must be sorted by `doc`."""
    hashes, offsets = from_lists(batch["hashes"])
    digests, window_offsets = _hash_shingles(
        hashes.to_numpy(), offsets[:-1], np.diff(offsets), window_size
    )
    row = offsets_to_parent_indices(window_offsets)
    doc_hash = batch["doc_hash"].to_numpy()[row]
    first = concat_ranges(batch["first"].to_numpy(), np.diff(window_offsets))
    _, earliest_idx, codes = np.unique(digests, return_index=True, return_inverse=True)
    is_duplicate = doc_hash != doc_hash[earliest_idx][codes]

    def group_by_row(
        row: np.ndarray, first: np.ndarray, end: np.ndarray, **fields
    ) -> pa.Array:
        spans = to_structs(
            first=first.astype(np.int32), end=end.astype(np.int32), **fields
        )
        return to_lists(spans, parent_indices_to_offsets(row, len(batch)))

    spans = np.stack([row, first, first + window_size])
    duplicates = group_by_row(*merge_spans(*spans[:, is_duplicate]))
    unresolved = group_by_row(
        *spans[:, ~is_duplicate], digest=digests[~is_duplicate].view(np.int64)
    )
    return pa.record_batch(
        [batch["doc"], duplicates, unresolved], ["doc", "copied", "undecided"]
    )


def _later_copies(units: DataFrame) -> DataFrame:
    """Return `doc`, `first` and `end` for units whose digest occurs in an earlier document."""
    return _find_later_occurrences(units).filter("doc != source.doc").drop("source")


def _find_later_occurrences(units: DataFrame) -> DataFrame:
    """Return units whose digest occurs in multiple documents, except the first occurrence.

    The first occurrence is attached as `source`. The output is deduplicated so that per-document
    aggregations stay bounded when input rows repeat.
    """
    digests = units.groupBy("digest").agg(
        F.min(F.struct("doc", "first")).alias("source"), F.max("doc").alias("last")
    )
    shared_digests = materialize(digests.filter("source.doc != last").drop("last"))
    occurrences = join_materialized_lookup(
        prefilter(units, shared_digests, ["digest"]),
        shared_digests,
        ["digest"],
        "inner",
    )
    return (
        occurrences.filter("doc != source.doc OR first != source.first")
        .drop("digest")
        .distinct()
    )


def _read_ranges(texts: DataFrame, ranges: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct (doc, first, end) in `ranges` as `at`, with its shingle `hashes`."""

    def hash_ranges(chunk: pa.Array, range_lists: pa.Array) -> pa.Array:
        words, (bounds, offsets) = Words.split(chunk, WHITE_SPACE), from_lists(
            range_lists
        )
        doc = offsets_to_parent_indices(offsets)
        first, end = (
            np.clip(bound, 0, words.counts[doc]) for bound in bounds.flatten()
        )
        shingles = _hash_shingles(
            words.hashes(), words.offsets[doc] + first, end - first, shingle_words
        )
        return to_lists(to_lists(shingles[0].view(np.int64), shingles[1]), offsets)

    doc_ranges = ranges.groupBy("doc").agg(
        F.collect_set(F.struct("first", "end")).alias("range")
    )
    doc_ranges = materialize(doc_ranges)
    matched_texts = (
        prefilter(texts, doc_ranges, ["doc"])
        .dropDuplicates(["doc"])
        .join(doc_ranges, "doc")
    )
    hashed = matched_texts.withColumn(
        "hashes", map_texts(hash_ranges, "array<array<long>>", "text", "range")
    )
    exploded = hashed.select("doc", F.inline(F.arrays_zip("range", "hashes")))
    return exploded.select(
        F.struct("doc", "range.first", "range.end").alias("at"), "hashes"
    )


def _hash_shingles(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(lengths - width + 1, 0)
    return mix64(
        window_hashes(word_hashes, width)[concat_ranges(starts, counts)]
    ), lengths_to_offsets(counts)


def _extract_units(
    banding: Banding, shingle_words: int, excerpts: Excerpts, texts: pa.Array
) -> pa.Array:
    words = Words.split(texts, WHITE_SPACE)
    hashes = words.hashes()
    line_offsets = words.line_offsets()

    def group_by_text(
        starts: np.ndarray, lengths: np.ndarray | int, **fields
    ) -> pa.Array:
        offsets = np.searchsorted(starts, words.offsets)
        first = (starts - words.offsets[offsets_to_parent_indices(offsets)]).astype(
            np.int32
        )
        end = (first + lengths).astype(np.int32)
        return to_lists(to_structs(first=first, end=end, **fields), offsets)

    is_paragraph = np.diff(line_offsets) >= excerpts.min_words
    starts = line_offsets[:-1][is_paragraph]
    lengths = np.diff(line_offsets)[is_paragraph]
    shingles = _hash_shingles(hashes, starts, lengths, shingle_words)
    band_keys = banding.keys(*shingles).ravel().view(np.int64)
    bands = to_lists(band_keys, np.arange(len(starts) + 1) * banding.bands)
    excerpt_starts, excerpt_digests = excerpts.select(hashes, words.offsets)
    paragraph_digests = list_sums(*shingles).view(np.int64)
    return to_structs(
        paragraphs=group_by_text(
            starts, lengths, digest=paragraph_digests, bands=bands
        ),
        excerpts=group_by_text(
            excerpt_starts, excerpts.width, digest=excerpt_digests.view(np.int64)
        ),
    )


def _remove_spans(min_words: int, texts: pa.Array, cut_lists: pa.Array) -> pa.Array:
    """Extend spans over matching margin words, merge them, and remove those of `min_words` or more."""
    words, (spans, offsets) = Words.split(texts, WHITE_SPACE), from_lists(cut_lists)
    doc, first, end = (
        offsets_to_parent_indices(offsets),
        spans.field("first").to_numpy(),
        spans.field("end").to_numpy(),
    )
    backwards = spans.field("backwards").fill_null(False).to_numpy(zero_copy_only=False)
    margins, margin_offsets = from_lists(spans.field("margin"))
    boundaries = words.offsets[doc] + np.where(backwards, first, end)
    word_hashes = mix64(words.hashes()).view(np.int64)
    extension = count_matching_words(
        word_hashes, boundaries, backwards, margins.to_numpy(), margin_offsets
    )
    doc, first, end = merge_spans(
        doc,
        np.maximum(first - extension * backwards, 0),
        np.minimum(end + extension * ~backwards, words.counts[doc]),
    )
    doc, first, end = (column[end - first >= min_words] for column in (doc, first, end))
    start, stop = words.locate(doc, first, end)
    removed = to_lists(
        to_structs(start=start, end=stop), parent_indices_to_offsets(doc, len(texts))
    )
    return to_structs(
        n_removed_words=np.bincount(doc, end - first, len(texts)).astype(np.int64),
        removed=removed,
        clean_text=apply_span_edits(texts, removed, remove_spans),
    )
