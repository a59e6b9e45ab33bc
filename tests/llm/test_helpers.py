"""Tests for the array, text and column helpers."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatmart.llm import arrays
from flatmart.llm.columns import bounded_sample
from flatmart.llm.corpus import Corpus
from flatmart.llm.text import NOT_ALPHANUMERIC, WHITE_SPACE, Words, remove_spans
from tests.llm import brute_force
from tests.llm.support import documents
from tests.support import partition_sizes, to_sorted_tuples

fast_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
small_ints = st.integers(0, 12)


@fast_settings
@given(st.lists(st.text(" \n\taB,0é🙂\0", max_size=12), min_size=1, max_size=5))
def test_word_tokens_and_offsets_match_reference_tokenizers(texts):
    tokenizers = {
        WHITE_SPACE: brute_force.tokenize_whitespace,
        NOT_ALPHANUMERIC: brute_force.tokenize_alphanumeric,
    }
    for separators, tokenize in tokenizers.items():
        words = Words.split(pa.array(["skipped", *texts])[1:], separators)
        expected = [word for text in texts for word in tokenize(text)]
        assert [word[:-1] for word in words.values.to_pylist()] == expected

        text_indices = arrays.offsets_to_parent_indices(words.offsets)
        word_indices = np.arange(len(text_indices)) - words.offsets[text_indices]
        spans = zip(
            text_indices, *words.locate(text_indices, word_indices, word_indices + 1)
        )
        assert [
            texts[i][start:end].replace("B", "b") for i, start, end in spans
        ] == expected


@fast_settings
@given(st.lists(st.tuples(small_ints, small_ints, st.integers(1, 4))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    row_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_spans(row_ids, starts, starts + lengths)))
    covered = {
        (row, pos) for row, start, size in spans for pos in range(start, start + size)
    }
    assert [
        (row, pos) for row, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((row, end) in covered for row, _, end in merged)


def test_spanning_edges_map_nodes_to_component_minimum():
    for seed in range(100):
        rng = Random(seed)
        edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(3 * seed)]
        roots = brute_force.connected_components(range(200), edges)
        actual = arrays.spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
        assert dict(zip(*actual)) == {
            node: root for node, root in roots.items() if node != root
        }


@pytest.mark.parametrize("width", [1, 2, 5, 26])
def test_window_hashes_match_iff_windows_are_equal(width):
    values = np.tile(np.random.default_rng(0).integers(1, 4, 200), 2)
    windows = brute_force.word_ngrams(values.tolist(), width)
    hashes = arrays.window_hashes(values, width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a # b", "a b"),
        ("a\n# b", "a\nb"),
        ("# a #", "a"),
        (" a # # b ", " a b "),
        ("#", ""),
    ],
)
def test_remove_spans_collapses_surrounding_whitespace(text, expected):
    spans = [
        {"start": pos, "end": pos + 1} for pos, char in enumerate(text) if char == "#"
    ]
    assert remove_spans(text, spans) == expected


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    docs = documents(spark, [str(i % 40) for i in range(200)])
    first, second = (
        to_sorted_tuples(bounded_sample(docs.repartition(n), "text", 10))
        for n in (1, 5)
    )
    assert first == second and len({text for _, _, text in first}) == len(first) == 10


def test_small_corpus_partition_count_ignores_shuffle_settings(
    spark, medium_data, setting
):
    setting("spark.sql.shuffle.partitions", 500)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    num_partitions = len(partition_sizes(Corpus(spark, medium_data).documents))
    assert num_partitions == min(3, spark.sparkContext.defaultParallelism)
