"""Test the FM-index and benchmark overlap detection against brute-force scans."""

from random import Random

import numpy as np
import pytest

from flatmart.llm.decontamination.fm_index import FMIndex, suffix_array
from flatmart.llm.decontamination.overlap import find_contamination
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, make_df

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("size", "alphabet"), [(0, 1), (1, 1), (63, 1), (128, 2), (500, 9)]
)
def test_index_finds_and_locates_every_occurrence(size, alphabet):
    rng = np.random.default_rng(size)
    symbols = rng.integers(1, alphabet + 1, size).tolist()
    terminated = [*symbols, 0]
    expected_suffix_array = sorted(
        range(size + 1), key=lambda start: terminated[start:]
    )
    assert suffix_array(np.array(terminated)).tolist() == expected_suffix_array

    index = FMIndex(np.array(symbols))
    query = rng.integers(0, alphabet + 3, 100)
    ends = np.arange(4, 100)
    lengths = rng.integers(1, 5, 96)
    for end, length, row, count in zip(
        ends, lengths, *index.search(query, ends, lengths)
    ):
        pattern = query[end - length : end].tolist()
        expected = [
            start for start in range(size) if symbols[start : start + length] == pattern
        ]
        assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_overlap_matches_brute_force_regardless_of_sharding(spark, sizes):
    rng = Random(3)

    def make_text(num_words: int) -> str:
        return "".join(
            rng.choice("abcAé") + rng.choice(" ,\n") for _ in range(num_words)
        )

    items = [(i % 12, make_text(rng.randrange(3, 9))) for i in range(20)]
    items += [
        (None, "Two words!"),
        (50, None),
        (51, "..."),
        (52, "one"),
        (53, "ONE"),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(num_words) for num_words in range(60)),
        make_text(30_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "spans", "item_ids", "n_hit", "contaminated"
    )
    actual = collect_sorted_by_id(
        find_contamination(docs, make_df(spark, items, ITEMS_SCHEMA), window=4, **sizes)
    )
    expected = [brute_force.compute_ngram_overlap(text, items, 4) for text in texts]
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"]) for row in actual
    ] == expected


def test_merges_and_removes_spans_and_flags_contamination_at_five_percent(spark):
    item_words = generate_text(1, 20).split()
    excerpt = " ".join(item_words[:15]).upper()
    texts = [
        f"Héllo {excerpt} {generate_text(2, num_words)}" for num_words in (284, 285)
    ]
    texts += [" ".join(item_words[:12]), " ".join(item_words[12:]), None]
    result = find_contamination(
        documents(spark, texts),
        make_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA),
    )
    actual = collect_sorted_by_id(result)
    assert [row["contaminated"] for row in actual] == [True, False, False, False, False]
    expected_span = {
        "first_word": 1,
        "end_word": 16,
        "start": 6,
        "end": 6 + len(excerpt),
    }
    assert actual[1]["spans"] == [expected_span]
    assert [row["clean_text"] for row in actual[1:]] == [
        f"Héllo {generate_text(2, 285)}",
        *texts[2:],
    ]

    plan = executed_plan(result.filter("NOT contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_empty_corpus_or_benchmark(spark):
    (row,) = collect_sorted_by_id(
        find_contamination(documents(spark, ["a b"]), make_df(spark, [], ITEMS_SCHEMA))
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (2, 0, [])
    assert find_contamination(
        documents(spark, []), make_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()
