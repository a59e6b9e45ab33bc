"""Test paragraph and passage deduplication against brute-force window and pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql import functions as F

from flatmart.llm.arrays import mix64
from flatmart.llm.dedup import passages
from flatmart.llm.dedup.excerpts import Excerpts
from flatmart.llm.dedup.minhash import Banding, find_similar_edges
from flatmart.llm.dedup.passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"new{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def test_tuned_banding_meets_target_recall_at_threshold():
    banding, n_pairs = Banding.tuned(0.8, 0.999), 5000
    elements = mix64(np.arange(n_pairs * 50, dtype=np.uint64)).reshape(n_pairs, 50)
    offsets = np.arange(n_pairs + 1) * 45
    left, right = (
        banding.keys(elements[:, i : i + 45].ravel(), offsets) for i in (0, 5)
    )
    assert banding == Banding(14, 4)
    assert (left == right).any(axis=1).mean() > 0.998
    assert not np.isin(left[0], left[1:]).any()


def test_skewed_bucket_components_match_brute_force(spark):
    rng = Random(7)
    sets = {
        digest: set(range(start := rng.randrange(600), start + 30))
        for digest in range(-150, 150)
    }
    shingles_df = make_df(
        spark, zip(sets, map(list, sets.values())), "digest long, shingles array<long>"
    )
    paragraphs = shingles_df.select("digest", F.array(F.lit(1)).alias("bands"))
    edges = find_similar_edges(
        paragraphs, lambda df: df.join(shingles_df, "digest"), 0.8, 40
    ).collect()

    def is_similar(a: int, b: int) -> bool:
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8

    expected = [pair for pair in combinations(sets, 2) if is_similar(*pair)]
    assert brute_force.connected_components(
        sets, edges
    ) == brute_force.connected_components(sets, expected)


def test_removed_words_match_brute_force(spark):
    paragraph = generate_text(10, 140)
    passage = generate_text(11, 50)
    lines = "\n".join(generate_text(seed, 9) for seed in range(20, 28))
    texts = [
        f"{paragraph}\nÜber {generate_text(12, 200)} {passage} end\n{lines}",
        f"before\n{replace_words(paragraph, 35, 70, 105).upper()}\nafter",
        replace_words(paragraph, 20, 35, 55, 70, 90, 105),
        replace_words(paragraph, 10, 45, 80, 115),
        f"{generate_text(13, 300)} é {passage} x {generate_text(14, 300)}",
        f"{generate_text(15, 80)} y {passage.rpartition(' ')[0]} z",
        f"own words {lines} more words",
        f"{generate_text(16, 60)}\n{generate_text(16, 60)}",
        f"{generate_text(17, 30_000)} {passage}",
        *["la " * 3000] * 2,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "cuts", "clean_text", "first"
    )
    actual = collect_sorted_by_id(remove_repeated_passages(docs))

    removed = brute_force.find_duplicate_word_positions(
        dict(enumerate(text or "" for text in texts)), 50, 0.8
    )
    expected_counts = [0, 140, 140, 0, 50, 0, 72, 0, 50, 0, 3000]
    assert [row["n_removed_words"] for row in actual[:11]] == expected_counts
    for doc_id, (text, row) in enumerate(zip(texts, actual, strict=True)):
        words = enumerate(brute_force.tokenize_whitespace(text))
        expected_words = [word for pos, word in words if pos not in removed[doc_id]]
        assert brute_force.tokenize_whitespace(row["clean_text"]) == expected_words
        assert removed[doc_id] or row["clean_text"] == text
    (span,) = actual[4]["removed"]
    assert texts[4][span["start"] : span["end"]] == passage
    assert actual[1]["clean_text"] == "before\nafter"


def test_handles_duplicate_rows_and_ids_without_broadcast_joins(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    shared_text = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    rows = [
        (None, shared_text),
        (None, shared_text),
        (3, unique_text),
        *[(3, shared_text)] * 600,
    ]
    result = remove_repeated_passages(make_df(spark, rows, "doc_id long, text string"))
    assert_same_rows(
        result.select("doc_id", "clean_text"), [*rows[:3], *[(3, "")] * 600]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_removes_duplicate_passage_despite_earlier_partial_matches(spark):
    def embed_windows(passage: str, seed: int) -> str:
        """Surround each 40-word window of the passage with different filler text."""
        words = passage.split()
        windows = [
            " ".join(words[start : start + 40]) for start in range(len(words) - 39)
        ]
        return " ".join(
            f"{window} x{n} {generate_text(n, 30)} y"
            for n, window in enumerate(windows, seed)
        )

    first = generate_text(901, 55)
    second = generate_text(902, 55)
    texts = [
        embed_windows(first, 1000),
        f"one {first} two",
        f"three {first} four",
        f"{embed_windows(second, 2000)} five {second} six",
        f"seven {second} eight",
    ]
    actual = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), threshold=0.99)
    )
    expected = [*texts[:2], "three four", texts[3], "seven eight"]
    assert [row["clean_text"] for row in actual] == expected


def test_overlapping_runs_are_extended_only_at_outer_boundaries(spark):
    runs = spark.range(1000).selectExpr(
        "2 AS doc", "id AS first", "id + 26 AS end", "1 AS source", "-id AS shift"
    )
    boundaries = Excerpts(50).ends(runs).select("first", "end", "backwards")
    backward_rows = [(step, 1025, True) for step in range(25)]
    assert_same_rows(
        boundaries, backward_rows + [(0, 1025 - step, False) for step in range(25)]
    )


def test_join_input_stays_bounded_for_frequent_passages(spark, monkeypatch):
    join_input_counts = []
    original_later_copies = passages._later_copies

    def later_copies_spy(units):
        join_input_counts.append(units.count())
        return original_later_copies(units)

    monkeypatch.setattr(passages, "_later_copies", later_copies_spy)
    shared_text = generate_text(5, 160)
    texts = [
        replace_words(shared_text, 40, 80, 120),
        *[f"{shared_text} own{i}" for i in range(200)],
    ]
    actual = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), threshold=0.99)
    )
    assert [row["n_removed_words"] for row in actual] == [0, 0, *[160] * 199]
    assert max(join_input_counts) < 2000
