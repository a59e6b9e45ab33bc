"""Test token counts against a reference Viterbi search, and token IDs against SentencePiece."""

from dataclasses import replace
from random import Random

import pytest

from flatmart.llm.tokens.codec import decode, encode
from flatmart.llm.tokens.counts import SCORE_SCALE, count_tokens
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plan, make_df


@pytest.fixture(scope="module")
def texts(vocabulary):
    rng, pieces = Random(0), list(vocabulary.ids)
    random_texts = ["".join(rng.choices(pieces, k=6)) for _ in range(1500)]
    tie_cases = [
        f"a{char * count}{suffix}"
        for char in " -a"
        for count in range(70)
        for suffix in ("", "the")
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *tie_cases,
        generate_text(1, 20_000),
        "ab" * 20_000,
    ]


def test_counts_match_most_probable_segmentation(spark, vocabulary, texts):
    scores = vocabulary.log_probabilities()
    costs = {piece: round(-score * SCORE_SCALE) for piece, score in scores.items()}
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "N_TOKENS"), vocabulary
    )
    actual = collect_sorted_by_id(
        counts_df.select("doc_id", "n_pre_tokens", "n_tokens")
    )
    expected = [brute_force.count_unigram_tokens(text, costs) for text in texts]
    assert [row["n_tokens"] for row in actual] == expected
    assert [row["n_pre_tokens"] for row in actual[:8]] == [0, 0, 1, 1, 1, 2, 2, 5]


def test_segmentation_prefers_higher_probability_then_fewer_tokens(spark, vocabulary):
    scores = {" ": -0.5, "a": -0.5, "b": -0.5, "ab": -1.0, "ba": -1.5}
    counts_df = count_tokens(
        documents(spark, ["ab", "ba", "é"]), replace(vocabulary, scores=scores)
    )
    assert [row["n_tokens"] for row in collect_sorted_by_id(counts_df)] == [2, 3, 3]


def test_token_ids_and_decoded_text_match_sentencepiece(
    spark, vocabulary, library, texts
):
    docs = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    actual = collect_sorted_by_id(
        encode(docs, vocabulary, add_end=True, round_trip=True)
    )
    expected = library.encode([text or "" for text in texts], add_eos=True)
    assert [row["ids"] for row in actual] == expected
    assert [row["decoded"] for row in actual] == library.decode(expected)


def test_encode_adds_bos_and_replaces_invalid_utf8(spark, vocabulary, library):
    invalid_utf8_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    actual = (
        encode(invalid_utf8_df, vocabulary, add_begin=True).select("ids").first().ids
    )
    assert actual == library.encode("a�b", add_bos=True)


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, vocabulary, library):
    rng = Random(2)
    token_ids = [0, *range(3, 600), 28705]
    sequences = [
        [1, *rng.choices(token_ids, k=rng.randrange(8)), 2] for _ in range(2000)
    ]
    ids_df = make_df(
        spark,
        enumerate([*sequences, None, [None, -1, 10**6]]),
        "doc_id long, ids array<int>",
    )
    expected = [*library.decode(sequences), "", library.decode([0, 0, 0])]
    assert [
        row["decoded"] for row in collect_sorted_by_id(decode(ids_df, vocabulary))
    ] == expected


@pytest.mark.parametrize("operator", [count_tokens, encode])
def test_avoids_shuffle_and_handles_empty_input(spark, vocabulary, operator):
    assert "Exchange" not in executed_plan(
        operator(documents(spark, ["a"]), vocabulary)
    )
    assert operator(documents(spark, []), vocabulary).collect() == []
