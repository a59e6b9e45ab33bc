"""Tests for the PII regexes, CRF, network and tagger. All addresses and numbers are synthetic."""

from dataclasses import astuple, replace
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from flatmart.llm.pii import crf
from flatmart.llm.pii.detect import detect_pii
from flatmart.llm.pii.examples import bootstrap_examples, generate_fake_value
from flatmart.llm.pii.network import Network
from flatmart.llm.pii.patterns import PII_KINDS, find_regex_spans
from flatmart.llm.pii.tagger import train_tagger
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        bootstrap_examples(documents(spark, [generate_text(n, 200) for n in range(50)]))
    )


def test_regex_spans_match_reference_patterns():
    rng = Random(0)
    fragments = [
        *"a1.@_+- (é",
        "0255.",
        "256.",
        "12.3",
        "b.c",
        "4111 1111 1111 1111",
        "+1234567890",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert sorted(
            find_regex_spans(text), key=lambda span: span[1]
        ) == brute_force.find_pii_spans(text)


def test_regexes_handle_long_character_runs():
    text = f"{'a' * 10**6} @ {'1' * 10**6} {'0' * 5000}1.2.3.4"
    assert [kind for kind, _, _ in find_regex_spans(text)] == ["ip"]


def test_crf_matches_brute_force_path_scoring():
    rng = np.random.default_rng(1)
    for _ in range(30):
        emissions, transitions = 3 * rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
        scores = {
            path: emissions[range(5), path].sum()
            + transitions[[0, *path], [*path, 0]].sum()
            for path in product(range(3), repeat=5)
        }
        best_path = max(scores, key=scores.get)
        stacked = np.vstack([emissions[:2], emissions])
        assert (
            tuple(crf.viterbi_decode(stacked, np.array([0, 2, 7]), transitions)[2:])
            == best_path
        )

        loss, _, _ = crf.loss_and_gradients(
            emissions[..., None], transitions, np.array([best_path]).T
        )
        assert loss == pytest.approx(
            np.logaddexp.reduce(list(scores.values())) - scores[best_path]
        )
        entity_bounds = (emissions + crf.certainty_margins(transitions))[:, 1:].max(
            axis=1
        )
        assert not np.array(best_path)[emissions[:, 0] > entity_bounds].any()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    shapes = [param.shape for param in astuple(Network.initial(np.arange(6), 3, rng))]
    weights = [rng.normal(0, 0.4, shape) for shape in shapes]
    batch = rng.integers(6, size=(7, 2)), rng.integers(3, size=(7, 2))
    for weight, gradient in zip(
        weights, astuple(Network(*weights).loss_and_gradients(*batch)[1])
    ):
        epsilon = rng.normal(0, 1e-6, weight.shape)
        losses = []
        for delta in (epsilon, -2 * epsilon, epsilon):
            weight += delta
            losses.append(Network(*weights).loss_and_gradients(*batch)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * epsilon).sum(), rel=1e-4
        )


def test_detects_held_out_values_regardless_of_window_alignment(spark, tagger):
    rng, filler = Random(99), generate_text(1000, 150)
    injected_pii = [
        (PII_KINDS[i % 4], i + 1, generate_fake_value(PII_KINDS[i % 4], rng))
        for i in range(500)
    ]
    texts = [
        f"{filler[: start - 1]} {value} {filler}" for _, start, value in injected_pii
    ]
    actual = collect_sorted_by_id(detect_pii(documents(spark, texts), tagger))
    exact_match_base_flags = [
        span["base"]
        for (kind, start, value), row in zip(injected_pii, actual)
        for span in row["spans"]
        if (span["kind"], span["start"], span["end"])
        == (kind, start, start + len(value))
    ]
    assert len(exact_match_base_flags) > 0.9 * len(texts)
    assert sum(exact_match_base_flags) < 0.4 * len(texts)


def test_spans_are_unaffected_by_pruning_and_window_size(tagger, monkeypatch):
    texts = pa.array(
        [
            f"{generate_text(n, 40)} (212) 555-0147 {generate_text(n, n)}"
            for n in range(20)
        ]
    )
    baseline = list(tagger.spans(texts))
    assert len(baseline) == 20
    assert list(replace(tagger, core=5, margin=48).spans(texts)) == baseline
    monkeypatch.setattr(
        crf, "certainty_margins", lambda transitions: np.full(len(transitions), np.inf)
    )
    assert list(tagger.spans(texts)) == baseline


def test_redacts_pii_and_preserves_clean_and_edge_case_texts(spark, tagger):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "On 2024-03-05 v1.2.3 cost $1,234.50 at example.com",
        "4111111111111112",
    ]
    long_text = generate_text(5, 60_000)
    redactions = {
        "🙂 jo@example.com, 10.0.0.1.": "🙂 [EMAIL], [IP].",
        "+378282246310005 is two kinds": "[PHONE] is two kinds",
        f"{long_text} 212-555-0147": f"{long_text} [PHONE]",
    }
    docs = with_conflicting_columns(
        documents(spark, [*clean_texts, *redactions]), "spans", "redacted"
    )
    actual = collect_sorted_by_id(detect_pii(docs, tagger))
    assert [row["redacted"] for row in actual] == [*clean_texts, *redactions.values()]
    assert [tuple(span.values()) for span in actual[-2]["spans"]] == [
        ("phone", 0, 16, True),
        ("card", 1, 16, True),
    ]


def test_regex_detection_works_without_training_data(spark):
    untrained_tagger = train_tagger(bootstrap_examples(documents(spark, [])))
    assert (
        detect_pii(documents(spark, ["a@b.c"]), untrained_tagger).first().redacted
        == "[EMAIL]"
    )
    assert detect_pii(documents(spark, []), untrained_tagger).isEmpty()
