"""Tests for the labelling functions, label model and classifier. All toxic text is synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatmart.llm.toxicity.classifier import score_toxicity, train_toxicity
from flatmart.llm.toxicity.label_model import ABSTAIN, CLEAN, TOXIC, LabelModel
from flatmart.llm.toxicity.voters import Voters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"


def test_votes_reflect_whole_word_stem_and_pattern_match_rates(spark):
    voters = Voters({"word": ["oaf"], "stem": ["büffel*"]}, {"phrase": "go away"})
    texts = [
        "“OAF”, BÜFFELKOPF!",
        "loaf oafs go away",
        f"oaf {generate_text(0, 400)}",
        None,
    ]
    assert [
        row["votes"]
        for row in collect_sorted_by_id(voters.voted(documents(spark, texts), "text"))
    ] == [
        [TOXIC, TOXIC, CLEAN],
        [CLEAN, CLEAN, TOXIC],
        [ABSTAIN, CLEAN, CLEAN],
        [CLEAN, CLEAN, CLEAN],
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.9, 0.85, 0.85, 0.6]
    true_labels = rng.random(20_000) < 0.3
    is_toxic_vote = true_labels[:, None] == (
        rng.random((len(true_labels), 6)) < accuracies
    )
    votes = np.where(is_toxic_vote, TOXIC, CLEAN)[:, [0, 1, 2, 3, 4, 5, 5]]
    votes_df = make_df(spark, zip(votes.tolist()), "votes array<int>, toxic double")
    model = LabelModel.fit(votes_df, 7)

    assert model.accuracies == pytest.approx([*accuracies, 0.6], abs=0.03)
    assert model.correlations[5, 6] > 0.5 > 100 * model.correlations[0, 1]
    assert ((model.posterior_of(votes) > 0.5) == true_labels).mean() > 0.98
    rows = (
        votes_df.distinct()
        .withColumn("posterior", model.posterior(F.col("votes")))
        .collect()
    )
    expected = model.posterior_of(np.array([row.votes for row in rows]))
    assert [row.posterior for row in rows] == pytest.approx(expected)


def test_learns_new_toxic_terms_from_labels_and_detects_them_in_held_out_texts(spark):
    rng = Random(1)
    toxic_terms = [
        ["idiot", "scum"],
        [f"zorg{syllable}" for syllable in SYLLABLES],
        *[[]] * 10,
    ]
    texts = [
        " ".join(
            [generate_text(i, 100), *rng.choices(toxic_terms[i % 12] or [""], k=3)]
        )
        for i in range(900)
    ]
    true_labels = [int(i % 12 < 2) for i in range(900)]
    label_rows = [
        *enumerate(true_labels[:400]),
        (0, 0),
        (5, None),
        (None, 1),
        (10**6, 1),
    ]
    edge_cases = [*EDGE_CASE_TEXTS, f"{generate_text(0, 60_000)} {'zorgba ' * 1500}"]
    docs = with_conflicting_columns(
        documents(spark, texts + edge_cases), "score", "votes", "toxic", "predicted"
    )
    model = train_toxicity(
        docs, make_df(spark, label_rows, LABELS_SCHEMA), max_examples=700
    )

    actual = collect_sorted_by_id(score_toxicity(docs, model))
    assert [row["predicted"] for row in actual] == [
        *true_labels,
        *[0] * len(EDGE_CASE_TEXTS),
        1,
    ]
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert actual[900]["score"] == actual[901]["score"]


def test_falls_back_to_default_voters_without_training_data(spark):
    model = train_toxicity(documents(spark, []))
    texts = [
        "Shut up, you worthless idiot.",
        "Espèce de connard",
        "The trains run on time.",
        None,
    ]
    actual = collect_sorted_by_id(score_toxicity(documents(spark, texts), model))
    assert [row["predicted"] for row in actual] == [1, 1, 0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()
