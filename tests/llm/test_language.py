"""Test Kneser-Ney models against the textbook recursion, and language ID on synthetic languages."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from flatmart.llm.language import kneser_ney
from flatmart.llm.language.identify import identify_language, train_identifier
from flatmart.llm.language.scoring import ArrayScorer, TableScorer, build_scorer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "ab ed if og uk al em in ro up ar es it ov".split(),
    "cc": "ка ло ми ну пе ра".split(),
}
LABELLED_SCHEMA = "lang string, text string"


def trigrams(text: str) -> list[str]:
    padded = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d]+", text.lower())
    )
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def smoothed_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    lower_order_prob = smoothed_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    context_counts = {
        seen: count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    }
    discounted_probs = {
        seen: (count - n1 / (n1 + 2 * n2)) / sum(context_counts.values())
        for seen, count in context_counts.items()
    }
    return (
        discounted_probs.get(ngram, 0)
        + (1 - sum(discounted_probs.values())) * lower_order_prob
    )


@pytest.mark.parametrize(
    ("grams_per_task", "kind"),
    [(10_000, ArrayScorer), (120, TableScorer), (0, TableScorer)],
)
def test_cross_entropy_matches_recursive_reference(spark, grams_per_task, kind):
    train_texts = [generate_text(1, 200), "Ä, 12 b!", "", generate_text(2, 50)]
    train_df = make_df(
        spark, [(0, text) for text in train_texts], "group long, text string"
    )
    model_df = kneser_ney.estimate_models(kneser_ney.count_ngrams(train_df, 3), 3)
    scorer = build_scorer(model_df, 2, 3, grams_per_task)
    assert isinstance(scorer, kind)
    ngrams_in_memory = (
        scorer.bits.size if kind is TableScorer else len(scorer.models[0].grams)
    )
    assert min(1, grams_per_task) <= ngrams_in_memory <= grams_per_task

    def to_struct(texts, entropies, lengths):
        return pa.StructArray.from_arrays(list(entropies.T), ["learned", "empty"])

    counts = Counter(ngram for text in train_texts for ngram in trigrams(text))
    texts = [generate_text(3, 12), "  UNSEEN ä; letters", "b", "b"]
    expected = [
        -sum(math.log2(smoothed_probability(counts, ngram)) for ngram in ngrams)
        / len(ngrams)
        for ngrams in map(trigrams, texts)
    ]
    docs = documents(spark, texts)
    actual = collect_sorted_by_id(
        scorer.judged(docs, to_struct, "learned double, empty double", "text")
    )
    assert [row["learned"] for row in actual] == pytest.approx(expected, rel=1e-5)
    assert [row["empty"] for row in actual] == pytest.approx([16] * len(texts))


def test_table_scorer_matches_in_memory_scorer(spark):
    labelled = [
        (lang, generate_text(n, 20, LANGUAGES[lang]))
        for lang in LANGUAGES
        for n in range(60)
    ]
    train_df = make_df(spark, labelled, LABELLED_SCHEMA)
    texts = [
        generate_text(99, 3000, syllables) for syllables in LANGUAGES.values()
    ] + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(
        documents(spark, texts), "digest", "bits", "length", "rare", "score"
    )
    table_identifier = train_identifier(train_df, grams_per_task=900)
    assert isinstance(table_identifier.scorer, TableScorer)

    expected = collect_sorted_by_id(identify_language(docs, train_identifier(train_df)))
    for row in expected:
        row.update(
            {name: pytest.approx(row[name]) for name in ("score", "cross_entropy")}
        )
    assert collect_sorted_by_id(identify_language(docs, table_identifier)) == expected
    assert identify_language(documents(spark, []), table_identifier).isEmpty()


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark):
    labelled = [
        (lang, generate_text(seed, 5 + seed % 90, syllables))
        for lang, syllables in LANGUAGES.items()
        for seed in range(600)
    ]
    edge_cases = [(None, "ignored"), ("aa", None), ("aa", ""), labelled[0]]
    train_df = make_df(spark, labelled[::2] + edge_cases, LABELLED_SCHEMA)
    identifier = train_identifier(with_conflicting_columns(train_df, "number"))
    held_out = [*labelled[1::2], ("bb", generate_text(1, 60_000, LANGUAGES["bb"]))]
    texts = [text for _, text in held_out] + [
        "Whatever this is, none of the three has such words."
    ]
    docs = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS + ["12 + 3"]), "score", "lang_pred"
    )
    actual = collect_sorted_by_id(identify_language(docs, identifier))
    known, (unknown, *rest) = actual[: len(held_out)], actual[len(held_out) :]

    assert [row["lang_pred"] for row in known] == [lang for lang, _ in held_out]
    assert all(0.9 < row["score"] <= 1 for row in known)
    assert sum(row["rejected"] for row in known) < 0.05 * len(known)
    assert unknown["rejected"] and unknown["lang_pred"] in LANGUAGES
    non_alphabetic = rest[:4] + rest[-1:]
    undetermined = [
        (row["lang_pred"], row["score"], row["rejected"]) for row in non_alphabetic
    ]
    assert undetermined == [("und", 0, True)] * 5
    assert all(row["lang_pred"] in LANGUAGES for row in rest[4:-1])


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], "und"), ([("zz", "same"), ("yy", "same")], "yy"), ([("xx", None)], "xx")],
)
def test_handles_empty_or_minimal_training_data(spark, training, expected):
    identifier = train_identifier(make_df(spark, training, LABELLED_SCHEMA))
    actual = collect_sorted_by_id(
        identify_language(documents(spark, ["same", None]), identifier)
    )
    assert [row["lang_pred"] for row in actual] == [expected, "und"]
    assert identify_language(documents(spark, []), identifier).isEmpty()
