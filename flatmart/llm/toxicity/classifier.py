"""A linear toxicity classifier trained on soft labels that a label model infers from many voters.

Follows the data programming approach (Ratner et al., 2016).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import mix64
from flatmart.llm.columns import bounded_sample, map_texts, sanitize_text
from flatmart.llm.text import WHITE_SPACE, Words
from flatmart.llm.toxicity.label_model import LabelModel
from flatmart.llm.toxicity.voters import SEED_VOTERS, TOXIC_RATE, Voters, mine_lexicons
from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize

# Under the prior, a text is clean unless a seed voter has a high hit rate. The L2 penalty shrinks
# weights towards these values instead of zero, so seed voters with no training hits still count.
_PRIOR_BIAS = -4.0
_PRIOR_WEIGHTS = (0.0, 2.0, 4.0, 1.0)
_PENALTY = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on per-voter hits. `label_model` is fitted to the `taught_by` voters."""

    voters: Voters
    bias: float
    weights: tuple[float, ...]
    taught_by: Voters
    label_model: LabelModel


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, else 0).

    The score depends only on the full text, so identical texts get identical scores. Null and empty
    texts are scored as having no hits. Does not shuffle.
    """
    weights = F.lit(list(model.weights))
    terms = F.zip_with(
        _build_features(F.col("score")), weights, lambda value, weight: value * weight
    )
    log_odds = F.aggregate(terms, F.lit(model.bias), lambda acc, term: acc + term)
    hits_df = model.voters.tallied(docs, text, "score")
    scored_df = hits_df.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    voters: Voters = SEED_VOTERS,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a model on `docs`, with optional gold `labels` (id, toxic: 0 or 1) for a subset.

    1. Mine lexicons from up to `max_examples` labelled documents and add them to the seed `voters`.
    2. Apply all voters to all documents, and fit the label model to the votes and all gold labels.
    3. Use its posterior as the soft label for up to `max_examples` documents, mine more terms from
       them, and fit the classifier on them. Each mining step keeps at most `max_terms` terms.

    Exact duplicates and most near-duplicates are removed from the examples. Label rows containing
    nulls are ignored, and conflicting labels for an id resolve to toxic. If `docs` is empty, the
    model uses only the seed voters.
    """
    corpus = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    if labels is None:
        labels = docs.limit(0).select(id_column, F.lit(0).alias("toxic"))
    gold_df = labels.select(
        F.col(id_column).alias("id"), F.col("toxic").cast("double")
    ).dropna()
    gold_df = gold_df.groupBy("id").agg(F.max("toxic").alias("toxic"))
    gold_df = materialize(gold_df.join(corpus.select("id").distinct(), "id", "semi"))

    gold_sample = bounded_sample(gold_df, "id", max_examples).select("id", "toxic")
    labelled_df = _sample_examples(
        corpus.join(F.broadcast(gold_sample), "id").drop("id"), max_examples
    )
    label_voters = voters.with_lexicons(mine_lexicons(labelled_df, max_terms))

    votes_df = materialize(label_voters.voted(corpus, "text").select("id", "votes"))
    label_model = LabelModel.fit(
        join_lookup(votes_df, gold_df, ["id"]), len(label_voters.names)
    )

    sample_df = label_voters.voted(
        _sample_examples(corpus.select("text"), max_examples), "text"
    )
    train_df = materialize(
        sample_df.withColumn("toxic", label_model.posterior(F.col("votes")))
    )
    feature_voters = label_voters.with_lexicons(
        mine_lexicons(train_df.select("text", "toxic"), max_terms)
    )
    features_df = feature_voters.tallied(train_df, "text", "tally").withColumn(
        "features", _build_features(F.col("tally"))
    )
    table = (
        features_df.select("sample_order", "toxic", "features")
        .toArrow()
        .sort_by("sample_order")
    )

    is_seed = np.isin(feature_voters.names, voters.names)
    prior = np.append(_PRIOR_BIAS, np.outer(is_seed, _PRIOR_WEIGHTS))
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(prior) - 1)
    )
    bias, *weights = _fit_logistic(features, table["toxic"].to_numpy(), prior).tolist()
    return ToxicityModel(
        feature_voters, bias, tuple(weights), label_voters, label_model
    )


def _build_features(counts: Column) -> Column:
    """Build four features per voter from its hit count.

    The features are a hit indicator, the hit rate on a fine and a coarse scale, and the coarse rate
    again if there are multiple hits. All are bounded to [0, 1] so that isolated hits do not
    accumulate in very long texts.
    """

    def build_voter_features(hits: Column) -> Column:
        density = hits / F.greatest(counts["n_words"], F.lit(1)) / TOXIC_RATE
        coarse = F.tanh(density)
        return F.array(
            F.sign(hits), F.tanh(4 * density), coarse, coarse * (hits > 1).cast("int")
        )

    return F.flatten(F.transform(counts["hits"], build_voter_features))


def _sample_examples(df: DataFrame, limit: int) -> DataFrame:
    return bounded_sample(
        df, "text", limit, alike=map_texts(_min_hashes, "long", "text")
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash of each text's three-word shingles. Trailing shingles may be shorter."""
    words = Words.split(texts, WHITE_SPACE)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], 2), 0)
    shingle_hashes = mix64(
        mix64(mix64(hashes) + np.roll(hashes, -1)) + np.roll(hashes, -2)
    )
    shingle_hashes[hashes == 0] = np.iinfo(np.uint64).max
    starts = words.offsets[:-1] + 2 * np.arange(len(texts))
    return pa.array(np.minimum.reduceat(shingle_hashes, starts).view(np.int64))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Minimise regularised cross-entropy on soft labels using Newton's method with step halving."""
    design = np.column_stack([np.ones(len(features)), features])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        penalty = _PENALTY / 2 * np.square(weights - prior).sum()
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + penalty

    weights = prior
    while True:
        predicted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (predicted - targets) + _PENALTY * (weights - prior)
        hessian = design.T * (predicted * (1 - predicted)) @ design
        step = np.linalg.solve(hessian + _PENALTY * np.eye(len(prior)), gradient)
        while (improvement := loss(weights) - loss(weights - step)) < 0:
            step /= 2
        weights = weights - step
        if not improvement > 1e-9:
            return weights
