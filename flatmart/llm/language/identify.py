"""Identify languages by lowest cross-entropy (bits per character) and reject poor fits."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import to_lists, to_structs
from flatmart.llm.columns import sanitize_text, with_struct_fields
from flatmart.llm.language.kneser_ney import count_ngrams, estimate_models
from flatmart.llm.language.scoring import Scorer, build_scorer
from flatmart.operators.reuse import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# One fold of the training texts is held out to calibrate scores and the rejection threshold.
CALIBRATION_FOLDS = 10
# Text length at which the variance of the cross-entropy is twice that of a long text.
_SHORT_TEXT_CHARS = 200
_SHARPNESS_GRID = [2.0**power for power in range(-4, 4)]
_RESULT_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_UNDETERMINED_RESULT = (UNDETERMINED, 0.0, None, True)


@dataclass(frozen=True)
class Calibration:
    """Calibrated scoring and rejection parameters for `languages`.

    `usually` holds each language's median cross-entropy on its own texts, in bits per character.
    A text is rejected if it exceeds that by more than `tolerance`, which is widened for short texts.
    """

    languages: list[str]
    sharpness: float
    usually: np.ndarray
    tolerance: float

    def decide(
        self, texts: pa.Array, entropies: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Compute the result columns of `identify_language`."""
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        scaled_tolerance = self.tolerance * np.sqrt(
            1 + _SHORT_TEXT_CHARS / np.maximum(lengths, 1)
        )
        predictions = to_structs(
            lang_pred=pa.array(self.languages).take(best_idx),
            score=np.exp(
                _log_posteriors(entropies, lengths, self.sharpness).max(axis=1)
            ),
            cross_entropy=min_entropy,
            rejected=min_entropy > self.usually[best_idx] + scaled_tolerance,
        )
        undetermined = pa.scalar(_UNDETERMINED_RESULT, predictions.type)
        return pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), predictions, undetermined
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """One model per language, in `calibration.languages` order. Both fields are None if untrained."""

    scorer: Scorer | None = None
    calibration: Calibration | None = None


def identify_language(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred`, `score`, `cross_entropy` and `rejected`, scoring the full text.

    `lang_pred` is the language with the lowest cross-entropy, with ties broken by name, and `score`
    is its calibrated probability among the trained languages. `rejected` is true if the text fits
    that language worse than nearly all of the language's own texts. If the text is null or has no
    letters, or the identifier is untrained, the result is `und` and rejected, with score 0 and null
    cross-entropy. Duplicate rows each get a result. No shuffle is needed if the models fit in a task.
    """
    if identifier.scorer is None:
        undetermined = F.struct(*map(F.lit, _UNDETERMINED_RESULT))
        return with_struct_fields(docs, undetermined.cast(f"struct<{_RESULT_SCHEMA}>"))
    return identifier.scorer.judged(
        docs, identifier.calibration.decide, _RESULT_SCHEMA, text
    )


def train_identifier(
    docs: DataFrame,
    language: str = "lang",
    text: str = "text",
    *,
    order: int = 5,
    false_rejections: float = 0.01,
    grams_per_task: int = 2_000_000,
) -> LanguageIdentifier:
    """Train and calibrate n-gram models on all rows with a language label, including duplicates.

    The models are not pruned. Tasks receive at most `grams_per_task` n-grams, and the rest are
    looked up with a join, which gives the same result. Calibration scores a holdout fold with
    models trained without it, targeting a false rejection rate of about `false_rejections`. If
    there are no holdout texts, no text containing a letter is rejected.
    """
    labelled = docs.select(F.col(language).cast("string"), sanitize_text(text)).toDF(
        "lang", "text"
    )
    labelled = labelled.dropna()
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{language} has over {MAX_LANGUAGES} values")
    if not languages:
        return LanguageIdentifier()

    # Group `i` counts language `i` excluding the holdout fold; group `n + i` includes it.
    n = len(languages)
    indexed = labelled.withColumn(
        "number", F.array_position(F.lit(languages), F.col("lang")) - 1
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    folds = indexed.select(
        (F.col("number") + n * is_holdout.cast("int")).alias("group"), "text"
    )
    groups = F.explode(F.sequence("group", F.col("group") % n + n, F.lit(n)))
    counts = (
        count_ngrams(folds, order).withColumn("group", groups).groupBy("group", "gram")
    )
    counts = materialize(counts.agg(F.sum("count").alias("count")))
    models = estimate_models(counts, order)
    calibration_scorer = build_scorer(
        models.filter(F.col("group") < n), n, order, grams_per_task
    )
    calibration = _calibrate(
        indexed.filter(is_holdout), calibration_scorer, languages, false_rejections
    )
    full_models = models.filter(F.col("group") >= n).withColumn(
        "group", F.col("group") - n
    )
    return LanguageIdentifier(
        build_scorer(full_models, n, order, grams_per_task), calibration
    )


def _calibrate(
    holdout: DataFrame, scorer: Scorer, languages: list[str], false_rejections: float
) -> Calibration:
    """Fit the maximum-likelihood sharpness, median cross-entropies and rejection tolerance."""

    def score_holdout(
        _: pa.Array, entropies: np.ndarray, lengths: np.ndarray, labels: pa.Array
    ) -> pa.Array:
        label_idx = np.arange(len(labels)), labels.to_numpy()
        log_probs = np.column_stack(
            [_log_posteriors(entropies, lengths, s)[label_idx] for s in _SHARPNESS_GRID]
        )
        offsets = np.arange(len(labels) + 1) * len(_SHARPNESS_GRID)
        return to_structs(
            bits=entropies[label_idx],
            length=lengths,
            fits=to_lists(log_probs.ravel(), offsets),
        )

    result_type = "bits double, length long, fits array<double>"
    scored = scorer.judged(holdout, score_holdout, result_type, "text", "number")
    scored = materialize(scored.filter("length > 0").drop("text").distinct())
    log_likelihoods = [F.sum(F.col("fits")[i]) for i in range(len(_SHARPNESS_GRID))]
    summary = (
        scored.groupBy("number")
        .agg(F.percentile_approx("bits", 0.5), *log_likelihoods)
        .collect()
    )
    median_entropies = np.full(len(languages), np.inf)
    if not summary:
        return Calibration(languages, 1.0, median_entropies, np.inf)
    summary = np.array(sorted(summary))
    median_entropies[summary[:, 0].astype(int)] = summary[:, 1]
    excess_entropy = F.col("bits") - F.lit(median_entropies.tolist())[F.col("number")]
    scaled_excess = excess_entropy / F.sqrt(1 + _SHORT_TEXT_CHARS / F.col("length"))
    tolerance = scored.agg(
        F.percentile_approx(scaled_excess, 1 - false_rejections)
    ).first()[0]
    sharpness = _SHARPNESS_GRID[summary[:, 2:].sum(axis=0).round(3).argmax()]
    return Calibration(languages, sharpness, median_entropies, tolerance)


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute a log-softmax, scaling only by sqrt(length) since characters are not independent."""
    logits = -sharpness * np.sqrt(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
