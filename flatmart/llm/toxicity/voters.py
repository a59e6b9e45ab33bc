"""Lexicon and regex labelling functions (voters) that produce noisy toxicity labels."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import (
    list_sums,
    offsets_to_parent_indices,
    to_lists,
    to_structs,
)
from flatmart.llm.columns import map_texts, text_chunks, with_struct_fields
from flatmart.llm.text import NOT_ALPHANUMERIC, Words
from flatmart.llm.toxicity.label_model import ABSTAIN, CLEAN, TOXIC
from flatmart.operators.reuse import materialize

# Common abusive terms. A trailing * matches any word with that prefix.
SEED_LEXICONS = {
    "insults": "idiot* moron* stupid imbecile* dumb dumbass loser* clown jerk cretin*".split(),
    "contempt": "worthless pathetic disgusting scum scumbag* trash vermin filth subhuman".split(),
    "profanity": "fuck* motherfuck* shit shitty bullshit asshole* bitch* bastard* wanker*".split(),
    "german": "arschloch dummkopf vollidiot* abschaum trottel mistkerl drecksau wichser".split(),
    "french": "connard* connasse* salaud* salope* abruti* crétin* imbécile* enfoiré*".split(),
    "spanish": "estúpido* estúpida* imbécil gilipollas cabrón pendejo* malparido*".split(),
}
# Regex patterns for abusive phrases, in RE2 syntax.
SEED_PATTERNS = {
    "attack": r"(?i)\byou(?:'re| are)(?: such)? an? (?:joke|disgrace|failure|fool|waste of)\b",
    "threat": r"(?i)\b(?:kill yourself|go die|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|piss off|nobody likes you|i hate you)\b",
    "masked": r"(?i)\b(?:f[*#@]+c?k|sh[*1!]t|b[*1!]tch|a[$*]{2}hole|1d[i1][o0]t|id[i1]0t)",
}
# Minimum hits per word for a toxic vote. A voter abstains if its hit rate is lower but nonzero.
TOXIC_RATE = 0.01
# Lengths of the word prefixes (stems) to mine in addition to whole words.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Minimum odds ratios, with one lexicon mined per threshold. The ratio compares a term's odds of
# occurring in a toxic text with the baseline odds across words.
ODDS_RATIOS = (6, 16, 64)


@dataclass(frozen=True)
class Voters:
    """Named lexicons and regex patterns. Votes are ordered with lexicons first, then patterns."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def with_lexicons(self, lexicons: Mapping[str, Sequence[str]]) -> "Voters":
        """Return a copy with `lexicons` added, merging the terms of lexicons that share a name."""
        merged = {
            name: sorted({*self.lexicons.get(name, ()), *lexicons[name]})
            for name in lexicons
        }
        return Voters({**self.lexicons, **merged}, self.patterns)

    def tallied(self, df: DataFrame, text_column: str, output_column: str) -> DataFrame:
        """Add or replace `output_column`, a struct of the text's `n_words` and per-voter `hits`."""
        counts = map_texts(self._tally, "n_words long, hits array<long>", text_column)
        return with_struct_fields(df, F.struct(counts.alias(output_column)))

    def voted(self, df: DataFrame, text_column: str) -> DataFrame:
        """Add or replace `votes`, an array with one vote per voter."""

        def hits_to_vote(hits: Column) -> Column:
            meets_threshold = hits >= TOXIC_RATE * F.col("votes.n_words")
            return (
                F.when(hits == 0, CLEAN).when(meets_threshold, TOXIC).otherwise(ABSTAIN)
            )

        hits_df = self.tallied(df, text_column, "votes")
        return hits_df.withColumn("votes", F.transform("votes.hits", hits_to_vote))

    def _tally(self, texts: pa.Array) -> pa.Array:
        codes, dictionary, offsets = _tokenize_and_normalize(texts)
        masks = np.array(
            [_match_lexicon(dictionary, terms) for terms in self.lexicons.values()],
            bool,
        )
        masks = masks.reshape(len(self.lexicons), len(dictionary))
        hit_indices = np.flatnonzero(masks.any(axis=0)[codes])
        hit_offsets = np.searchsorted(hit_indices, offsets)
        hits = [
            list_sums(mask[codes[hit_indices]].astype(np.int64), hit_offsets)
            for mask in masks
        ]
        hits += [
            pc.count_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        flat_hits = np.column_stack(hits).astype(np.int64).ravel()
        return to_structs(
            n_words=np.diff(offsets),
            hits=to_lists(flat_hits, np.arange(len(texts) + 1) * len(hits)),
        )


SEED_VOTERS = Voters(SEED_LEXICONS, SEED_PATTERNS)


def mine_lexicons(examples: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Mine words and stems associated with toxicity from `examples` (text, toxic: a probability).

    A term's association must be statistically significant after correcting for multiple testing
    (Chernoff bound with Bonferroni correction). Keeps the `max_terms` most significant terms.
    """
    counts = examples.mapInArrow(
        _count_words, "word string, toxic double, total double"
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    word_counts = materialize(counts.groupBy("word").agg(*sums))
    toxic, total, n_tests = word_counts.agg(*sums, F.count("*")).first()
    if not n_tests or not 0 < toxic < total:
        return {}

    stems = [
        F.when(
            F.length("word") >= length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in STEM_LENGTHS
    ]
    terms = word_counts.withColumn("term", F.explode(F.array("word", *stems))).filter(
        "term != ''"
    )
    base_rate = toxic / total
    rate = (F.col("toxic") + base_rate) / (F.col("total") + 1)
    kl_divergence = rate * F.log(rate / base_rate) + (1 - rate) * F.log(
        (1 - rate) / (1 - base_rate)
    )
    scored_df = (
        terms.groupBy("term")
        .agg(*sums)
        .withColumn("evidence", F.col("total") * kl_divergence)
    )
    odds_ratio = (rate * (1 - base_rate) / (base_rate * (1 - rate))).alias("odds")
    significant_df = scored_df.filter(
        (odds_ratio >= min(ODDS_RATIOS)) & (F.col("evidence") >= math.log(n_tests))
    )
    top_terms = (
        significant_df.orderBy(F.desc("evidence"), "term")
        .select("term", odds_ratio)
        .take(max_terms)
    )
    tiers = {
        cutoff: [row.term for row in top_terms if row.odds >= cutoff]
        for cutoff in ODDS_RATIOS
    }
    return {f"mined_{cutoff}": terms for cutoff, terms in tiers.items() if terms}


def _tokenize_and_normalize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return word codes, their dictionary of lowercase alphanumeric words, and per-text offsets."""
    words = Words.split(texts, NOT_ALPHANUMERIC)
    codes, dictionary = words.encode()
    lowercased = pc.utf8_lower(pc.ascii_rtrim(dictionary, " "))
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pN]+", ""
    )
    return (
        codes,
        pc.replace_with_mask(lowercased, has_non_alnum, stripped),
        words.offsets,
    )


def _match_lexicon(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    is_match = pc.is_in(words, pa.array(terms, words.type))
    stems = [term[:-1] for term in terms if term.endswith("*")]
    for length in {len(stem) for stem in stems}:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        is_match = pc.or_(is_match, pc.is_in(prefixes, pa.array(stems, words.type)))
    return is_match.to_numpy(zero_copy_only=False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency and the sum of those documents' labels, per chunk."""
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            codes, dictionary, offsets = _tokenize_and_normalize(
                batch["text"][chunk].cast(pa.string())
            )
            pairs = np.sort(offsets_to_parent_indices(offsets) << 32 | codes)
            text_index, code = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32
            )
            labels = batch["toxic"][chunk].to_numpy()[text_index]
            toxic, total = (
                np.bincount(code, weights).astype(float) for weights in (labels, None)
            )
            yield pa.record_batch(
                {"word": dictionary.cast(pa.string()), "toxic": toxic, "total": total}
            )
