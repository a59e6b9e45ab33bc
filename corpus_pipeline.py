"""Preprocess raw documents into training tokens: filter toxic text, remove near duplicates and
benchmark contamination, redact PII, and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
corpus tables. All but the last return the `documents` schema, with `n_chars` recomputed where the
text changed; any other input column is dropped, regardless of its name.

Null text is treated as empty and stays null. Nulls in other columns pass through, text is never
truncated, and empty input produces empty output. Duplicate rows are processed identically, except
that the deduplication stage keeps only one of them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.llm.corpus import (
    DOCUMENT_COLUMNS,
    Corpus,
    load_default_vocabulary,
    repartition_if_small,
)
from flatmart.llm.decontamination.overlap import find_contamination
from flatmart.llm.dedup.simhash import drop_near_duplicates
from flatmart.llm.pii.detect import detect_pii
from flatmart.llm.pii.examples import bootstrap_examples
from flatmart.llm.pii.tagger import train_tagger
from flatmart.llm.tokens.codec import encode
from flatmart.llm.toxicity.classifier import score_toxicity, train_toxicity
from flatmart.operators.reuse import materialize_with_cleanup


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the documents and their labels, and drop those predicted toxic."""
    docs = _select_documents(docs)
    model = train_toxicity(docs, Corpus(spark, sf_dir).training_labels)
    return score_toxicity(docs, model).filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(
        _select_documents(docs), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and strip smaller benchmark overlaps from the rest."""
    flagged_docs = find_contamination(
        _select_documents(docs), Corpus(spark, sf_dir).benchmark
    )
    return _replace_text(flagged_docs.filter("NOT contaminated"), "clean_text")


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its entity type."""
    docs = _select_documents(docs)
    return _replace_text(
        detect_pii(docs, train_tagger(bootstrap_examples(docs))), "redacted"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids`, ending in the EOS token, and the token count."""
    encoded = encode(_select_documents(docs), load_default_vocabulary(), add_end=True)
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "ids", n_tokens)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact_pii),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result to the shared directory as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(*DOCUMENT_COLUMNS))


def _replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    is_unchanged = F.col(new_text_col).eqNullSafe(F.col("text"))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length(new_text_col))
    return docs.withColumns({"text": F.col(new_text_col), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )
