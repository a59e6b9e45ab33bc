"""Queries that run each corpus operator on its full table, given a Spark session and a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.llm import search
from flatmart.llm.corpus import (
    Corpus,
    load_default_vocabulary,
    is_language_holdout,
    is_toxicity_holdout,
)
from flatmart.llm.decontamination.overlap import find_contamination
from flatmart.llm.dedup.passages import remove_repeated_passages
from flatmart.llm.dedup.simhash import near_duplicate_groups
from flatmart.llm.language.identify import identify_language, train_identifier
from flatmart.llm.pages.extract import extract_main_text, train_extractor
from flatmart.llm.pii.detect import detect_pii
from flatmart.llm.pii.examples import bootstrap_examples
from flatmart.llm.pii.patterns import PII_KINDS
from flatmart.llm.pii.tagger import train_tagger
from flatmart.llm.tokens.codec import encode
from flatmart.llm.tokens.counts import count_tokens
from flatmart.llm.toxicity.classifier import score_toxicity, train_toxicity

# Vectors are quantized to integers in steps of 1/1024, and every 100th id is used as a query.
VECTOR_SCALE, QUERY_SPACING = 1024, 100


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pre-tokens and unigram tokens in each document."""
    counts = count_tokens(Corpus(spark, folder).documents, load_default_vocabulary())
    return counts.select("doc_id", "n_pre_tokens", "n_tokens")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: overlap size, matched items and word spans."""
    corpus = Corpus(spark, folder)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("spans"), "first_word", "end_word").alias("word_spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(Corpus(spark, folder).documents)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents and return the cleaned text and removed spans."""
    return remove_repeated_passages(Corpus(spark, folder).documents).select(
        "doc_id",
        F.col("clean_text").alias("text"),
        "n_removed_words",
        _format_spans(F.col("removed"), "start", "end").alias("removed_spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents
    scored = score_toxicity(docs, train_toxicity(docs, corpus.training_labels))
    return scored.select(
        "doc_id", is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 100th vector, find the 10 other vectors with the highest inner product."""
    vector = search.quantize("embedding", VECTOR_SCALE)
    vectors = Corpus(spark, folder).embeddings.select("vec_id", vector.alias("vector"))
    return search.top_k(
        vectors.filter(F.col("vec_id") % QUERY_SPACING == 0), vectors, k=10
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` documents."""
    docs = Corpus(spark, folder).documents.withColumn("held_out", is_language_holdout())
    predictions = identify_language(docs, train_identifier(docs.filter("NOT held_out")))
    detail_cols = "cross_entropy", "rejected"
    return predictions.select("doc_id", "held_out", "lang_pred", "score", *detail_cols)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a hash of the base (regex) spans, plus all spans."""
    docs = Corpus(spark, folder).documents
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return detect_pii(docs, train_tagger(bootstrap_examples(docs))).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count (including EOS) and hashes of its ids and decoded text."""
    docs = Corpus(spark, folder).documents
    return encode(
        docs, load_default_vocabulary(), add_end=True, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = Corpus(spark, folder).pages
    extracted = extract_main_text(pages, train_extractor(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(formatted, ",")
