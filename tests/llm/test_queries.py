"""Test the corpus queries on the sample tables."""

import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

from flatmart.llm import queries, sql
from tests.llm import brute_force
from tests.llm.support import collect_sorted_by_id
from tests.support import assert_matches_sql


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(data_dir: str, name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


@pytest.fixture
def beside_documents(spark, medium_data):
    """Return a function that runs a query and pairs each document with its single result row."""

    def run_query(query) -> list[tuple[dict, dict]]:
        rows = collect_sorted_by_id(query(spark, medium_data))
        return list(zip(table(medium_data, "documents"), rows, strict=True))

    return run_query


def test_benchmark_overlap(spark, medium_data):
    actual = queries.benchmark_overlap(spark, medium_data)
    assert_matches_sql(actual, sql.BENCHMARK_OVERLAP, medium_data)


def test_nearest_vectors(spark, medium_data):
    actual = queries.nearest_vectors(spark, medium_data)
    assert_matches_sql(actual, sql.NEAREST_VECTORS, medium_data)


def test_token_counts_approximate_encoded_lengths(beside_documents, library):
    pairs = beside_documents(queries.token_counts)
    expected_total = sum(len(library.encode(doc["text"])) for doc, _ in pairs)
    assert sum(row["n_tokens"] for _, row in pairs) == pytest.approx(
        expected_total, rel=0.05
    )


def test_token_round_trip(beside_documents, library):
    for doc, row in beside_documents(queries.token_round_trip):
        ids = library.encode(doc["text"], add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(library.decode(ids))
        assert tuple(row.values()) == (doc["doc_id"], len(ids), *digests)


def test_simhash_groups(beside_documents):
    pairs = beside_documents(queries.simhash_groups)
    fingerprints = {doc["doc_id"]: brute_force.simhash(doc["text"]) for doc, _ in pairs}
    components = brute_force.hamming_components(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert [tuple(row.values()) for _, row in pairs] == expected


def test_removes_duplicate_passages_and_preserves_other_documents(beside_documents):
    pairs = beside_documents(queries.deduplicated_passages)
    before, after = (
        {row["doc_id"]: row["text"] for row in rows} for rows in zip(*pairs)
    )
    changed_ids = {doc_id for doc_id, text in before.items() if after[doc_id] != text}
    assert changed_ids == set(
        brute_force.find_duplicate_word_positions(before, 50, 0.8)
    )
    assert not brute_force.find_duplicate_word_positions(after, 50, 0.8)


def test_toxicity_of_held_out_documents(beside_documents, medium_data):
    labels = {row["doc_id"]: row["toxic"] for row in table(medium_data, "labels")}
    rows = [row for _, row in beside_documents(queries.toxicity_scores)]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    ]
    assert outcomes.count((1, 1)) > 2 * (
        outcomes.count((1, 0)) + outcomes.count((0, 1))
    )


def test_language_of_held_out_documents(beside_documents):
    pairs = beside_documents(queries.document_languages)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for _, row in pairs
    )
    is_correct = [
        doc["lang"] == row["lang_pred"] for doc, row in pairs if row["held_out"]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_pii_spans_match_brute_force(beside_documents):
    for doc, row in beside_documents(queries.personal_data):
        spans = brute_force.find_pii_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            [span[0] for span in spans].count(kind) for kind in brute_force.PII_PATTERNS
        ]
        assert tuple(row.values()) == (
            doc["doc_id"],
            *counts,
            sha256(serialized),
            serialized,
        )


def test_page_texts_match_article_content(spark, medium_data):
    actual = collect_sorted_by_id(queries.page_texts(spark, medium_data), "page_id")
    for page, row in zip(table(medium_data, "pages"), actual, strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<.*?>", "", b)) for b in re.split("<p>", article)
        ]
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        assert tuple(row.values()) == (page["page_id"], page["url"], text, len(text))
