"""Test the pipeline stages on targeted and edge-case documents. All text is synthetic."""

import pytest

import corpus_pipeline
from flatmart.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.support import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(100, 30)
LONG = generate_text(101, 30_000)
TEXTS = {
    1: f"You stupid, worthless idiot. {generate_text(1, 40)}",
    2: generate_text(2, 300),
    3: generate_text(2, 300).upper(),
    4: f"{generate_text(4, 50)} {ITEM}",
    5: f"{LONG} {ITEM}",
    6: f"{generate_text(6, 20)} jo@example.com",
    7: None,
    8: "",
    None: generate_text(9, 10),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in TEXTS.items()
    ]
    tables = {
        "documents": make_df(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA),
        "labels": make_df(
            spark, [(1, 1), (2, 0), (None, None)], "doc_id long, toxic int"
        ),
        "benchmark": make_df(spark, [(0, ITEM)], "item_id long, text string"),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("stage", "ids", "changed"),
    [
        ("toxicity", [None, 2, 2, 3, 4, 5, 6, 7, 8], {}),
        ("simhash_near_dedup", [None, 1, 2, 4, 5, 6, 7], {}),
        ("benchmark_decontamination", [None, 1, 2, 2, 3, 5, 6, 7, 8], {5: LONG}),
        (
            "pii",
            [None, 1, 2, 2, 3, 4, 5, 6, 7, 8],
            {6: f"{generate_text(6, 20)} [EMAIL]"},
        ),
    ],
)
def test_stage_affects_only_targeted_documents(spark, folder, stage, ids, changed):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = with_conflicting_columns(
        docs, "score", "predicted", "spans", "redacted", "contaminated"
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    texts = [(TEXTS | changed)[doc_id] for doc_id in ids]
    expected = [
        (doc_id, text, None, "web", len(text) if text else None)
        for doc_id, text in zip(ids, texts)
    ]
    assert [tuple(row.values()) for row in collect_sorted_by_id(result)] == expected


def test_run_tokenizes_cleaned_documents(spark, folder, library):
    cleaned_texts = {
        None: TEXTS[None],
        2: TEXTS[2],
        5: LONG,
        6: f"{generate_text(6, 20)} [EMAIL]",
        7: "",
    }
    encoded = {
        doc_id: library.encode(text, add_eos=True)
        for doc_id, text in cleaned_texts.items()
    }
    expected = [(doc_id, None, "web", ids, len(ids)) for doc_id, ids in encoded.items()]
    assert [
        tuple(row.values())
        for row in collect_sorted_by_id(corpus_pipeline.run(spark, folder))
    ] == expected


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, folder, stage):
    docs = with_conflicting_columns(
        make_df(spark, [], DOCUMENTS_SCHEMA), "ids", "n_tokens"
    )
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs, folder).collect() == []
