"""Tests for parsing and loading downloaded CSV files. All malformed lines are synthetic."""

import csv
import logging
import random
from datetime import UTC, datetime

import pytest

from flatmart import schemas
from flatmart.plans import load
from flatmart.schemas import DOWNLOAD_LINES, SOURCE_COLUMNS
from flatmart.sources.downloads import NULL_TOKENS, DownloadBatch, read_download_folder
from flatmart.sources.landing import LandingArea
from tests.support import (
    HEADER,
    assert_same_rows,
    make_csv_line,
    make_download_lines,
    make_df,
    make_sale,
)

RUN_TIME = datetime(2026, 3, 5, 2, tzinfo=UTC)


@pytest.fixture
def lines(spark):
    accepted_file = [
        HEADER,
        make_csv_line(),
        make_csv_line(),
        "",
        make_csv_line(town='"OPEN'),
        make_csv_line() + ",surplus",
    ]
    rejected_file = [
        HEADER.replace("town", "Town").replace(",block", ""),
        make_csv_line(),
    ]
    return make_df(
        spark, make_download_lines(accepted_file, rejected_file), DOWNLOAD_LINES
    )


def test_parser_matches_python_csv_module_on_valid_quoting(spark):
    rng = random.Random(2)
    tokens = [*"\"',\\\t #\0aé\x85\N{ZERO WIDTH NO-BREAK SPACE}", "NA", "007"]

    def make_random_field() -> str:
        text = "".join(rng.choices(tokens, k=rng.randrange(4)))
        needs_quotes = '"' in text or "," in text or rng.random() < 0.3
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    csv_lines = [
        ",".join(make_random_field() for _ in range(rng.randint(1, 11)))
        for _ in range(3_000)
    ]
    csv_lines.append(",".join(['"' + 'a,""' * 20_000 + '"'] * 3))
    expected = [
        ([None if value in NULL_TOKENS else value for value in row] + [None] * 11)[:11]
        for row in csv.reader(filter(None, csv_lines), strict=True)
    ]
    records_df = DownloadBatch(
        make_df(spark, make_download_lines([HEADER, *csv_lines]), DOWNLOAD_LINES)
    ).records()
    assert_same_rows(records_df.select(*SOURCE_COLUMNS), expected)


def test_byte_order_mark_is_stripped_only_from_header(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    batch = DownloadBatch(
        make_df(
            spark,
            make_download_lines([bom + HEADER, bom + make_csv_line()]),
            DOWNLOAD_LINES,
        )
    )
    assert batch.records().first().month == f"{bom}2024-01"


def test_batch_parses_files_with_different_column_counts(spark):
    wide_file = ["extra," * 200 + HEADER, "x," * 200 + make_csv_line(town="WIDE")]
    batch = DownloadBatch(
        make_df(
            spark,
            make_download_lines([HEADER, make_csv_line()], wide_file),
            DOWNLOAD_LINES,
        )
    )
    assert_same_rows(batch.records().select("town"), [("ALDERBY",), ("WIDE",)])


def test_malformed_lines_are_tagged_with_error_type(spark):
    errors_by_line = {
        'a,"b': "broken_quoting",
        'a,b"c': "broken_quoting",
        '"a"b': "broken_quoting",
        'a, "b"': "broken_quoting",
        '"a\nb"': "line_break",
        "a\r": "line_break",
        "," * 11: "surplus_fields",
    }
    batch = DownloadBatch(
        make_df(spark, make_download_lines([HEADER, *errors_by_line]), DOWNLOAD_LINES)
    )
    assert_same_rows(
        batch.bad_lines().select("line_text", "fault"), errors_by_line.items()
    )
    assert batch.records().isEmpty()


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2_000)
    files = {
        "large.csv": [HEADER, *(make_csv_line(block=str(n)) for n in range(200))],
        "tiny.csv": [""],
    }
    for name, content in files.items():
        (tmp_path / name).write_text("".join(f"{line}\r\n" for line in content))
    result_df = read_download_folder(spark, str(tmp_path)).select(
        "file_name", "line_no", "line_text"
    )
    expected = [
        (name, *line)
        for name, content in files.items()
        for line in enumerate(content, 1)
    ]
    assert_same_rows(result_df, expected)


def test_load_appends_lands_quarantines_and_reports(spark, warehouse, lines, caplog):
    warehouse.raw.replace(make_df(spark, [make_sale(town="EARLIER")]))
    summary = load.load_transactions(lines, warehouse, RUN_TIME)

    loaded_rows = [make_sale(ingested_at=RUN_TIME)] * 2
    assert (summary.rows_loaded, summary.write_mode) == (2, "append")
    assert summary.folder.endswith("20260305")
    assert_same_rows(warehouse.raw.read(), [make_sale(town="EARLIER"), *loaded_rows])
    assert_same_rows(warehouse.landing.read_day(RUN_TIME.date()), loaded_rows)
    bad_lines_df = warehouse.bad_lines.read().select("file_name", "line_no")
    assert_same_rows(bad_lines_df, [("1", 5), ("1", 6)])
    assert_same_rows(warehouse.refused_files.read(), [("2", "block,town", RUN_TIME)])
    assert "file 2 lacks block,town" in caplog.text


def test_backfill_overwrites_table_and_supports_custom_landing_area(
    spark, warehouse, lines
):
    warehouse.raw.replace(make_df(spark, [make_sale(town="EARLIER")]))
    custom_landing = LandingArea(warehouse.root / "elsewhere", schemas.RAW)
    (custom_landing.location / "unrelated").touch()
    summary = load.load_transactions(
        lines, warehouse, RUN_TIME, backfill=True, landing=custom_landing
    )

    assert summary.write_mode == "replace"
    assert_same_rows(warehouse.raw.read(), [make_sale(ingested_at=RUN_TIME)] * 2)
    assert custom_landing.location.names() == ["landing_key=20260305", "unrelated"]
    assert not warehouse.landing.location.exists()


def test_strict_load_fails_before_any_write(warehouse, lines):
    with pytest.raises(
        load.DownloadRejectedError, match="refused files: 1"
    ) as exc_info:
        load.load_transactions(lines, warehouse, RUN_TIME, strict=True)
    assert_same_rows(exc_info.value.report.drop("arrived_at"), [("2", "block,town")])
    assert not warehouse.root.exists()


def test_dry_run_logs_schema_and_sample_records(lines, caplog):
    with caplog.at_level(logging.INFO, "flatmart"):
        report_df = load.dry_run_load(lines, RUN_TIME)
    assert_same_rows(
        report_df, [(1, True, "", 4, 2, 2), (2, False, "block,town", 1, 0, 0)]
    )
    assert "ingested_at:timestamp" in caplog.text and "ALDERBY" in caplog.text
