"""End-to-end CLI tests using CSV files on disk."""

import pyarrow.parquet as pq
import pytest

from flatmart import cli, schemas
from tests.support import (
    HEADER,
    make_arrow_table,
    assert_same_rows,
    make_csv_line,
    snapshot_files,
    make_df,
    make_sale,
    make_lookup_row,
    to_sorted_tuples,
)


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a command in the test SparkSession and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args, day=5: cli.main(["--run-time", f"2024-03-0{day}T02:00", *args])


@pytest.fixture
def downloads(tmp_path):
    """Return a function that writes a CSV to a new directory and returns its --downloads option."""

    def write_download(dir_name: str, *lines: str) -> str:
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "sales.csv").write_text("\n".join([HEADER, *lines]))
        return f"--downloads={tmp_path / dir_name}"

    return write_download


@pytest.fixture
def gazetteer(tmp_path):
    path = tmp_path / "gazetteer.parquet"
    pq.write_table(
        make_arrow_table([(1, "Mill Rd", "12", 1.0, 2.0)], schemas.GAZETTEER), path
    )
    return f"--gazetteer={path}"


@pytest.fixture
def at(warehouse):
    return f"--warehouse={warehouse.root.path}"


def test_jobs_run_individually(run, warehouse, at, downloads, gazetteer, capsys):
    downloads_arg = downloads("in", make_csv_line())
    assert (
        run("load", at, downloads_arg, "--dry-run") == 0 and not warehouse.root.exists()
    )
    assert (
        run("load", at, downloads_arg, day=4) == 0
        and run("load", at, downloads_arg) == 0
    )

    before = snapshot_files(warehouse.root.path)
    assert run("geocode", at, gazetteer, "--dry-run") == 0
    assert (
        "MILL RD" in capsys.readouterr().out
        and snapshot_files(warehouse.root.path) == before
    )

    for command in (
        ["repair"],
        ["geocode", gazetteer],
        ["build", "--strict"],
        ["test"],
    ):
        assert run(*command, at) == 0
    mart_df = warehouse.mart_by_month.read()
    assert_same_rows(mart_df.select("transaction_count", "latitude"), [(1, 1.0)])
    statement = "SELECT lower(town) FROM stage_prices JOIN mart_by_month USING (town)"
    assert run("sql", at, statement) == 0 and "alderby" in capsys.readouterr().out
    for town, is_shown in {"ALDERBY": True, "BRACKEN": False}.items():
        assert (
            run("dashboard", "price-trend", at, "--town", town, "--end=2024-01-01") == 0
        )
        assert ("400000" in capsys.readouterr().out) == is_shown
    assert run("restore", at) == 0 and warehouse.raw.read().count() == 1


def test_failed_data_tests_return_nonzero_exit_code(
    run, warehouse, at, downloads, gazetteer
):
    assert run("refresh", at, downloads("first", make_csv_line()), gazetteer) == 0
    downloads_arg = downloads(
        "second", make_csv_line(), make_csv_line(flat_type="LOFT")
    )
    assert run("update", at, downloads_arg, gazetteer, day=6) == 1
    assert warehouse.raw.read().count() == warehouse.mart_by_month.read().count() == 2
    assert run("test", at) == 1


@pytest.fixture
def error_pages(tmp_path):
    """Return the --downloads option for a directory of 25 fake HTML error pages."""
    (tmp_path / "errors").mkdir()
    for index in range(25):
        (tmp_path / f"errors/{index}.csv").write_text("<html>\n502 Bad Gateway")
    return f"--downloads={tmp_path / 'errors'}"


def test_every_rejected_file_is_reported(run, at, error_pages, capsys, caplog):
    assert run("load", at, error_pages, "--strict") == 1
    assert caplog.text.count(" lacks ") == 25 and "refused files: 25" in caplog.text
    assert run("load", at, error_pages, "--dry-run") == 0
    assert capsys.readouterr().out.count("False") == 25


def test_invalid_downloads_fail_and_leave_warehouse_unchanged(
    run, warehouse, at, downloads, gazetteer, error_pages, caplog
):
    def snapshot_layers(*layers: str) -> list[dict]:
        return [snapshot_files((warehouse.root / layer).path) for layer in layers]

    assert run("refresh", at, downloads("good", make_csv_line()), gazetteer) == 0
    before = snapshot_layers("marts", "landing", "raw", "quarantine")
    invalid_month_arg = downloads(
        "slashed", make_csv_line(block="1"), make_csv_line(month="2024/01")
    )
    assert run("refresh", at, error_pages, gazetteer) == 1
    assert run("load", at, downloads("header_only"), "--backfill") == 1
    assert run("update", at, error_pages, gazetteer, "--strict") == 1
    assert snapshot_layers("marts", "landing", "raw", "quarantine") == before

    assert run("update", at, invalid_month_arg, gazetteer, "--strict") == 1
    assert snapshot_layers("marts", "landing", "raw") == before[:3]
    assert run("refresh", at, invalid_month_arg, gazetteer, "--strict") == 1
    assert (
        snapshot_layers("marts") == before[:1]
        and caplog.messages.count("unreadable months: 1") == 2
    )


def test_restore_recovers_raw_table_after_each_job(
    spark, run, warehouse, at, downloads, gazetteer, tmp_path
):
    def write_sales(dir_name: str, blocks: str) -> str:
        return downloads(dir_name, *(make_csv_line(block=block) for block in blocks))

    runs_path = tmp_path / "runs.parquet"
    pq.write_table(
        make_arrow_table([make_lookup_row("MILL RD")], schemas.LOOKUP), runs_path
    )
    jobs = [
        (1, ["refresh", write_sales("first", "x"), gazetteer], "x"),
        (2, ["refresh", write_sales("second", "aab"), gazetteer], "aab"),
        (3, ["update", write_sales("third", "abc"), gazetteer], "aabc"),
        (4, ["load", write_sales("morning", "d")], "aabcd"),
        (4, ["load", write_sales("evening", "ae")], "aaabcde"),
        (
            5,
            ["rollback", "--to=2024-03-03T02:00", f"--lookup-runs={runs_path}"],
            "aabc",
        ),
        (
            6,
            [
                "stream",
                "load",
                write_sales("inbox", "f").replace("--downloads", "--inbox"),
            ],
            "aabcf",
        ),
    ]
    for day, command, expected_blocks in jobs:
        assert run(*command, at, day=day) == 0
        stored_rows = to_sorted_tuples(warehouse.raw.read())
        warehouse.raw.replace(make_df(spark, []))
        assert run("restore", at) == 0
        assert to_sorted_tuples(warehouse.raw.read()) == stored_rows
        assert "".join(sorted(row[3] for row in stored_rows)) == expected_blocks


def test_restore_requires_force_to_drop_rows_missing_from_landing(
    spark, run, warehouse, at, downloads
):
    assert run("load", at, downloads("in", make_csv_line())) == 0
    warehouse.raw.append(make_df(spark, [make_sale(town="UNLANDED")]))
    assert run("restore", at) == 1 and warehouse.raw.read().count() == 2
    assert run("restore", at, "--force") == 0 and warehouse.raw.read().count() == 1


def test_stream_processes_available_files_once_and_exits(
    run, warehouse, at, downloads, tmp_path
):
    downloads("inbox", make_csv_line())
    for _ in range(2):
        assert run("stream", "load", at, f"--inbox={tmp_path / 'inbox'}") == 0
    assert warehouse.raw.read().count() == 1


def test_query_result_is_written_to_new_directory(spark, run, small_data, tmp_path):
    output_dir = str(tmp_path / "profile")
    assert (
        run("query", "raw_column_profile", "--data", small_data, "--output", output_dir)
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 11
