"""Streaming job tests, including recovery from a crash between a batch's write and its commit."""

import os
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from flatmart import schemas
from flatmart.plans.build import build_models
from flatmart.queries import streams
from flatmart.queries.catalog import QUERIES
from flatmart.queries.sql import statement
from flatmart.sources import filesystem
from flatmart.streaming import aggregates, ingest
from flatmart.streaming.replay import replay
from flatmart.streaming.runner import (
    run_until_caught_up,
    read_parquet_stream,
    read_text_stream,
)
from tests.support import (
    HEADER,
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    make_csv_line,
    make_df,
    make_sale,
    make_lookup_row,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends raw rows to the input directory and runs a job on them."""
    input_dir = str(tmp_path / "inbox")

    def append_and_process(job, *rows) -> None:
        make_df(spark, rows).write.mode("append").parquet(input_dir)
        run_until_caught_up(job(read_parquet_stream(spark, input_dir)))

    return append_and_process


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_batch_retry_is_idempotent(spark, odd_data, monkeypatch, name):
    original_foreach_batch = DataStreamWriter.foreachBatch
    processed_batch_ids = []

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise SimulatedCrash

        return original_foreach_batch(writer, write_and_crash_once)

    def run_with_restart(job):
        try:
            run_until_caught_up(job)
        except StreamingQueryException:
            run_until_caught_up(job)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(
        "flatmart.streaming.replay.run_until_caught_up", run_with_restart
    )
    monkeypatch.setattr(streams, "replay", partial(replay, deliveries=3))
    assert_matches_sql(QUERIES[name](spark, odd_data), statement(name), odd_data)
    assert processed_batch_ids[:3] == [0, 1, 1]


def test_csv_files_are_loaded_once_and_rejected_file_does_not_fail_stream(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    file_batches = [
        {
            "a.csv": [HEADER, make_csv_line(), make_csv_line()],
            "error.csv": ["<html>", make_csv_line()],
        },
        {"b.csv": ["note," + HEADER, "x," + make_csv_line(town="BRACKEN"), '"']},
    ]
    for files in file_batches:
        for name, lines in files.items():
            (input_dir / name).write_text("\n".join(lines))
        run_until_caught_up(
            ingest.load_files(read_text_stream(spark, str(input_dir)), warehouse)
        )

    assert_same_rows(
        warehouse.raw.read().select("town"), [("ALDERBY",)] * 2 + [("BRACKEN",)]
    )
    assert_same_rows(
        warehouse.refused_files.read().select("file_name"), [("error.csv",)]
    )
    assert_same_rows(
        warehouse.bad_lines.read().select("file_name", "line_no"), [("b.csv", 3)]
    )


def test_old_file_is_loaded_and_batches_leave_no_scratch_folders(
    spark, warehouse, tmp_path, monkeypatch
):
    scratch_dir = (warehouse.root / "scratch").make_folder()
    input_dir = tmp_path / "inbox"
    monkeypatch.setattr(filesystem, "shared_folder", lambda session: scratch_dir)
    input_dir.mkdir()
    for name, mtime in {"new.csv": 1_700_000_000, "old.csv": 1_600_000_000}.items():
        (input_dir / name).write_text(f"{HEADER}\n{make_csv_line()}")
        os.utime(input_dir / name, (mtime, mtime))
        run_until_caught_up(
            ingest.load_files(read_text_stream(spark, str(input_dir)), warehouse)
        )
    assert warehouse.raw.read().count() == 2
    assert scratch_dir.names() == []


def test_late_arriving_sale_invalidates_later_price_records(warehouse, deliver):
    job = partial(aggregates.track_price_records, warehouse=warehouse)
    price_records = aggregates.price_records_table(warehouse)
    deliver(
        job, *[make_sale(month=f"2024-0{n}", resale_price=str(n)) for n in (2, 3, 4)]
    )
    assert price_records.read().count() == 3

    deliver(job, make_sale(month="2024-01", resale_price="3"))
    expected = [(date(2024, 1, 1), 3.0, None), (date(2024, 4, 1), 4.0, 3.0)]
    assert_same_rows(price_records.read().drop("town", "flat_type"), expected)


def test_monthly_mart_is_current_after_every_batch(spark, warehouse, deliver):
    read_lookup = partial(make_df, spark, [], schemas.LOOKUP)
    job = partial(
        aggregates.maintain_monthly_mart, lookup=read_lookup, warehouse=warehouse
    )
    medians = []
    for prices in (["5"], [None], ["1", "2"]):
        deliver(job, *[make_sale(resale_price=price) for price in prices])
        mart_df = aggregates.monthly_mart_table(warehouse).read()
        medians += [row.median_resale_price for row in mart_df.collect()]
    assert medians == [5, 5, 2]


def test_stream_preserves_batch_mart_and_skips_unaffected_partitions(
    spark, warehouse, deliver
):
    read_lookup = partial(make_df, spark, [], schemas.LOOKUP)
    build_models(make_df(spark, [make_sale()] * 3), read_lookup(), warehouse)
    job = partial(
        aggregates.maintain_monthly_mart, lookup=read_lookup, warehouse=warehouse
    )
    deliver(job, make_sale(resale_price="900000"), make_sale(month="2020-01"))
    # Corrupt the 2024-01 tallies partition so that any batch reading it would fail.
    (partition_file,) = Path(warehouse.root.path).glob(
        "streams/*/tallies/month=2024-01-01/*.parquet"
    )
    partition_file.write_text("not Parquet")
    deliver(job, make_sale(month="2020-01"))

    metric_columns = "transaction_count", "median_resale_price"
    assert_same_rows(
        warehouse.mart_by_month.read().select(*metric_columns), [(3, 400_000.0)]
    )
    streaming_mart_df = (
        aggregates.monthly_mart_table(warehouse).read().select(*metric_columns)
    )
    assert_same_rows(streaming_mart_df, [(1, 900_000.0), (2, 400_000.0)])


def test_mistyped_year_does_not_fail_monthly_mart_job(spark, warehouse, deliver):
    read_lookup = partial(make_df, spark, [], schemas.LOOKUP)
    job = partial(
        aggregates.maintain_monthly_mart, lookup=read_lookup, warehouse=warehouse
    )
    deliver(job, make_sale(month="0024-01"))
    assert aggregates.monthly_mart_table(warehouse).read().first().month == date(
        24, 1, 1
    )


def test_geocoded_street_is_removed_from_queue(spark, warehouse, deliver):
    lookup_table = warehouse.lookup.prepare()
    job = partial(
        aggregates.queue_new_streets, lookup=lookup_table.read, warehouse=warehouse
    )
    deliver(job, make_sale(), make_sale(street_name="NEW RD"))
    lookup_table.replace(make_df(spark, [make_lookup_row("MILL RD")], schemas.LOOKUP))
    deliver(job, make_sale(street_name="NEW RD"))
    queue_df = aggregates.street_queue_table(warehouse).read()
    assert_same_rows(queue_df.select("street_name", "row_count"), [("NEW RD", 2)])
