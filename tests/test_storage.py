"""Test table storage, the CSV landing zone and the shared directory."""

import random
from contextlib import suppress
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from flatmart import schemas
from flatmart.operators.reuse import materialize
from flatmart.plans.restore import restore_raw
from flatmart.schemas import SOURCE_COLUMNS, SchemaMismatchError
from flatmart.sources.filesystem import Location, shared_folder
from flatmart.sources.tables import Table, IncompleteRewriteError
from tests.support import (
    INGESTED_AT,
    SimulatedCrash,
    assert_same_rows,
    snapshot_files,
    make_df,
    make_sale,
    stop,
)

NEXT_DAY = INGESTED_AT + timedelta(days=1)
TWO_DAY_SALES = [make_sale(), make_sale(), make_sale(ingested_at=NEXT_DAY)]
DAY = date(2026, 3, 5)


def list_partitions(table: Table) -> list[str]:
    return [name for name in table.location.names() if "=" in name]


def test_raw_table_is_partitioned_by_utc_day(spark, warehouse):
    warehouse.raw.replace(make_df(spark, TWO_DAY_SALES), regroup=True)
    assert list_partitions(warehouse.raw) == [
        "ingest_date=2024-02-03",
        "ingest_date=2024-02-04",
    ]
    assert_same_rows(warehouse.raw.read(), TWO_DAY_SALES)


def test_replace_drops_all_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, setting
):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse.raw.replace(make_df(spark, TWO_DAY_SALES))
    warehouse.raw.replace(make_df(spark, [make_sale(town="NEW")]))
    assert_same_rows(warehouse.raw.read(), [make_sale(town="NEW")])


@pytest.mark.parametrize("write", [Table.append, Table.replace, Table.rewrite])
@pytest.mark.parametrize(
    "columns",
    [["* EXCEPT (town)"], ["*", "1 AS extra"], ["* EXCEPT (block)", "12 AS block"]],
)
def test_schema_mismatch_leaves_table_unchanged(spark, warehouse, write, columns):
    warehouse.raw.replace(make_df(spark, [make_sale()]))
    files_before = snapshot_files(warehouse.root.path)
    with pytest.raises(SchemaMismatchError):
        write(warehouse.raw, make_df(spark, [make_sale()]).selectExpr(*columns))
    assert snapshot_files(warehouse.root.path) == files_before


def test_failed_rewrite_leaves_table_unchanged(spark, warehouse):
    raw = warehouse.raw
    raw.replace(make_df(spark, TWO_DAY_SALES))
    with pytest.raises(Exception, match="broken input"):
        raw.rewrite(raw.read().filter("assert_true(town = '', 'broken input') IS NULL"))
    assert_same_rows(raw.prepare().read(), TWO_DAY_SALES)


def test_rewrite_interrupted_after_truncation_is_recovered_once(
    spark, warehouse, monkeypatch
):
    raw = warehouse.raw
    raw.replace(make_df(spark, TWO_DAY_SALES))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_replace_from", stop)
        raw.rewrite(raw.read().distinct())
    make_df(spark, []).write.mode("overwrite").parquet(raw.location.path)
    with pytest.raises(IncompleteRewriteError):
        raw.read()

    raw.append(make_df(spark, [make_sale(town="LATER")]))
    assert_same_rows(
        raw.prepare().read(), [*TWO_DAY_SALES[1:], make_sale(town="LATER")]
    )


@pytest.mark.parametrize("moves", range(7))
def test_raw_rewrite_moves_files_into_place_and_recovers_from_crash_at_any_move(
    spark, warehouse, monkeypatch, moves
):
    raw = warehouse.raw
    new_rows = [row | {"town": "NEW"} for row in TWO_DAY_SALES]
    raw.replace(make_df(spark, TWO_DAY_SALES))
    side_effects = iter([Location.move_to] * moves + [stop])
    with monkeypatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(
            Location, "move_to", lambda *locations: next(side_effects)(*locations)
        )
        raw.rewrite(make_df(spark, new_rows))
    written_files = sorted(
        path.name for path in Path(warehouse.root.path).rglob("*.parquet")
    )

    assert_same_rows(raw.prepare().read(), new_rows)
    assert (
        sorted(path.name for path in Path(warehouse.root.path).rglob("*.parquet"))
        == written_files
    )
    backup_df = spark.read.parquet(
        f"{raw.location.path}.replaced", recursiveFileLookup=True
    )
    assert_same_rows(backup_df, TWO_DAY_SALES)


def test_restore_rejects_row_in_wrong_date_partition(spark, warehouse):
    warehouse.landing.write_day(make_df(spark, [make_sale()]), DAY)
    with pytest.raises(Exception, match="another day"):
        restore_raw(warehouse)


def test_append_once_adds_only_missing_rows_on_retry(spark, warehouse):
    existing_sale = make_sale(ingested_at=INGESTED_AT + timedelta(seconds=1))
    attempt_marker = warehouse.root / "attempted"
    attempt_marker.touch()
    warehouse.raw.replace(make_df(spark, [existing_sale, make_sale()]))
    for _ in range(2):
        warehouse.raw.append_once(make_df(spark, TWO_DAY_SALES), attempt_marker)
    assert_same_rows(warehouse.raw.read(), [existing_sale, *TWO_DAY_SALES])


def test_upsert_matches_null_keys(spark, warehouse):
    table = warehouse.table(
        "scores", schemas.build_schema(key=schemas.TEXT, score=schemas.INT)
    )
    table.upsert(make_df(spark, [("a", 1), (None, 1)], table.schema), ["key"])
    table.upsert(make_df(spark, [("", 2), (None, 2)], table.schema), ["key"])
    assert_same_rows(table.read(), [("a", 1), ("", 2), (None, 2)])


def test_interrupted_upsert_recovers_and_leaves_other_partitions_unchanged(
    spark, warehouse, monkeypatch
):
    raw = warehouse.raw
    raw.replace(
        make_df(
            spark, [make_sale(), make_sale(block="7"), make_sale(ingested_at=NEXT_DAY)]
        )
    )
    next_day_files = snapshot_files((raw.location / "ingest_date=2024-02-04").path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_replace_from", stop)
        raw.upsert(make_df(spark, [make_sale(town="NEW")]), ["ingested_at", "block"])

    expected = [
        make_sale(town="NEW"),
        make_sale(block="7"),
        make_sale(ingested_at=NEXT_DAY),
    ]
    assert_same_rows(raw.prepare().read(), expected)
    assert (
        next_day_files
        and snapshot_files((raw.location / "ingest_date=2024-02-04").path)
        == next_day_files
    )


def test_landing_round_trips_arbitrary_text(spark, warehouse):
    # Build synthetic text from characters and tokens that CSV tools often mishandle.
    invisible_chars = "\0\x85\N{LINE SEPARATOR}\N{ZERO WIDTH NO-BREAK SPACE}"
    tokens = [*"\"',\\\r\n\t #aé", *invisible_chars, "\r\n", "NA"]
    rng = random.Random(1)

    def generate_value() -> str | None:
        return rng.choice([None, "".join(rng.choices(tokens, k=rng.randrange(5)))])

    rows = [
        make_sale(**{column: generate_value() for column in SOURCE_COLUMNS})
        for _ in range(2_000)
    ]
    rows += [
        make_sale(**dict(zip(SOURCE_COLUMNS, SOURCE_COLUMNS))),
        make_sale(flat_model='"\n' * 50_000),
    ]
    warehouse.landing.write_day(make_df(spark, rows), DAY)
    assert_same_rows(warehouse.landing.read_day(DAY), rows)


def test_write_by_load_day_preserves_other_partitions(spark, warehouse):
    warehouse.landing.write_by_load_day(make_df(spark, TWO_DAY_SALES))
    warehouse.landing.write_by_load_day(make_df(spark, [make_sale(town="AGAIN")]))
    landed_df = warehouse.landing.read_all().select("landing_key", "town")
    assert_same_rows(landed_df, [("20240203", "AGAIN"), ("20240204", "ALDERBY")])


def test_landed_file_with_mismatched_header_is_rejected(spark, warehouse):
    landing_dir = warehouse.landing.write_day(make_df(spark, [make_sale()]), DAY)
    swapped_header = ["town", "month", *schemas.RAW.names[2:]]
    Path(landing_dir.path, "foreign.csv").write_text(
        ",".join(swapped_header) + "\n" + "," * 11 + "\n"
    )
    with pytest.raises(Exception, match="foreign.csv"):
        warehouse.landing.read_day(DAY).collect()


def test_materialize_writes_to_shared_directory(spark):
    shared_path = shared_folder(spark).uri().partition(":")[2]
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
