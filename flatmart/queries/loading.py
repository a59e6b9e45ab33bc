"""Queries for ingesting downloaded files and running a full refresh from them."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.functions.calendar import day_key
from flatmart.geocoding.responses import ResponseGeocoder
from flatmart.operators.joins import join_lookup
from flatmart.plans import load, refresh, restore
from flatmart.plans.runs import RunOutcome, Run
from flatmart.queries.inputs import create_warehouse_with_marts, create_raw_warehouse
from flatmart.queries.settings import RESTORE_TIME, RUN_TIME, SECOND_RUN_TIME
from flatmart.sources.datasets import Dataset
from flatmart.sources.downloads import DownloadBatch
from flatmart.sources.landing import LANDING_KEY
from flatmart.sources.warehouse import Warehouse


def load_transactions_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with the records from the downloaded files, and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_raw_warehouse(dataset)
    lines = dataset.download_lines
    load.load_transactions(lines, warehouse, RUN_TIME, backfill=True, allow_empty=True)
    return warehouse.raw.read()


def load_transactions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the downloaded files twice in one day, and return raw table counts by ingest date."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_raw_warehouse(dataset)
    for run_time in (RUN_TIME, SECOND_RUN_TIME):
        load.load_transactions(dataset.download_lines, warehouse, run_time)
    by_ingest_date = warehouse.raw.read_with_partition().groupBy("ingest_date")
    return by_ingest_date.agg(
        F.count_distinct("ingested_at").alias("load_count"),
        F.count("*").alias("row_count"),
        F.count("resale_price").alias("rows_with_price"),
    )


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded file would be accepted and what would be loaded from it."""
    return load.dry_run_load(Dataset(spark, data_dir).download_lines, RUN_TIME)


def load_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded files, and return the quarantined lines with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    load.load_transactions(Dataset(spark, data_dir).download_lines, warehouse, RUN_TIME)
    return warehouse.bad_lines.read().drop("ingested_at")


def restore_raw_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the transactions as date-partitioned CSV, and rebuild the raw table from that alone.

    The restore validates that each row's ingest date, returned as its landing key, matches its
    partition.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.landing.write_by_load_day(Dataset(spark, data_dir).transactions)
    restore.restore_raw(warehouse)
    restored = warehouse.raw.read_with_partition()
    return restored.withColumn(LANDING_KEY, day_key(F.col("ingest_date"))).drop(
        "ingest_date"
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, geocode, build and test from the downloaded files, and return the monthly mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(
        dataset.download_lines, ResponseGeocoder(dataset.responses), warehouse, RUN_TIME
    )
    return warehouse.mart_by_month.prepare().read()


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full refresh after geocoding, resume it the next day, and return output row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh_args = (
        dataset.download_lines,
        ResponseGeocoder(dataset.responses),
        warehouse,
    )
    refresh.full_refresh(
        *refresh_args, now=RUN_TIME, stop_after="geocode", allow_empty=True
    )
    refresh.full_refresh(*refresh_args, now=RUN_TIME + timedelta(days=1))

    tables = {"raw": warehouse.raw, "lookup": warehouse.lookup, **warehouse.marts}
    outputs = {
        "landed": warehouse.landing.read_day(RUN_TIME.date()),
        "enriched": warehouse.enriched.read_day(RUN_TIME.date()),
        "test_report": warehouse.test_report.read(),
        **{name: table.read() for name, table in tables.items()},
    }
    counts = [
        df.selectExpr(f"'{name}' AS dataset", "count(*) AS row_count")
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a populated warehouse four times, and report each run's outcome and metrics.

    The runs are, in order: strict on all files, lenient on rejected files, strict on accepted
    files, and lenient on all files.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_marts(dataset, dataset.lookup)
    lines = dataset.download_lines
    rejected_files = DownloadBatch(lines).files.filter("NOT accepted")
    rejected_lines, accepted_lines = (
        join_lookup(lines, rejected_files, ["file_id"], how) for how in ("semi", "anti")
    )
    outcome_labels = {
        RunOutcome.REFUSED: "refused",
        RunOutcome.UNREADABLE_MONTHS: "stopped",
    }

    def refresh_and_report(
        run_no: int, input_lines: DataFrame, strict: bool
    ) -> DataFrame:
        geocoder = ResponseGeocoder(dataset.responses)
        outcome = refresh.full_refresh(
            input_lines, geocoder, warehouse, RUN_TIME, strict=strict
        )
        mart = warehouse.mart_by_month.read()
        metrics = dict.fromkeys(["refused_files", "unreadable_months"]) | {
            **Run.last(warehouse, refresh.JOB).findings(),
            "raw_rows": warehouse.raw.read().count(),
            "lookup_rows": warehouse.lookup.read().count(),
            "mart_total": mart.agg(F.sum("transaction_count")).first()[0] or 0,
        }
        return spark.range(1).select(
            F.lit(run_no).alias("run_no"),
            F.lit(outcome_labels.get(outcome, "built")).alias("outcome"),
            *[F.lit(count).cast("long").alias(name) for name, count in metrics.items()],
        )

    runs = [
        (1, lines, True),
        (2, rejected_lines, False),
        (3, accepted_lines, True),
        (4, lines, False),
    ]
    return reduce(DataFrame.unionByName, [refresh_and_report(*run) for run in runs])


def rollback_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a built warehouse to an earlier point in time, and return its monthly mart."""
    dataset = Dataset(spark, data_dir)
    runs = dataset.lookup_runs
    latest_lookup = runs.filter(
        F.col("geocoded_at") == runs.select(F.max("geocoded_at")).scalar()
    )
    warehouse = create_warehouse_with_marts(dataset, latest_lookup)
    restore.roll_back(warehouse, RESTORE_TIME, runs)
    return warehouse.mart_by_month.read()
