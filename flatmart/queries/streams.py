"""Queries that replay stored tables through the streaming jobs, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatmart.sources.datasets import Dataset
from flatmart.sources.warehouse import Warehouse
from flatmart.streaming import aggregates, ingest
from flatmart.streaming.replay import replay


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each downloaded file exactly once as it arrives, and return the raw table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        data.download_lines, partial(ingest.load_files, warehouse=warehouse), "file_id"
    )
    return ingest.raw_table_with_file_ids(warehouse).prepare().read()


def stream_stage_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and geocode transactions as they arrive, and return the stored rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = partial(
        ingest.stage_and_geocode, lookup=lambda: data.lookup, warehouse=warehouse
    )
    replay(data.transactions, job, "ingested_at")
    return ingest.geocoded_prices_table(warehouse).prepare().read().drop("batch_id")


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across overlapping loads, and return the stored records."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = partial(ingest.deduplicate_records, warehouse=warehouse)
    replay(data.transactions.unionByName(data.batch), job, "ingested_at")
    return ingest.distinct_records(warehouse).prepare().read()


def stream_mart_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly mart as transactions arrive, and return it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = partial(
        aggregates.maintain_monthly_mart,
        lookup=lambda: data.lookup,
        warehouse=warehouse,
    )
    replay(data.transactions, job, "ingested_at")
    return aggregates.monthly_mart_table(warehouse).prepare().read()


def stream_record_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the months that set a record price as transactions arrive, and return them."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = partial(aggregates.track_price_records, warehouse=warehouse)
    replay(data.transactions, job, "ingested_at")
    return aggregates.price_records_table(warehouse).prepare().read()


def stream_new_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue incoming streets that are missing from the lookup, and return the queue."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    job = partial(
        aggregates.queue_new_streets, lookup=lambda: data.lookup, warehouse=warehouse
    )
    replay(data.transactions.unionByName(data.batch), job, "ingested_at")
    return aggregates.street_queue_table(warehouse).prepare().read()


def stream_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped and failing rows per day as transactions arrive, and return the counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        data.transactions,
        partial(aggregates.monitor_data_quality, warehouse=warehouse),
        "ingested_at",
    )
    return aggregates.daily_quality_table(warehouse).prepare().read()
