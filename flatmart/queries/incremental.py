"""Queries for incremental loads and repairs of stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.analytics import revisions
from flatmart.geocoding.responses import ResponseGeocoder
from flatmart.models import changes, marts
from flatmart.models.staging import stage_prices
from flatmart.operators.joins import join_null_safe
from flatmart.operators.reuse import materialize
from flatmart.operators.tasks import run_concurrently
from flatmart.plans import incremental, repair
from flatmart.queries.inputs import (
    create_warehouse_with_marts,
    read_staged_prices,
    create_raw_warehouse,
)
from flatmart.queries.settings import RESTATED_SINCE, RUN_TIME
from flatmart.sources.datasets import Dataset
from flatmart.sources.tables import Table
from flatmart.sources.warehouse import Warehouse


def _with_actions(
    table: Table, changed_rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the table's rows with their change `action`, or 'kept' for unchanged rows."""
    joined = join_null_safe(
        table.read(), changed_rows.select(*join_keys, "action"), join_keys, "left"
    )
    return joined.fillna("kept", ["action"])


def incremental_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the batch rows that are newer than the latest stored month."""
    dataset = Dataset(spark, data_dir)
    return incremental.append_new_months(
        dataset.batch, create_raw_warehouse(dataset)
    ).rows


def incremental_dedup_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the batch against the raw table, then append and return the new records."""
    dataset = Dataset(spark, data_dir)
    return incremental.append_new_records(
        dataset.batch, create_raw_warehouse(dataset)
    ).rows


def incremental_geocode_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode only new and failed streets, and return the updated lookup with each row's action."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.lookup.replace(dataset.lookup)
    geocoder = ResponseGeocoder(dataset.responses)
    changed_rows = incremental.upsert_lookup(
        dataset.batch, geocoder, warehouse, RUN_TIME
    )
    return _with_actions(warehouse.lookup, changed_rows, ["street_name"])


def incremental_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch's new sales into the trends mart, and return it with each row's action."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    new_records, _ = run_concurrently(
        spark,
        lambda: materialize(
            changes.filter_new_records(dataset.transactions, dataset.batch)
        ),
        lambda: warehouse.mart_price_trends.replace(
            marts.price_trends(read_staged_prices(spark, data_dir))
        ),
    )
    all_prices = stage_prices(dataset.transactions.unionByName(new_records))
    changed_rows = incremental.merge_price_trends(
        stage_prices(new_records), all_prices, warehouse
    )
    return _with_actions(warehouse.mart_price_trends, changed_rows, marts.QUARTER_GRAIN)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch incrementally to a built warehouse, and return its monthly mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_marts(dataset, dataset.lookup)
    geocoder = ResponseGeocoder(dataset.responses)
    incremental.incremental_refresh(dataset.batch, geocoder, warehouse, RUN_TIME)
    return warehouse.mart_by_month.read()


def replace_restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the restated months of the staged table, and return a summary of each month."""
    warehouse = Warehouse.scratch(spark)
    warehouse.staged_by_month.replace(read_staged_prices(spark, data_dir), regroup=True)
    restated = repair.apply_restatement(
        Dataset(spark, data_dir).batch, RESTATED_SINCE, warehouse
    )
    by_month = warehouse.staged_by_month.read().groupBy("month")
    summary = by_month.agg(
        F.count("*").alias("row_count"),
        F.sum("resale_price").alias("price_total"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    replaced_months = restated.selectExpr("month", "true AS replaced").distinct()
    return summary.join(replaced_months, "month", "left").fillna(False, ["replaced"])


def remove_reloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates introduced by later loads from the raw table, and return the table."""
    warehouse = create_raw_warehouse(Dataset(spark, data_dir))
    repair.remove_reloads(warehouse)
    return warehouse.raw.read()


def source_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for recent months that were inserted or deleted at the source."""
    dataset = Dataset(spark, data_dir)
    return changes.detect_source_changes(
        dataset.transactions, dataset.batch, RESTATED_SINCE
    )


def median_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows revised each monthly median after its initial load."""
    return revisions.median_revisions(Dataset(spark, data_dir).transactions)
