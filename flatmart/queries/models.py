"""Queries for the staging views, the marts and the feature table."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.models import features, marts, staging
from flatmart.operators.sizes import limit_split_size
from flatmart.plans import build, publish
from flatmart.queries.inputs import (
    create_warehouse_with_marts,
    read_staged_prices,
    overwrite_and_read,
)
from flatmart.queries.settings import AS_OF
from flatmart.sources.datasets import Dataset
from flatmart.sources.tables import Table
from flatmart.sources.warehouse import Warehouse


def stage_prices(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Clean and cast the transactions. Report unparseable months, or raise if `strict`."""
    raw_df = Dataset(spark, data_dir).transactions
    build.check_months(raw_df, strict)
    return staging.stage_prices(raw_df)


def stage_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the successfully geocoded streets with normalized names."""
    return staging.stage_locations(Dataset(spark, data_dir).lookup)


def sale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales with numeric price per square metre, storey and remaining lease."""
    return features.sale_features(Dataset(spark, data_dir).transactions)


def _write_and_read_mart(table: Table, mart: DataFrame) -> DataFrame:
    with limit_split_size(mart):
        return overwrite_and_read(table, mart)


def mart_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write sale counts, prices, area and coordinates per month, town and flat type."""
    mart = marts.by_month(
        read_staged_prices(spark, data_dir), stage_locations(spark, data_dir)
    )
    return _write_and_read_mart(Warehouse.scratch(spark).mart_by_month, mart)


def approx_mart_medians(
    spark: SparkSession, data_dir: str, accuracy: int = marts.DEFAULT_MEDIAN_ACCURACY
) -> DataFrame:
    """Build the monthly mart with approximate medians in a single shuffle."""
    locations_df = stage_locations(spark, data_dir)
    return marts.by_month(read_staged_prices(spark, data_dir), locations_df, accuracy)


def mart_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the last 24 months' prices and affordability per town and flat type."""
    mart = marts.affordability(read_staged_prices(spark, data_dir), AS_OF)
    return _write_and_read_mart(Warehouse.scratch(spark).mart_affordability, mart)


def affordability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a snapshot of the affordability mart as of every past month."""
    history_df = marts.affordability_history(read_staged_prices(spark, data_dir))
    return overwrite_and_read(
        Warehouse.scratch(spark).affordability_history, history_df
    )


def mart_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write quarterly prices and the change in median price per town and flat type."""
    mart = marts.price_trends(read_staged_prices(spark, data_dir))
    return _write_and_read_mart(Warehouse.scratch(spark).mart_price_trends, mart)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both staging views and all three marts, and return their control totals."""
    data = Dataset(spark, data_dir)
    models = build.build_models(
        data.transactions, data.lookup, Warehouse.scratch(spark), AS_OF
    )
    return build.compute_control_totals(models)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish marts with approximate medians, append a batch, and read all models in a new session.

    Returns the marts' rows, plus one row per view with its row count as `transaction_count`.
    """
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_marts(
        data, data.lookup, marts.DEFAULT_MEDIAN_ACCURACY
    )
    # Use a unique prefix so the scratch warehouse's names cannot collide with a real one's.
    publish.publish(warehouse, prefix=f"scratch_{uuid.uuid4().hex}_")
    warehouse.raw.append(data.batch)

    reader_session = spark.newSession()

    def read_model(model: str, name: str) -> DataFrame:
        df = reader_session.table(name).withColumnsRenamed(
            {"month": "period", "quarter": "period"}
        )
        if model not in warehouse.marts:
            df = df.selectExpr("count(*) AS transaction_count")
        return df.withColumn("model", F.lit(model))

    model_dfs = [
        read_model(*entry)
        for entry in publish.attach(reader_session, warehouse.root.path).items()
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), model_dfs
    ).select(
        "model",
        "period",
        *marts.SERIES_KEYS,
        "transaction_count",
        "avg_resale_price",
        "median_resale_price",
        "avg_floor_area_sqm",
        "affordability_index",
        "prev_quarter_median",
        "qoq_change_pct",
    )
    return overwrite_and_read(
        warehouse.table("listing", combined_df.schema), combined_df
    )
