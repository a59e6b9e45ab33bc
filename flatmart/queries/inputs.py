"""Setup and I/O helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from flatmart.models.staging import stage_prices
from flatmart.plans.build import build_warehouse
from flatmart.queries.settings import AS_OF
from flatmart.sources.datasets import Dataset
from flatmart.sources.tables import Table
from flatmart.sources.warehouse import Warehouse


def read_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged transactions, without the report on unreadable months."""
    return stage_prices(Dataset(spark, data_dir).transactions)


def create_raw_warehouse(dataset: Dataset) -> Warehouse:
    """Create a scratch warehouse with the dataset's transactions in its raw table."""
    warehouse = Warehouse.scratch(dataset.spark)
    warehouse.raw.replace(dataset.transactions)
    return warehouse


def create_warehouse_with_marts(
    dataset: Dataset, lookup: DataFrame, accuracy: int | None = None
) -> Warehouse:
    """Create a scratch warehouse with raw and lookup tables, and build the marts from them."""
    warehouse = create_raw_warehouse(dataset)
    warehouse.lookup.replace(lookup)
    build_warehouse(warehouse, AS_OF, accuracy)
    return warehouse


def overwrite_and_read(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite the table with `df` and read it back."""
    table.rewrite(df, regroup=True)
    return table.read()
