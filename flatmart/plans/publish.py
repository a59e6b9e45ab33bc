"""Register the models in the Spark catalog so that other sessions and tools can query them."""

import re

from pyspark.sql import DataFrame, SparkSession

from flatmart.models.staging import CLEANERS, clean_column
from flatmart.schemas import OK
from flatmart.sources.tables import Table
from flatmart.sources.warehouse import Warehouse

_PREFIX_MARKER = "prefix-"


def publish(warehouse: Warehouse, prefix: str = "") -> dict[str, str]:
    """Register the raw tables, views and marts in the `raw`, `staging` and `marts` databases.

    `prefix` is prepended to the database names so that several warehouses can share a catalog. No
    data is copied, and republishing replaces the entries. Returns each model's qualified name.

    The entries last as long as the catalog does. If it is scoped to one application, as it is
    without a metastore, later applications can register them again with `attach`.
    """
    if not re.fullmatch(r"\w*", prefix, re.ASCII):
        raise ValueError(f"{prefix!r} cannot begin a name")
    spark = warehouse.spark
    folder = warehouse.root / "catalog"
    for layer in ("raw", "staging", "marts"):
        location = (folder / layer).absolute().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{layer} LOCATION '{location}'"
        )

    transactions_name = f"{prefix}raw.transactions"
    lookup_name = f"{prefix}raw.street_lookup"
    mart_names = {model: f"{prefix}marts.{model}" for model in warehouse.marts}
    raw_tables = {transactions_name: warehouse.raw, lookup_name: warehouse.lookup}
    for name, table in (
        raw_tables | dict(zip(mart_names.values(), warehouse.marts.values()))
    ).items():
        _register_table(spark, name, table)

    prices_select = _build_cleaning_sql(spark.table(transactions_name), *CLEANERS)
    locations_select = _build_cleaning_sql(spark.table(lookup_name), "street_name")
    views = {
        "stage_prices": f"SELECT * FROM (SELECT {prices_select} FROM {transactions_name}"
        " WHERE resale_price IS NOT NULL) WHERE month IS NOT NULL",
        "stage_locations": f"SELECT {locations_select} FROM {lookup_name} WHERE geocode_status = '{OK}'",
    }
    for model, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}staging.{model} AS {query}")
    (folder / f"{_PREFIX_MARKER}{prefix}").touch()
    return {model: f"{prefix}staging.{model}" for model in views} | mart_names


def attach(spark: SparkSession, root: str) -> dict[str, str]:
    """Register the published warehouse at `root` in a session, and return its qualified model names.

    A session caches table file listings, so call this again to see data written by later jobs.
    """
    warehouse = Warehouse(spark, root)
    markers = [
        name
        for name in (warehouse.root / "catalog").names()
        if name.startswith(_PREFIX_MARKER)
    ]
    if not markers:
        raise ValueError(f"{root} has not been published")
    return publish(warehouse, markers[0].removeprefix(_PREFIX_MARKER))


def _register_table(spark: SparkSession, name: str, table: Table) -> None:
    if spark.catalog.tableExists(name):
        # Dropping a non-external table would delete its data files.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    path = table.location.absolute()
    spark.catalog.createTable(
        name, path, "parquet", table.schema, recursiveFileLookup="true"
    )


def _build_cleaning_sql(source: DataFrame, *columns: str) -> str:
    """Return a SQL select list that applies the staging cleaning expressions to `columns`."""
    staged = source.withColumns({column: clean_column(column) for column in columns})
    projections = staged._jdf.queryExecution().analyzed().projectList()
    return ", ".join(
        projections.apply(index).sql() for index in range(projections.size())
    )
