"""Build the staging views and marts, and run data quality tests on them."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from flatmart.models import marts, staging
from flatmart.operators.sizes import fits_one_task, limit_split_size
from flatmart.operators.tasks import run_concurrently
from flatmart.plans.runs import RunOutcome
from flatmart.quality.suite import SUITE, get_failing_rows, run_suite
from flatmart.sources.filesystem import Location
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Models = Mapping[str, DataFrame]
"""Staging views and marts by model name."""


class InvalidMonthError(ValueError):
    """Raised in strict mode when rows have an unparseable month."""


def report_invalid_months(invalid_count: int, strict: bool = False) -> int:
    """Log and return a number of rows with an unreadable month; if `strict`, any stops the run."""
    log.log(
        logging.WARNING if invalid_count else logging.INFO,
        "unreadable months: %d",
        invalid_count,
    )
    if invalid_count and strict:
        raise InvalidMonthError(f"{invalid_count} rows have an unreadable month")
    return invalid_count


def check_months(raw: DataFrame, strict: bool = False) -> int:
    """Count and report invalid months across all raw rows, including those without a price."""
    return report_invalid_months(
        raw.filter(staging.is_unparseable("month")).count(), strict
    )


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def build_staging_views(raw: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """Return the two staging models, keyed by name."""
    return {
        "stage_prices": staging.stage_prices(raw),
        "stage_locations": staging.stage_locations(lookup),
    }


def get_source_tables(raw: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """Return the two source tables that all models are built from, keyed by name."""
    return {"raw_transactions": raw, "raw_street_lookup": lookup}


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the three stored marts, keyed by name."""
    return {name: table.read() for name, table in warehouse.marts.items()}


def read_warehouse_models(warehouse: Warehouse) -> Models:
    """Return a warehouse's source tables, the staging views over them, and its marts."""
    sources = warehouse.raw.read(), warehouse.lookup.read()
    return (
        get_source_tables(*sources)
        | build_staging_views(*sources)
        | read_marts(warehouse)
    )


def failing_sales(prices: DataFrame) -> DataFrame:
    """Return the staged rows that fail a column test. Testing only these gives the same report."""
    return get_failing_rows(prices, SUITE["stage_prices"])


def stage(raw: DataFrame, warehouse: Warehouse) -> int:
    """Clean and store the raw rows once, for reuse by all marts and tests.

    Returns the number of sales excluded because of an invalid month.
    """
    # Skip the shuffle for large tables: each task already has enough rows to write its own files.
    with limit_split_size(raw):
        warehouse.cleaned_rows.replace(
            staging.clean_rows(raw), regroup=fits_one_task(raw)
        )
    return staging.find_invalid_month_rows(warehouse.cleaned_rows.read()).count()


def build_marts(
    lookup: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    accuracy: int | None = None,
) -> Models:
    """Rebuild the three marts concurrently from the output of `stage`.

    Medians are exact unless an `accuracy` is given. A mart whose input fails is not rebuilt and
    keeps its existing rows; the error is raised once the other marts have finished.
    """
    prices = staging.select_staged_prices(warehouse.cleaned_rows.read())
    locations = staging.stage_locations(lookup)
    definitions = {
        "mart_by_month": partial(marts.by_month, prices, locations),
        "mart_affordability": partial(marts.affordability, prices, as_of),
        "mart_price_trends": partial(marts.price_trends, prices),
    }

    def build_mart(name: str) -> None:
        warehouse.marts[name].rewrite(
            definitions[name](accuracy=accuracy), regroup=True
        )
        log.info("built %s", name)

    write_failing_sales = partial(
        warehouse.failing_sales.replace, failing_sales(prices)
    )
    with limit_split_size(prices):
        run_concurrently(
            warehouse.spark,
            write_failing_sales,
            *[partial(build_mart, name) for name in definitions],
        )
    return {"stage_prices": prices, "stage_locations": locations} | read_marts(
        warehouse
    )


def build_models(
    raw: DataFrame,
    lookup: DataFrame,
    warehouse: Warehouse,
    as_of: date | None = None,
    accuracy: int | None = None,
    strict: bool = False,
) -> Models:
    """Stage `raw`, build the marts, and register the sources and all five models as views.

    With `strict`, an invalid month aborts the run before any mart is overwritten.
    """
    report_invalid_months(stage(raw, warehouse), strict)
    models = build_marts(lookup, warehouse, as_of, accuracy)
    register_views(
        {**models, **get_source_tables(raw, lookup), **build_staging_views(raw, lookup)}
    )
    return models


def build_warehouse(
    warehouse: Warehouse,
    as_of: date | None = None,
    accuracy: int | None = None,
    strict: bool = False,
) -> Models:
    """Run `build_models` on the warehouse's raw tables, as a baseline for incremental refreshes."""
    sources = warehouse.raw.read(), warehouse.lookup.read()
    models = build_models(*sources, warehouse, as_of, accuracy, strict)
    mark_current(warehouse)
    return models


def mark_current(warehouse: Warehouse) -> None:
    """Mark the build as up to date with the current raw table and lookup versions."""
    _build_marker_location(warehouse).touch()


def is_current(warehouse: Warehouse) -> bool:
    """Return False if the raw table or lookup changed, or staging reran, since `mark_current`."""
    return _build_marker_location(warehouse).exists()


def _build_marker_location(warehouse: Warehouse) -> Location:
    versions = f"{warehouse.raw.version()}-{warehouse.lookup.version()}"
    return warehouse.cleaned_rows.location / f"_built/{versions}"


def compute_control_totals(models: Models) -> DataFrame:
    """Return each model's row count and, for marts, control totals for reconciling two builds."""

    def summarize_model(name: str, df: DataFrame) -> DataFrame:
        is_mart = "transaction_count" in df.columns
        return df.selectExpr(
            f"'{name}' AS model",
            f"'{'table' if is_mart else 'view'}' AS stored_as",
            "count(*) AS row_count",
            f"bigint({'sum(transaction_count)' if is_mart else 'NULL'}) AS transaction_total",
            f"double({'sum(median_resale_price)' if is_mart else 'NULL'}) AS median_total",
        )

    return reduce(
        DataFrame.unionByName, [summarize_model(*model) for model in models.items()]
    )


def store_test_report(warehouse: Warehouse, models: Models | None = None) -> None:
    """Run all column tests and store the report.

    Tests the freshly built `models` if given, otherwise the warehouse's models. The raw table is
    scanned only if it has changed since the last build.
    """
    if models or is_current(warehouse):
        overrides = {"stage_prices": warehouse.failing_sales.read()}
    else:
        overrides = {}
    models_to_test = {**(models or read_warehouse_models(warehouse)), **overrides}
    warehouse.test_report.replace(run_suite(models_to_test))


def evaluate_test_report(warehouse: Warehouse) -> RunOutcome:
    """Log each failed test in the stored report and return the run outcome."""
    failed_tests = warehouse.test_report.read().filter("NOT passed").collect()
    for model, column, test, failures, _ in failed_tests:
        log.error("%s of %s.%s: %d failures", test, model, column, failures)
    return RunOutcome.TESTS_FAILED if failed_tests else RunOutcome.PASSED
