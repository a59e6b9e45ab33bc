"""Test publishing models to the catalog, including marts with approximate medians."""

import pytest

from flatmart import schemas
from flatmart.models.staging import stage_locations, stage_prices
from flatmart.plans import publish
from flatmart.plans.build import build_warehouse
from flatmart.queries.catalog import QUERIES
from flatmart.queries.sql import statement
from flatmart.sources.datasets import Dataset
from flatmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, run_sql, make_sale


def test_new_session_reads_every_model_by_name(spark, odd_data, tmp_path):
    dataset = Dataset(spark, odd_data)
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    warehouse.raw.replace(make_df(spark, [make_sale()]))
    warehouse.lookup.replace(dataset.lookup)
    build_warehouse(warehouse)
    published_names = [publish.publish(warehouse) for _ in range(2)][-1]
    warehouse.raw.append(dataset.transactions)

    new_session = spark.newSession()
    assert_same_rows(
        new_session.table("staging.stage_prices"), stage_prices(warehouse.raw.read())
    )
    assert_same_rows(
        new_session.table("staging.stage_locations"), stage_locations(dataset.lookup)
    )
    for model, table in warehouse.marts.items():
        assert_same_rows(new_session.table(f"marts.{model}"), table.read())

    spark.sql("DROP VIEW staging.stage_prices")
    assert publish.attach(new_session, warehouse.root.path) == published_names
    assert new_session.table("staging.stage_prices").columns == schemas.STAGED.names


def test_unpublished_warehouse_cannot_be_attached(spark, warehouse):
    with pytest.raises(ValueError, match="not been published"):
        publish.attach(spark, warehouse.root.path)


def test_views_reflect_later_loads_and_marts_do_not(spark, small_data):
    """Sample groups are smaller than the quantile sketch, so the approximate medians are exact."""
    result_df = QUERIES["publish_warehouse"](spark, small_data)
    columns = ["town", "flat_type", "transaction_count", "median_resale_price"]
    for model in ("mart_by_month", "mart_affordability", "mart_price_trends"):
        expected = run_sql(statement(model), small_data).select(columns)
        assert_same_rows(
            result_df.filter(result_df.model == model).select(columns), expected
        )

    dataset = Dataset(spark, small_data)
    (view_row,) = result_df.filter("model = 'stage_prices'").collect()
    assert (
        view_row.transaction_count
        == stage_prices(dataset.transactions.union(dataset.batch)).count()
    )
