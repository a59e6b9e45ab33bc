"""Test the physical plan properties that the design relies on at scale."""

import re

import pytest

from flatmart.analytics import dashboard, market, trends
from flatmart.geocoding.lookup import distinct_streets
from flatmart.geocoding.responses import ResponseGeocoder, select_final_attempts
from flatmart.models import changes, marts
from flatmart.models.features import sale_features
from flatmart.models.staging import stage_locations, stage_prices
from flatmart.operators.joins import FILTER_BITS_SETTING
from flatmart.sources.datasets import Dataset
from tests.support import executed_plan


@pytest.fixture
def data(spark, small_data, setting):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    return Dataset(spark, small_data)


def find_transaction_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet .*resale_raw.*", plan)


def get_scan_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def test_trends_mart_scans_once_with_column_pruning_and_predicate_pushdown(data):
    (scan,) = find_transaction_scans(
        executed_plan(marts.price_trends(stage_prices(data.transactions)))
    )
    assert get_scan_columns(scan) == {"month", "town", "flat_type", "resale_price"}
    assert "PushedFilters: [IsNotNull(resale_price)]" in scan


def test_monthly_mart_computes_means_and_medians_in_one_scan_without_buffering_groups(
    data,
):
    mart_df = marts.by_month(
        stage_prices(data.transactions), stage_locations(data.lookup)
    )
    plan = executed_plan(mart_df.filter("town = 'VELMORA'"))
    assert len(find_transaction_scans(plan)) == 1
    assert not re.search("ObjectHashAggregate|SinglePartition|Python", plan)


@pytest.mark.parametrize("analysis", [dashboard.price_cube, trends.trailing_quartiles])
def test_overlapping_groups_share_one_scan(data, analysis):
    assert (
        len(
            find_transaction_scans(
                executed_plan(analysis(sale_features(data.transactions)))
            )
        )
        == 1
    )


def test_deduplicate_reloads_scans_once_without_join_or_window(data):
    plan = executed_plan(changes.deduplicate_reloads(data.transactions))
    assert len(find_transaction_scans(plan)) == 1
    assert not re.search("Join|Window", plan)


def test_existing_rows_are_scanned_once_without_shuffle_join_when_prefilter_is_saturated(
    data, setting
):
    setting(FILTER_BITS_SETTING, 64)
    plan = executed_plan(changes.filter_new_records(data.transactions, data.batch))
    assert len(find_transaction_scans(plan)) == 1
    assert not re.search("ShuffledHashJoin|SortMergeJoin", plan)


def test_streets_to_geocode_are_found_in_one_scan(data):
    geocoded_df = ResponseGeocoder(data.responses)(distinct_streets(data.transactions))
    assert len(find_transaction_scans(executed_plan(geocoded_df))) == 1


def test_filtered_columns_are_cleaned_once(data):
    plan = executed_plan(sale_features(data.transactions).select("month"))
    assert plan.count("regexp_extract(month") == 1


def test_window_group_limit_is_applied_before_the_shuffle(data):
    ranked_dfs = [
        market.top_sales(sale_features(data.transactions)),
        select_final_attempts(data.responses),
    ]
    for df in ranked_dfs:
        assert re.search("WindowGroupLimit .* Partial", executed_plan(df))
