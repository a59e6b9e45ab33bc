"""Tests that query plans for inputs too large for one task limit shuffles and preserve results."""

import gzip
import re
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from flatmart import schemas
from flatmart.analytics.revisions import median_revisions
from flatmart.learning import price_model
from flatmart.models import marts
from flatmart.models.features import sale_features
from flatmart.models.staging import stage_locations, stage_prices
from flatmart.operators import quantiles, sizes
from flatmart.operators.settings import override_default_conf
from flatmart.plans import build, repair
from flatmart.quality import audits
from flatmart.quality.audits import audit_loads
from flatmart.queries.catalog import QUERIES
from flatmart.queries.sql import statement
from flatmart.streaming import aggregates
from flatmart.streaming.replay import replay
from tests.support import (
    INGESTED_AT,
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    make_df,
    make_sale,
    make_lookup_row,
)

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
NEXT_DAY = INGESTED_AT + timedelta(days=1)
# Expected shuffle partition count for the input size set by `large`; the session default is 8.
NUM_TASKS = 17
MEDIAN = {"median": quantiles.MEDIAN}


@pytest.fixture(autouse=True)
def large(monkeypatch):
    """Patch every input size estimate to just above the single-task threshold."""
    monkeypatch.setattr(sizes, "input_bytes", lambda df: 129 * 2**20)


@dataclass(frozen=True)
class CapturedWrite:
    path: str
    plan: str
    open_files: int


@pytest.fixture
def writes(monkeypatch):
    captured = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, *args, **kwargs):
        df = writer._df
        captured.append(
            CapturedWrite(
                path,
                get_physical_plan(df),
                int(df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_KEY)),
            )
        )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured


def get_physical_plan(df: DataFrame) -> str:
    return df.select("*")._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+partitioning.*)", plan)


def build_checked_query(spark, name: str, data_dir: str) -> DataFrame:
    df = QUERIES[name](spark, data_dir)
    assert_matches_sql(df, statement(name), data_dir)
    return df


def has_bucket_shuffle(writes: list[CapturedWrite]) -> bool:
    return any("hashpartitioning(slot" in write.plan for write in writes)


def has_fully_parallel_street_join(plan: str) -> bool:
    return bool(
        re.search(
            rf"hashpartitioning\(street_name#\d+, (salt#\w+, )?{NUM_TASKS}\)", plan
        )
    )


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the columns of each shuffle. Requires AQE to be off; reused exchanges count once."""
    column_sets = []
    stack = [df.select("*")._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            column_sets.append(set(node.schema().fieldNames()))
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return column_sets


@pytest.fixture
def many_streets(setting):
    """Disable auto-broadcast joins, and disable AQE so shuffles are visible before execution."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)


@pytest.fixture
def monthly_marts(monkeypatch):
    captured, original_by_month = [], marts.by_month

    def spy_by_month(*args, **kwargs) -> DataFrame:
        captured.append(original_by_month(*args, **kwargs))
        return captured[-1]

    monkeypatch.setattr(marts, "by_month", spy_by_month)
    return captured


@pytest.fixture
def needed_splits(spark, monkeypatch, setting):
    """Patch input size estimates to 32 MB per expected split and let even tiny files be split."""
    num_splits = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sizes, "input_bytes", lambda df: num_splits * 32 * 2**20)
    setting("spark.sql.files.openCostInBytes", 0)
    return num_splits


@pytest.fixture
def splits_of_sales(monkeypatch):
    """Capture the output columns and scan partition count of each write that reads sales."""
    captured = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        leaves = (
            writer._df.select("*")._jdf.queryExecution().sparkPlan().collectLeaves()
        )
        for scan in map(leaves.apply, range(leaves.size())):
            if "resale_price" in list(scan.schema().fieldNames()):
                captured.append(
                    (set(writer._df.columns), scan.inputRDD().getNumPartitions())
                )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return captured


def min_split_count(sales_scans: list[tuple[set[str], int]], column: str) -> int:
    return min(
        num_splits
        for output_columns, num_splits in sales_scans
        if column in output_columns
    )


def assert_sales_shuffled_once(mart_df: DataFrame) -> None:
    assert [
        columns - {"home"} for columns in shuffled_columns(mart_df) if "town" in columns
    ] == [set(schemas.MART_INPUT.names)]


def test_small_groups_are_shuffled_once(spark):
    df = spark.range(300).selectExpr("nullif(id % 3, 0) AS key", "double(id) AS price")
    medians_df = quantiles.exact_median(df, ["key"], "price", "median")
    assert_same_rows(medians_df, [(None, 100, 147.0), (1, 100, 148.0), (2, 100, 149.0)])
    assert len(find_shuffles(get_physical_plan(medians_df))) == 1


@pytest.mark.parametrize("price", ["7D", "double(NULL)"])
def test_skewed_value_is_preaggregated_before_shuffle(spark, price):
    df = spark.range(5_000).selectExpr(
        "'hot' AS key", f"if(id < 10, id, {price}) AS price"
    )
    assert quantiles.bucketize_values(df, ["key"], "price", None, []).count() <= 11


def test_only_skewed_values_are_preaggregated(spark):
    df = spark.range(5_000).selectExpr(
        "'hot' AS key", "if(id < 100, id % 50, 77D) AS price"
    )
    bucketed_df = quantiles.bucketize_values(df, ["key"], "price", None, [])
    assert_same_rows(bucketed_df.groupBy("row_count").count(), [(1, 100), (4_900, 1)])


def test_partitioned_write_uses_concurrent_writers_and_restores_conf(
    spark, warehouse, writes
):
    rows = [
        make_sale(ingested_at=INGESTED_AT + timedelta(days=day % 70))
        for day in range(140)
    ]
    warehouse.raw.replace(make_df(spark, rows).coalesce(1))
    assert writes[0].open_files > 1
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    assert_same_rows(warehouse.raw.read(), rows)


def test_staging_does_not_shuffle(spark, warehouse, writes):
    assert (
        build.stage(make_df(spark, [make_sale(), make_sale(month="soon")]), warehouse)
        == 1
    )
    assert not find_shuffles(writes[0].plan)


def test_staging_limits_input_split_size(
    spark, odd_data, needed_splits, splits_of_sales
):
    build_checked_query(spark, "quality_suite", odd_data)
    assert min_split_count(splits_of_sales, "record_hash") >= needed_splits
    assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None


def test_nested_conf_overrides_use_max_value_and_restore_on_error(spark):
    with pytest.raises(OSError), override_default_conf(
        spark, MIN_PARTITION_NUM_KEY, 20
    ):
        with override_default_conf(
            spark, MIN_PARTITION_NUM_KEY, 30
        ), override_default_conf(spark, MIN_PARTITION_NUM_KEY, 10):
            assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "30"
        assert spark.conf.get(MIN_PARTITION_NUM_KEY) == "20"
        raise OSError
    assert spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None


def test_conf_override_preserves_user_set_value(spark):
    session = spark.newSession()
    session.conf.set(MIN_PARTITION_NUM_KEY, 5)
    with override_default_conf(session, MIN_PARTITION_NUM_KEY, 20):
        assert session.conf.get(MIN_PARTITION_NUM_KEY) == "5"
    assert session.conf.get(MIN_PARTITION_NUM_KEY) == "5"


def test_build_limits_input_split_size(spark, odd_data, needed_splits, splits_of_sales):
    build_checked_query(spark, "build_models", odd_data)
    for column in ("latitude", "affordability_index", "qoq_change_pct"):
        assert min_split_count(splits_of_sales, column) >= needed_splits


@pytest.mark.parametrize(
    "name",
    ["dash_geo_points", "mart_by_month", "mart_affordability", "mart_price_trends"],
)
def test_single_mart_limits_input_split_size(
    spark, odd_data, needed_splits, splits_of_sales, name
):
    build_checked_query(spark, name, odd_data)
    assert min_split_count(splits_of_sales, "median_resale_price") >= needed_splits


def test_streaming_mart_state_stores_sums_once_per_group(spark, warehouse):
    load_lookup = partial(make_df, spark, [], schemas.LOOKUP)
    raw_df = make_df(
        spark, [make_sale(resale_price=price) for price in [*"1234567", "7", "dear"]]
    )
    job = partial(
        aggregates.maintain_monthly_mart, lookup=load_lookup, warehouse=warehouse
    )
    replay(raw_df, job, "resale_price")
    state_df = spark.read.parquet(
        (warehouse.root / "streams/keep_monthly_mart/tallies").path
    )
    assert state_df.filter("price_total IS NOT NULL").count() == 1
    metric_columns = "transaction_count", "avg_resale_price", "median_resale_price"
    assert_same_rows(
        aggregates.monthly_mart_table(warehouse).read().select(*metric_columns),
        [(9, 4.0, 4.0)],
    )


def test_trailing_bucket_count_per_series_is_independent_of_table_size(
    spark, monkeypatch
):
    bucket_counts = []
    original_target_buckets = quantiles.target_buckets

    def spy_target_buckets(histogram_df: DataFrame, *args) -> DataFrame:
        bucket_counts.append(histogram_df.count())
        return original_target_buckets(histogram_df, *args)

    monkeypatch.setattr(quantiles, "target_buckets", spy_target_buckets)
    df = spark.range(999).selectExpr("'a' AS key", "0 AS period", "1000D + id AS price")
    for table_bytes in (10**8, 10**10):
        monkeypatch.setattr(quantiles, "input_bytes", lambda df, size=table_bytes: size)
        trailing_df = quantiles.trailing_quantiles(df, ["key"], 2, "price", MEDIAN)
    assert bucket_counts[0] == bucket_counts[1]
    assert_same_rows(trailing_df.select("period", "median"), [(0, 1499.0), (1, 1499.0)])


def test_trailing_quartile_parallelism_scales_with_input_size(spark, odd_data):
    plan = get_physical_plan(
        build_checked_query(spark, "trailing_year_median", odd_data)
    )
    assert re.search(rf"hashpartitioning\(slot#\d+, {NUM_TASKS}\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "check_mart_grain",
        "quality_suite",
        "build_models",
        "mart_by_month",
        "dash_geo_points",
    ],
)
def test_marts_sort_small_groups_without_bucketing(spark, odd_data, writes, name):
    build_checked_query(spark, name, odd_data)
    assert not has_bucket_shuffle(writes)


@pytest.mark.parametrize(
    "name",
    [
        "mart_by_month",
        "check_mart_grain",
        "quality_suite",
        "build_models",
        "dash_geo_points",
    ],
)
def test_street_join_parallelism_scales_with_input_size(
    spark, odd_data, writes, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    build_checked_query(spark, name, odd_data)
    assert any(has_fully_parallel_street_join(write.plan) for write in writes)


@pytest.mark.parametrize(
    "name", ["check_mart_grain", "quality_suite", "build_models", "dash_geo_points"]
)
def test_sales_are_shuffled_once_without_coordinates(
    spark, odd_data, many_streets, monthly_marts, name
):
    build_checked_query(spark, name, odd_data)
    assert_sales_shuffled_once(*monthly_marts)


@pytest.mark.parametrize("accuracy", [None, 100])
@pytest.mark.parametrize("limit", [-1, 2**20])
def test_large_and_small_groups_preserve_street_join_fanout(
    spark, setting, limit, accuracy
):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    prices = {"TWICE": "10", "ONCE": "20", "NOWHERE": "30", None: "30"}
    sales = [
        make_sale(town=town, street_name=name, resale_price=price)
        for town in ["BUSY"] * 300 + ["QUIET", None]
        for name, price in prices.items()
    ]
    lookup_rows = [
        make_lookup_row("TWICE", 1.0, None),
        make_lookup_row("twice", 2.0, 4.0),
        make_lookup_row("ONCE", 6.0, 8.0),
    ]
    locations_df = stage_locations(make_df(spark, lookup_rows, schemas.LOOKUP))
    mart_df = marts.by_month(
        stage_prices(make_df(spark, sales)), locations_df, accuracy
    )
    metrics = 20.0, 20.0, 0.0, 100.0, 3.0, 6.0
    expected = [("BUSY", 1_500, *metrics), ("QUIET", 5, *metrics), (None, 5, *metrics)]
    assert_same_rows(mart_df.drop("month", "flat_type"), expected)


def test_revisions_shuffle_full_records_once(spark, writes):
    late_rows = [make_sale(resale_price=price, ingested_at=NEXT_DAY) for price in "245"]
    revisions_df = median_revisions(
        make_df(spark, [make_sale(resale_price="2"), *late_rows])
    )
    assert_same_rows(
        revisions_df.drop(*marts.MONTH_GRAIN), [(INGESTED_AT, 1, 2.0, 3, 4.0, 100.0)]
    )
    plans = "\n".join(
        [get_physical_plan(revisions_df), *(write.plan for write in writes)]
    )
    assert re.findall(r"Exchange (\w+)partitioning\(record#", plans) == ["range"]


def test_cube_prunes_buckets_before_rollup_shuffle(spark, odd_data):
    plan = executed_plan(build_checked_query(spark, "dash_price_cube", odd_data))
    assert "used_bits" in plan
    assert len(re.findall("FileScan parquet", plan)) == 1


def test_pooled_quantiles_do_not_shuffle_buckets_per_pool(spark):
    def assign_pools(groups_df: DataFrame) -> DataFrame:
        return groups_df.selectExpr("*", "explode(array(key, NULL)) AS pool")

    df = spark.range(200).selectExpr("id % 2 AS key", "double(id) AS price")
    pooled_df = quantiles.pooled_quantiles(df, ["key"], assign_pools, "price", MEDIAN)
    assert_same_rows(
        pooled_df.select("pool", "median"), [(0, 98.0), (1, 99.0), (None, 99.0)]
    )
    assert not re.search(
        r"partitioning\(pool#\w+, bucket#", get_physical_plan(pooled_df)
    )


def test_training_skips_effect_join_for_last_level(spark, warehouse, writes, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    raw_df = make_df(
        spark, [make_sale(floor_area_sqm=str(area)) for area in range(60, 90)]
    )
    sales_df = sale_features(raw_df).selectExpr("*", "'near' AS distance_band")
    model = price_model.PriceModel(warehouse.root / "model").train(
        sales_df, date(2025, 1, 1)
    )
    executed_joins = re.findall(
        r"Join \[(.*?)\]", "\n".join(write.plan for write in writes)
    )
    join_keys = [
        tuple(re.findall(r"\b(?!salt#)(\w+)#", keys)) for keys in executed_joins
    ]
    assert join_keys == list(price_model.LEVELS.values())[:-1]
    assert_same_rows(
        model.predict(sales_df).select("predicted_price"), [(4e5,)] * 30, 1e-3
    )


def test_repair_does_not_reshuffle_retained_rows(spark, warehouse, writes):
    retained_rows = [
        make_sale(),
        make_sale(),
        make_sale(block=None, ingested_at=NEXT_DAY),
    ]
    warehouse.raw.replace(
        make_df(spark, [*retained_rows, make_sale(ingested_at=NEXT_DAY)])
    )
    assert repair.remove_reloads(warehouse) == 1
    assert_same_rows(warehouse.raw.read(), retained_rows)
    assert not any("partitioning(ingest_date" in write.plan for write in writes)


def test_history_sort_parallelism_scales_with_input_size(spark, odd_data, writes):
    build_checked_query(spark, "affordability_history", odd_data)
    assert re.search(
        rf"hashpartitioning\(town.*period#\d+L?, {NUM_TASKS}\)", writes[-1].plan
    )


def test_trailing_sums_are_excluded_from_bucket_windows(spark):
    df = spark.range(4).selectExpr(
        "string(NULL) AS key", "id div 2 AS period", "id AS price"
    )
    trailing_df = quantiles.trailing_quantiles(
        df, ["key"], 2, "price", MEDIAN, sums={"paid": "price"}
    )
    assert_same_rows(
        trailing_df.select("period", "median", "paid"),
        [(0, 0, 1), (1, 1, 6), (2, 2, 5)],
    )
    assert not re.search(r"Window .*sum\(paid#", get_physical_plan(trailing_df))


def test_streaming_deduplication_shuffles_once_per_batch(spark, odd_data, writes):
    build_checked_query(spark, "stream_distinct_records", odd_data)
    append_plans = [
        write.plan for write in writes if write.path.endswith("distinct_records")
    ]
    assert append_plans
    for plan in append_plans:
        assert (
            "rangepartitioning(record" in plan and "partitioning(sale_month" not in plan
        )


def test_heatmap_scans_sales_once(spark, odd_data, writes, setting):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    plans = [
        get_physical_plan(build_checked_query(spark, "dash_price_heatmap", odd_data)),
        *(w.plan for w in writes),
    ]
    assert len(re.findall("FileScan parquet .*resale_raw", "\n".join(plans))) == 1


def test_approx_mart_range_partitions_series_before_aggregation(spark):
    prices_df = stage_prices(
        make_df(spark, [make_sale(resale_price=price) for price in "135"])
    )
    mart_df = marts.by_month(
        prices_df, stage_locations(make_df(spark, [], schemas.LOOKUP)), accuracy=100
    )
    assert "rangepartitioning(town" in get_physical_plan(mart_df)
    assert_same_rows(
        mart_df.select("transaction_count", "median_resale_price"), [(3, 3.0)]
    )


def test_approx_mart_street_join_parallelism_scales_with_input_size(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    prices_df = stage_prices(
        make_df(spark, [make_sale(resale_price=price) for price in "135"])
    )
    locations_df = prices_df.selectExpr(
        "street_name", "1D AS latitude", "2D AS longitude"
    ).distinct()
    mart_df = marts.by_month(prices_df, locations_df, accuracy=100)
    assert has_fully_parallel_street_join(get_physical_plan(mart_df))
    assert_same_rows(
        mart_df.select("transaction_count", "median_resale_price"), [(3, 3.0)]
    )


def test_approx_mart_shuffles_sales_once_without_shuffling_sketches(
    spark, odd_data, many_streets
):
    mart_df = QUERIES["approx_mart_medians"](spark, odd_data)
    assert_matches_sql(mart_df, statement("mart_by_month"), odd_data)
    assert_sales_shuffled_once(mart_df)


def test_published_mart_shuffles_sales_once(
    spark, odd_data, many_streets, monthly_marts
):
    QUERIES["publish_warehouse"](spark, odd_data)
    assert_sales_shuffled_once(*monthly_marts)


def test_landing_area_writes_gzip_and_also_reads_uncompressed_csv(spark, warehouse):
    ingest_date = INGESTED_AT.date()
    landing_dir = Path(
        warehouse.landing.write_day(make_df(spark, [make_sale()]), ingest_date).path
    )
    (gzip_file,) = landing_dir.glob("*.csv.gz")
    (landing_dir / "earlier.csv").write_bytes(gzip.decompress(gzip_file.read_bytes()))
    assert_same_rows(
        warehouse.landing.read_day(ingest_date), [make_sale(), make_sale()]
    )


def test_audit_preaggregates_skewed_records_and_shuffles_others_once(spark):
    rows = (
        [make_sale()] * 40
        + [make_sale(ingested_at=NEXT_DAY)] * 30
        + [make_sale(town=None)]
    )
    audit_df = audit_loads(
        make_df(spark, [*rows, make_sale(town="", ingested_at=NEXT_DAY)])
    )
    assert_same_rows(audit_df.select("row_count", "reloaded_rows"), [(41, 0), (31, 30)])
    record_shuffles = re.findall(
        r"Exchange (\w+)partitioning\(record#", get_physical_plan(audit_df)
    )
    assert record_shuffles == ["range", "hash"]


def test_audit_compares_only_records_with_hash_in_multiple_loads(spark, monkeypatch):
    candidate_counts = []
    original_first_loads = audits.counted_first_loads

    def spy_first_loads(raw_df: DataFrame) -> DataFrame:
        candidate_counts.append(raw_df.count())
        return original_first_loads(raw_df)

    monkeypatch.setattr(audits, "counted_first_loads", spy_first_loads)
    first_load_rows = [make_sale(resale_price=str(price)) for price in range(100)]
    # Spark's hash functions skip nulls, so these two distinct records collide.
    colliding_rows = [
        make_sale(town=None, flat_type="A"),
        make_sale(town="A", flat_type=None, ingested_at=NEXT_DAY),
    ]
    raw_df = make_df(
        spark,
        [
            *first_load_rows,
            *first_load_rows,
            *colliding_rows,
            make_sale(resale_price="7", ingested_at=NEXT_DAY),
        ],
    )
    audit_df = audit_loads(raw_df).select("row_count", "reloaded_rows", "is_rerun")
    assert_same_rows(audit_df, [(201, 0, False), (2, 1, False)])
    assert candidate_counts == [5]
