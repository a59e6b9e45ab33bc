"""Test exact quantiles against a Python reference that sorts each group."""

import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from flatmart.operators import quantiles
from flatmart.operators.quantiles import MEDIAN
from tests.support import assert_same_rows, make_df, partition_sizes

FRACTIONS = {
    "fifth": Fraction(1, 5),
    "median": MEDIAN,
    "most": Fraction(2, 3),
    "all": Fraction(1),
}
SCHEMA = "key string, period int, amount double, weight long"
STAT_COLUMNS = ("row_count", "value_count", *FRACTIONS)


@pytest.fixture(params=["coarse", "fine", "split again"])
def resolution(request, monkeypatch):
    num_buckets = 65_536 if request.param == "fine" else 1
    monkeypatch.setattr(quantiles, "buckets_per_e_fold", lambda df: num_buckets)
    if request.param == "split again":
        monkeypatch.setattr(quantiles, "fits_one_task", lambda df: False)
        monkeypatch.setattr(quantiles, "shuffle_partitions", lambda spark: 100)
        monkeypatch.setattr(quantiles, "SMALL_BUCKET", 2)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    edge_cases = [
        None,
        0.0,
        1e-320,
        -1e-320,
        1e308,
        math.inf,
        -math.inf,
        5.0,
        math.nextafter(5, 6),
    ]

    def generate_amount():
        candidates = [rng.choice(edge_cases), rng.gauss(0, 100), rng.randrange(9) / 2]
        return rng.choice(candidates)

    keys = ["hot"] * 8 + [None, "", "a", "b"]
    random_rows = [
        (
            rng.choice(keys),
            rng.choice([1, 2, 3, 5, 11]),
            generate_amount(),
            rng.randint(1, 3),
        )
        for _ in range(500)
    ]
    return [
        *random_rows,
        ("only nulls", 1, None, 2),
        ("only nulls", 2, None, 1),
        ("single", 1, -3.0, 1),
    ]


def compute_expected_stats(members: list[tuple]) -> tuple:
    amounts = [amount for *_, amount, weight in members for _ in range(weight)]
    values = sorted(amount for amount in amounts if amount is not None)
    ranks = [math.ceil(fraction * len(values)) for fraction in FRACTIONS.values()]
    quantile_values = [values[rank - 1] if values else None for rank in ranks]
    return len(amounts), len(values), *quantile_values


def group_rows(rows: list[tuple], get_group_keys) -> dict:
    groups = defaultdict(list)
    for row in rows:
        for group_key in get_group_keys(*row[:2]):
            groups[group_key].append(row)
    return groups


def test_median_is_the_lower_middle_value(spark):
    values = [("ten", float(v)) for v in (1, 1, 1, 4, 5, 6, 7, 8, 9, 10)] + [
        ("two", 1),
        ("two", 2),
    ]
    df = make_df(spark, values, "key string, v double")
    medians_df = quantiles.exact_median(df, ["key"], "v", "m")
    assert_same_rows(medians_df, [("ten", 10, 5.0), ("two", 2, 1.0)])


def test_grouped_quantiles_match_reference(spark, rows, resolution):
    df = make_df(spark, rows, SCHEMA)
    actual_df = quantiles.exact_quantiles(df, ["key"], "amount", FRACTIONS, "weight")
    groups = group_rows(rows, lambda key, _: [key])
    expected = [
        (key, *compute_expected_stats(members)) for key, members in groups.items()
    ]
    assert_same_rows(actual_df.select("key", *STAT_COLUMNS), expected, tolerance=0)


def test_skewed_bucket_is_split_across_partitions(spark, setting):
    setting("spark.sql.files.maxPartitionBytes", 2**17)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(40_001).selectExpr(
        "'hot' AS key", "4e5 + id / 1024 AS amount"
    )
    sizes = partition_sizes(
        quantiles.bucketize_values(skewed_df, ["key"], "amount", None, [])
    )
    assert max(sizes) < sum(sizes) / 3
    medians_df = quantiles.exact_median(skewed_df, ["key"], "amount", "median")
    assert_same_rows(medians_df, [("hot", 40_001, 4e5 + 20_000 / 1024)], tolerance=0)


def test_global_quantiles_match_reference(spark, rows):
    actual_df = quantiles.exact_quantiles(
        make_df(spark, rows, SCHEMA), [], "amount", FRACTIONS, "weight"
    )
    assert_same_rows(
        actual_df.select(*STAT_COLUMNS), [compute_expected_stats(rows)], tolerance=0
    )


@pytest.mark.parametrize("length", [3, 73])
def test_trailing_window_quantiles_match_reference(spark, rows, resolution, length):
    df = make_df(spark, rows, SCHEMA)
    actual_df = quantiles.trailing_quantiles(
        df, ["key"], length, "amount", FRACTIONS, "weight"
    )
    windows = group_rows(
        rows, lambda key, period: [(key, period + offset) for offset in range(length)]
    )
    expected = [
        (
            key,
            end,
            compute_expected_stats([row for row in members if row[1] == end])[0],
            *compute_expected_stats(members),
        )
        for (key, end), members in windows.items()
    ]
    assert_same_rows(
        actual_df.select("key", "period", "latest_count", *STAT_COLUMNS), expected, 0
    )


def test_pooled_quantiles_match_reference_for_overlapping_groups(
    spark, rows, resolution
):
    def assign_pools(groups_df):
        return groups_df.selectExpr(
            "*", "explode(array(key, string(period), 'everything')) AS pool"
        )

    actual_df = quantiles.pooled_quantiles(
        make_df(spark, rows, SCHEMA),
        ["key", "period"],
        assign_pools,
        "amount",
        FRACTIONS,
        "weight",
    )
    pools = group_rows(rows, lambda key, period: [key, str(period), "everything"])
    expected = [
        (pool, *compute_expected_stats(members)) for pool, members in pools.items()
    ]
    assert_same_rows(actual_df.select("pool", *STAT_COLUMNS), expected, tolerance=0)


def test_high_cardinality_group_is_distributed_across_slots(spark):
    row_count = 200_000
    hot_key_df = spark.range(row_count).selectExpr(
        "'hot' AS key", "100000 + id * 4.1D AS price"
    )
    bucketed_df = quantiles.bucketize_values(hot_key_df, ["key"], "price", None, ())
    max_slot_size = bucketed_df.groupBy("slot").count().agg(F.max("count")).first()[0]
    assert max_slot_size < row_count / 8


def test_bucket_resolution_increases_with_input_size(spark):
    sizes = [10**3, 10**8, 10**11, 10**15]
    resolutions = [quantiles.buckets_per_e_fold(spark.range(size)) for size in sizes]
    assert resolutions == sorted(set(resolutions))
    assert resolutions[-1] == 65_536
