"""Test join, duplicate, fuzzy match and graph operators against plain Python results."""

import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from flatmart.operators import joins
from flatmart.operators.components import connected_components
from flatmart.operators.copies import count_first_load_copies, repeat_rows
from flatmart.operators.similarity import fuzzy_match_names
from flatmart.operators.tasks import run_concurrently
from tests.support import assert_same_rows, executed_plan, make_df, partition_sizes


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where two thirds of the rows are duplicates of one hot key."""
    key_expr = "CASE WHEN id % 3 > 0 THEN 0 WHEN id % 100 > 0 THEN id % 500 END"
    return spark.range(0, 12_000, 1, 8).selectExpr(f"{key_expr} AS key")


@pytest.fixture
def lookup(spark):
    return spark.range(400).selectExpr("nullif(id, 7) AS key", "id * 2 AS found")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(
    facts, lookup, setting, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", 100)
    joined_df = joins.join_lookup(facts, lookup, ["key"], how)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))
    assert "Broadcast" not in executed_plan(joined_df)


def test_shuffled_lookup_join_distributes_hot_key(facts, lookup, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    assert max(partition_sizes(facts.join(lookup, "key", "left"))) > 8_000
    sizes, rerun_sizes = (
        partition_sizes(joins.join_lookup(facts, lookup, ["key"])) for _ in range(2)
    )
    assert max(sizes) < 4_000 and sorted(sizes) == sorted(rerun_sizes)


@pytest.mark.parametrize("input_partitions", [1, 3])
def test_skewed_join_keeps_partitions_below_twice_the_mean_size(
    spark, lookup, setting, input_partitions
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.shuffle.partitions", 24)
    df = spark.range(0, 48_000, 1, input_partitions)
    df = df.selectExpr("id", "if(id % 3 = 0, 0, id % 5000) AS key")
    assert (
        max(partition_sizes(joins.join_lookup(df, lookup, ["key"]))) < 2 * 48_000 / 24
    )


def test_duplicate_rows_stay_distributed_across_chained_joins(facts, lookup, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)

    def get_sizes_after_joins(key_offsets: list[int]) -> list[int]:
        df = joins.with_source_partition(facts.filter("key = 0"))
        for offset in key_offsets:
            rekeyed_df = df.withColumn("key", F.col("key") + offset)
            df = joins.join_lookup(rekeyed_df, lookup, ["key"]).drop("found")
        return sorted(partition_sizes(df))

    assert get_sizes_after_joins([1, 1, 1, 1]) == get_sizes_after_joins([4])
    assert len(get_sizes_after_joins([4])) > 3


def test_small_lookup_is_joined_without_a_shuffle(facts, lookup):
    joined_df = joins.join_lookup(facts, lookup, ["key"])
    assert "Exchange hashpartitioning" not in executed_plan(joined_df)


def test_null_safe_joins_treat_null_as_a_distinct_key(spark):
    rows = [("a", None), (None, "a"), (None, None), ("", None)]
    left_df = make_df(spark, rows, "x string, y string")
    right_df = make_df(spark, [rows[0], rows[2], rows[2]], "x string, y string")
    assert_same_rows(
        joins.filter_by_keys(left_df, right_df, ["x", "y"]), [rows[0], rows[2]]
    )
    assert_same_rows(
        joins.join_null_safe(left_df, right_df, ["x", "y"], "anti"), [rows[1], rows[3]]
    )


def test_prefilter_has_no_false_negatives_when_saturated(spark, setting):
    large_df = spark.range(5_000)
    small_df = spark.range(0, 5_000, 50)
    assert joins.prefilter(large_df, small_df, ["id"]).count() < 110
    setting(joins.FILTER_BITS_SETTING, 64)
    assert small_df.subtract(joins.prefilter(large_df, small_df, ["id"])).isEmpty()


def test_first_load_duplicates_are_counted_and_repeated_in_chunks(spark):
    rows = (
        [("many", 1)] * 25
        + [("many", 2)] * 40
        + [("ten", 3)] * 10
        + [(None, 2), (None, 3)]
    )
    counts_df = count_first_load_copies(
        make_df(spark, rows, "record string, load int"), ["record"], "load"
    )
    expected = [("many", 1)] * 25 + [("ten", 3)] * 10 + [(None, 2)]
    assert_same_rows(repeat_rows(counts_df, chunk=10), expected)


@cache
def edit_distance(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    return min(
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    )


def test_fuzzy_match_returns_exactly_the_names_within_two_edits(spark):
    rng = random.Random(5)
    alphabet = "AB É\N{HOUSE BUILDING}"

    def add_typos(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    lengths = [0, 1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 30] * 6
    known_names = sorted(
        {(n % 2, "".join(rng.choices(alphabet, k=n))) for n in lengths}
    )
    probes = {(scope, add_typos(name)) for scope, name in known_names * 4}
    expected = [
        (scope, probe, name, edit_distance(probe, name))
        for scope, probe in probes
        for known_scope, name in known_names
        if scope == known_scope and edit_distance(probe, name) <= 2
    ]
    pairs_df = fuzzy_match_names(
        *[make_df(spark, n, "scope int, name string") for n in (probes, known_names)]
    )
    actual_df = pairs_df.selectExpr(
        "probe.scope", "probe.name AS probe", "known.name", "edit_distance"
    )
    assert_same_rows(actual_df, expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = [(n, n + 1) for n in range(60)]
    star = [(100, n) for n in range(101, 160)]
    edges_df = make_df(
        spark, [*chain, *star, (200, 201), (201, 200), (300, 300)], "a int, b int"
    )
    components_df = (
        connected_components(edges_df).groupBy("component").agg(F.collect_list("node"))
    )
    expected = [list(range(61)), list(range(100, 160)), [200, 201], [300]]
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == expected


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
