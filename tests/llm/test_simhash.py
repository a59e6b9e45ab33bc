"""Test SimHash fingerprints, BK-trees and connected components against brute-force references."""

from random import Random

import pyarrow as pa
import pytest

from flatmart.llm.dedup import bk_tree, simhash
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, make_df


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct signed fingerprints, most within a small Hamming distance of one centre."""
    rng = Random(4)
    centre = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randrange(6)) for _ in range(count)]
    values = {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    return [
        value - 2**63 for value in values | {rng.getrandbits(64) for _ in range(50)}
    ]


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_components_match_brute_force(radius):
    values = generate_clustered_fingerprints(400)
    shards = pa.array([[7], values])
    trees = bk_tree.build_trees(shards)
    edges = [(node["parent"], node["distance"]) for node in trees[1].as_py()]
    assert len(set(edges)) == len(values)
    actual = brute_force.connected_components(
        values, zip(*bk_tree.search_trees(trees, shards, radius))
    )
    assert actual == brute_force.hamming_components(dict(zip(values, values)), radius)


def test_splitting_oversized_shards_preserves_components(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    values = generate_clustered_fingerprints(600)
    fingerprints = make_df(spark, zip(values), "fingerprint long")
    shard_sizes = (
        simhash.shard_fingerprints(fingerprints, 2, 120).groupBy("shard").count()
    )
    assert shard_sizes.filter("count > 120").isEmpty()
    actual = brute_force.connected_components(
        values, simhash.find_near_duplicate_edges(fingerprints, 2, 120).collect()
    )
    assert actual == brute_force.hamming_components(dict(zip(values, values)), 2)


def test_near_duplicate_groups_are_transitive(spark):
    words = generate_text(5, 1500).split()
    sliding_windows = [
        " ".join(words[start : start + 1200]) for start in range(0, 200, 4)
    ]
    texts = [*EDGE_CASE_TEXTS, "a b c d", *sliding_windows, generate_text(6, 50_000)]
    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "component_id"
    )
    actual = collect_sorted_by_id(simhash.near_duplicate_groups(docs))

    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    components = list(brute_force.hamming_components(fingerprints, 2).values())
    assert [row["fingerprint"] % 2**64 for row in actual] == list(fingerprints.values())
    assert [row["component_id"] for row in actual] == components
    assert [row["component_size"] for row in actual] == list(
        map(components.count, components)
    )
    assert any(
        (fingerprints[i] ^ fingerprints[root]).bit_count() > 2
        for i, root in enumerate(components)
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected = [
        (1, "same text"),
        (1, "another text under one id"),
        (None, "no id"),
        (4, None),
    ]
    duplicates = [
        (1, "same text"),
        (None, "SAME  text"),
        (2, "same text"),
        (None, "no id"),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        make_df(spark, duplicates + expected, "doc_id long, text string"), "keeper"
    )
    result = simhash.drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_texts_are_shuffled_once(spark, small_data, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = simhash.drop_near_duplicates(
        spark.read.parquet(f"{small_data}/documents.parquet")
    )
    plan_above_scan = executed_plan(deduplicated_df).partition(
        "FileScan parquet [doc_id"
    )[0]
    assert plan_above_scan.count("Exchange") == 1


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
