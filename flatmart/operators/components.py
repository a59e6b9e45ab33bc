"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the undirected `edges` (columns `a`, `b`) to its `component`.

    A component is identified by one of its nodes. In each iteration, every node merges into the
    node with the smallest hash among itself and its neighbours. The graph shrinks by a constant
    factor on average, so even a long chain needs only a logarithmic number of iterations. Each
    iteration is materialized to truncate the query plan and tolerate executor loss.
    """
    edges = materialize(edges.select("a", "b"))
    merge_mappings = []
    while not merge_mappings or not edges.isEmpty():
        merge_mappings.append(
            materialize(_choose_merge_targets(edges, seed=len(merge_mappings)))
        )
        edges = materialize(_contract_edges(edges, merge_mappings[-1]))

    components = merge_mappings.pop()
    for merge_mapping in reversed(merge_mappings):
        components = _relabel_nodes(merge_mapping, "component", components)
    return components


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b) AS lesser_end",
    )
    return endpoints.groupBy("node").agg(
        F.expr(
            f"min(struct(xxhash64(lesser_end, {seed}), lesser_end)).lesser_end AS component"
        )
    )


def _contract_edges(edges: DataFrame, merge_mapping: DataFrame) -> DataFrame:
    relabelled = _relabel_nodes(
        _relabel_nodes(edges, "a", merge_mapping), "b", merge_mapping
    )
    return (
        relabelled.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, merge_mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, leaving unmapped nodes unchanged."""
    joined = join_lookup(df, merge_mapping.toDF(column, "merged"), [column])
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)
