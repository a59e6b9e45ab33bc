"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and sharded BK-trees."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from flatmart.llm.columns import CHUNK_BYTES, document_key, map_texts
from flatmart.llm.dedup import bk_tree
from flatmart.llm.text import WHITE_SPACE, Words, to_byte_view
from flatmart.operators.components import connected_components
from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize

HASH_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 1024,
) -> DataFrame:
    """Return the id, `fingerprint`, `component_id` and `component_size` of each row.

    Words are split on ASCII whitespace with A-Z lowercased. A fingerprint bit is set if it is set
    in the XXH64 of more than half the shingles, so a tie gives 0. A text shorter than
    `shingle_words` is a single shingle. Fingerprints are linked if their Hamming distance is at
    most `max_distance`, and `component_id` is the smallest id in the connected component.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are never
    truncated. Duplicate rows are each returned and counted, and `component_id` is null only if all
    ids in the component are null. Other input columns are ignored.
    """
    groups = _assign_duplicate_groups(
        docs, id_column, text, shingle_words, max_distance, tree_size
    )
    return groups.select(
        F.col("doc.id").alias(id_column),
        "fingerprint",
        F.col("keeper.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 1024,
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`: the one whose id is the `component_id`.

    All columns are preserved, whatever their names. Rows with the same id and text are deduplicated.
    """
    groups = _assign_duplicate_groups(
        docs, id_column, text, shingle_words, max_distance, tree_size
    )
    canonical_keys = groups.filter("doc = keeper").select("doc").distinct()
    keyed = docs.select(
        document_key(id_column, text).alias("doc"), F.struct("*").alias("row")
    )
    return (
        keyed.dropDuplicates(["doc"])
        .join(canonical_keys, "doc", "semi")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct near-duplicate `fingerprint` values.

    The edges give the same connected components as all pairs within `max_distance`.

    Each shard is indexed in a BK-tree. The trees are broadcast to the probe side if their measured
    size is within the session's broadcast threshold; otherwise a shuffle join is used.
    """
    if not 0 <= max_distance < 64 or tree_size < 2**max_distance:
        raise ValueError(
            "max_distance must be 0 to 63, and tree_size at least 2**max_distance"
        )
    members = shard_fingerprints(fingerprints, max_distance, tree_size)
    shards = members.groupBy("shard").agg(F.collect_set("fingerprint").alias("probes"))
    shards = materialize(shards.filter(F.size("probes") > 1))
    build_trees_udf = F.arrow_udf(bk_tree.build_trees, bk_tree.TREE_TYPE)
    trees = materialize(shards.select("shard", build_trees_udf("probes").alias("tree")))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = bk_tree.search_trees(batch["tree"], batch["probes"], max_distance)
            yield pa.record_batch({"a": a, "b": b})

    return join_lookup(shards, trees, ["shard"], "inner").mapInArrow(
        search_partition, "a long, b long"
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    tree_size: int,
) -> DataFrame:
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words),
        "long",
        text,
        chunk_bytes=CHUNK_BYTES // 4,
    )
    fingerprinted = materialize(
        docs.select(
            document_key(id_column, text).alias("doc"), fingerprint.alias("fingerprint")
        )
    )
    sort_key = F.struct(F.col("doc.id").isNull().alias("unnamed"), "doc")
    fingerprint_stats = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("least"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprint_stats, max_distance, tree_size)
    )
    labelled = join_lookup(
        fingerprint_stats, components.toDF("fingerprint", "component"), ["fingerprint"]
    )
    duplicates = materialize(
        labelled.filter("n > 1 OR component IS NOT NULL").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    component_stats = duplicates.groupBy("component").agg(
        F.min("least")["doc"].alias("keeper"), F.sum("n").alias("component_size")
    )
    group_lookup = join_lookup(
        duplicates.select("fingerprint", "component"), component_stats, ["component"]
    )
    return join_lookup(
        fingerprinted, group_lookup.drop("component"), ["fingerprint"]
    ).withColumns(
        {
            "keeper": F.coalesce("keeper", "doc"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Assign fingerprints to shards of at most `tree_size` so each near-duplicate pair shares one.

    A near-duplicate pair matches on at least one of `max_distance + 1` disjoint bit blocks, so each
    shard holds the fingerprints that are equal under a bitmask. The same argument applies to the
    bits outside the mask, so oversized shards can be split again without losing a pair.
    """
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, assignments = [0], []
    while masks:
        mask_pairs = [
            (mask, extended)
            for mask in masks
            for extended in _extend_mask(mask, max_distance + 1)
        ]
        next_masks = F.array(
            *(F.when(F.col("mask") == mask, extended) for mask, extended in mask_pairs)
        )
        members = pending.select(
            "fingerprint", F.explode(F.array_compact(next_masks)).alias("mask")
        )
        members = members.withColumn(
            "shard", F.expr("xxhash64(mask, fingerprint & mask)")
        )
        shard_sizes = members.groupBy("shard", "mask").count()
        oversized = materialize(shard_sizes.filter(F.col("count") > tree_size))
        if masks := [row.mask for row in oversized.select("mask").distinct().collect()]:
            flagged = materialize(
                join_lookup(members, oversized.drop("mask"), ["shard"])
            )
            pending = flagged.filter("count IS NOT NULL")
            members = flagged.filter("count IS NULL")
        assignments.append(members.select("shard", "fingerprint"))
    return reduce(DataFrame.union, assignments)


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    unset_bits = np.flatnonzero(~np.int64(mask) >> np.arange(64) & 1)
    return [
        mask | int(np.bitwise_or.reduce(1 << block))
        for block in np.array_split(unset_bits, n_blocks)
    ]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.split(texts, WHITE_SPACE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    doc = offsets_to_parent_indices(lengths_to_offsets(shingle_counts))
    first = concat_ranges(words.offsets[:-1], shingle_counts)

    data, starts = to_byte_view(words.values)
    data, hash_fn = data.tobytes(), xxhash.xxh64_intdigest
    bounds = zip(starts[first].tolist(), (starts[first + widths[doc]] - 1).tolist())
    hashes = np.array(
        [hash_fn(data[start:end], HASH_SEED) for start, end in bounds], "<u8"
    )

    # Counting byte values first takes 8 passes over the shingles instead of 64.
    byte_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(doc * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
