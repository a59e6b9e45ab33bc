"""Train the DOM node classifier and use it to extract main text."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import to_lists, to_structs
from flatmart.llm.columns import (
    CHUNK_BYTES,
    bounded_sample,
    map_texts,
    sanitize_text,
    with_struct_fields,
)
from flatmart.llm.pages import dom
from flatmart.llm.pages.boosting import BoostedTrees
from flatmart.llm.pages.examples import generate_example_pages
from flatmart.llm.pages.features import Forest, node_features, node_labels

# A parsed node uses far more memory than its markup, so use smaller chunks than for plain text.
_CHUNK_BYTES = CHUNK_BYTES // 4
_NODES_TYPE = "array<struct<label: float, features: array<float>>>"


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add or replace `text` with each page's article blocks, one per line in document order.

    Character references are decoded, and whitespace within a block (including `<br>`) collapses to
    one space. Scripts, styles, controls and hidden elements are excluded. Pages that are null, empty
    or have no article yield an empty string. Malformed markup is repaired, pages are parsed in full
    regardless of size or depth, and duplicate rows are preserved. No shuffle is required.
    """
    main_text = map_texts(
        partial(_predict_main_texts, model),
        "string",
        html_col,
        chunk_bytes=_CHUNK_BYTES,
    )
    return with_struct_fields(pages, F.struct(main_text.alias("text")))


def train_extractor(
    pages: DataFrame,
    html_col: str = "html",
    *,
    max_pages: int = 300,
    max_nodes: int = 80_000,
    trees: int = 50,
    depth: int = 5,
) -> BoostedTrees:
    """Train the classifier on `generate_example_pages` output plus up to `max_pages` of `pages`.

    At most `max_nodes` nodes are used. Sampled pages contribute only if `dom.LABEL_ATTRIBUTE` or
    semantic markup identifies their main text. Training works even if no sampled page qualifies.
    """
    sample_df = bounded_sample(
        pages.select(sanitize_text(html_col).alias("html")), "html", max_pages
    )
    training_df = generate_example_pages(pages.sparkSession).union(
        sample_df.select("html")
    )
    labelled_nodes = map_texts(
        _extract_labelled_nodes, _NODES_TYPE, "html", chunk_bytes=_CHUNK_BYTES
    )
    nodes_df = training_df.select(F.inline(labelled_nodes))
    table = nodes_df.orderBy(F.xxhash64("features"), "label").limit(max_nodes).toArrow()
    values = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return BoostedTrees.fit(values.T.copy(), table["label"].to_numpy(), trees, depth)


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the most probable node mask in which every kept node's parent is also kept.

    Nodes must precede their children, and roots have parent -1. A bottom-up pass computes each
    node's gain as its log odds plus its children's positive gains. A top-down pass then keeps nodes
    with a positive gain and a kept parent. Nodes with zero gain are dropped.
    """
    gains = [*log_odds, 0.0]
    for node in reversed(range(len(parents))):
        if gains[node] > 0:
            gains[parents[node]] += gains[node]
    keep_mask = [True] * len(gains)
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[parent] and gains[node] > 0
    return keep_mask[:-1]


def _feature_matrix(forest: Forest) -> np.ndarray:
    return np.array(list(node_features(forest).values()), np.float32)


def _group_by_page(forest: Forest, node_idx: np.ndarray, values: pa.Array) -> pa.Array:
    page_offsets = np.append(np.flatnonzero(forest.is_root), len(forest.nodes))
    return to_lists(values, np.searchsorted(node_idx, page_offsets))


def _predict_main_texts(model: BoostedTrees, pages: pa.Array) -> pa.Array:
    forest = Forest(dom.parse(pages.to_pylist()))
    log_odds = model.log_odds(_feature_matrix(forest))
    keep_mask = decode([node.parent for node in forest.nodes], log_odds.tolist())
    block_idx = np.flatnonzero(keep_mask & (forest.chars > 0))
    texts = pa.array([forest.nodes[i].text for i in block_idx], pa.string())
    return pc.binary_join(_group_by_page(forest, block_idx, texts), "\n")


def _extract_labelled_nodes(pages: pa.Array) -> pa.Array:
    forest = Forest(dom.parse(pages.to_pylist()))
    labels = node_labels(forest)
    values = _feature_matrix(forest)
    labelled_idx = np.flatnonzero(~np.isnan(labels))
    features = to_lists(
        values[:, labelled_idx].T.ravel(),
        np.arange(len(labelled_idx) + 1) * len(values),
    )
    return _group_by_page(
        forest,
        labelled_idx,
        to_structs(label=np.float32(labels[labelled_idx]), features=features),
    )
