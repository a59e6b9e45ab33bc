"""Classifier features derived from a DOM node's subtree, siblings, ancestors and page."""

import numpy as np

from flatmart.llm.arrays import lengths_to_offsets
from flatmart.llm.pages.dom import BOILERPLATE_MASK, ROLE_BITS, Node

_CONTENT = ROLE_BITS["content"]
_TITLE = ROLE_BITS["title"]
_HEADER = ROLE_BITS["header"]


class Forest:
    """Columnar representation of the DOM nodes in a batch of pages. Each root is its own parent."""

    def __init__(self, nodes: list[Node]):
        fields = [
            (n.parent, n.end, n.tag_roles, n.named_roles, len(n.text), n.link_chars)
            for n in nodes
        ]
        parent, self.end, self.tag_roles, named_roles, self.chars, self.link_chars = (
            np.array(fields).T
        )
        self.nodes = nodes
        self.index = np.arange(len(nodes))
        self.roles = self.tag_roles | named_roles
        self.is_root = parent < 0
        self.parent = np.where(self.is_root, self.index, parent)
        self.root = np.maximum.accumulate(self.index * self.is_root)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values)[:-1])

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to its root."""
        ancestors = np.where(mask, self.index, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each node's previous and next sibling, or -1 if there is none."""
        next_idx = np.minimum(self.end, len(self.end) - 1)
        has_next = (self.end < self.end[self.parent]) & (
            self.parent[next_idx] == self.parent
        )
        prev_idx = np.full(len(next_idx), -1)
        prev_idx[next_idx[has_next]] = self.index[has_next]
        return prev_idx, np.where(has_next, next_idx, -1)


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per node."""
    subtree_sum = forest.below
    ancestor_sum = forest.above
    parent = forest.parent
    root = forest.root
    is_text = forest.chars > 0
    is_title = forest.roles & _TITLE != 0
    chars = subtree_sum(forest.chars)
    blocks = subtree_sum(is_text)
    titles = subtree_sum(is_title)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    # Boilerplate-like classes ("has-sidebar", "post-header") also appear on article title wrappers.
    has_boilerplate_role = forest.roles & BOILERPLATE_MASK != 0
    has_content_role = forest.roles & _CONTENT != 0
    is_content = has_content_role & ~has_boilerplate_role
    link_density = safe_divide(subtree_sum(forest.link_chars), chars)
    paragraphs = subtree_sum(forest.tag_roles & ROLE_BITS["paragraph"] != 0)
    article_titles = subtree_sum(is_title & (ancestor_sum(has_content_role) > 0))
    wraps_article = (article_titles > 0) | (titles > 0) & (
        forest.roles & _HEADER == 0
    ) & (paragraphs > 0)
    is_boilerplate = has_boilerplate_role & ~wraps_article
    prose_chars = subtree_sum(
        (forest.chars - forest.link_chars) * (ancestor_sum(is_boilerplate) == 0)
    )
    depth = ancestor_sum(np.ones(len(chars)))
    chars_before = lengths_to_offsets(forest.chars)[:-1]

    # A page's core is the smallest element that contains both a title and other prose.
    title_chars = subtree_sum(is_title * prose_chars)
    has_title_and_prose = (title_chars > 0) & (prose_chars > title_chars)
    is_core = has_title_and_prose & (subtree_sum(has_title_and_prose) == 1)

    subtree_features = {
        "chars": chars,
        "blocks": blocks,
        "link_density": link_density,
        "text_density": safe_divide(chars, forest.end - forest.index),
        "page_share": safe_divide(chars, chars[root]),
        "prose_share": safe_divide(prose_chars, prose_chars[root]),
        "paragraph_share": safe_divide(paragraphs, blocks),
        "titles": titles,
    }
    prev_sibling, next_sibling = forest.siblings()
    related_nodes = {
        "parent": parent,
        "grandparent": parent[parent],
        "previous": prev_sibling,
        "next": next_sibling,
        "furniture": np.where(
            ancestor_sum(is_boilerplate) > 0, forest.nearest(is_boilerplate), -1
        ),
        "content": np.where(
            ancestor_sum(is_content) > 0, forest.nearest(is_content), -1
        ),
        "titled": forest.nearest((titles > 0) & (blocks > 1)),
    }
    features = {
        **subtree_features,
        "is_text": is_text,
        "depth": depth,
        "siblings": np.bincount(parent)[parent],
        "position": safe_divide(chars_before - chars_before[root], chars[root]),
        "titles_before": np.cumsum(is_title) - np.cumsum(is_title)[root],
        "articles_before": np.cumsum(is_content) - np.cumsum(is_content)[root],
        "in_core": ancestor_sum(is_core),
        "holds_core": subtree_sum(is_core),
        "steps_to_core": depth - depth[forest.nearest(subtree_sum(is_core) > 0)],
        "steps_to_title": depth - depth[related_nodes["titled"]],
        "is_furniture": is_boilerplate,
        "furniture_above": ancestor_sum(is_boilerplate),
        "content_above": ancestor_sum(is_content),
        "content_below": subtree_sum(is_content),
        "content_in_page": subtree_sum(is_content)[root],
        "articles_above": ancestor_sum(forest.tag_roles & _CONTENT != 0),
        "articles_below": subtree_sum(forest.tag_roles & _CONTENT != 0),
        "articles_in_page": subtree_sum(forest.tag_roles & _CONTENT != 0)[root],
    }
    for relation, node_idx in related_nodes.items():
        for name in ("blocks", "link_density", "page_share", "prose_share", "titles"):
            features[f"{relation}_{name}"] = np.where(
                node_idx < 0, -1, subtree_features[name][node_idx]
            )
    element_idx = np.where(is_text, parent, forest.index)
    return features | {
        role: forest.roles[element_idx] & bit != 0 for role, bit in ROLE_BITS.items()
    }


def node_labels(forest: Forest) -> np.ndarray:
    """Label each node 1 if it contains main text, 0 if not, or NaN if its page is unlabelled.

    Labels come from the label attribute when present. Otherwise, if the page has exactly one
    `article` or `main` element, its content excluding boilerplate is treated as the main text.
    """
    subtree_sum = forest.below
    ancestor_sum = forest.above
    root = forest.root
    is_annotated = (
        subtree_sum(np.array([node.label is not None for node in forest.nodes]))[root]
        > 0
    )
    is_article = forest.tag_roles & _CONTENT != 0
    is_boilerplate = (forest.roles & BOILERPLATE_MASK != 0) & (
        subtree_sum(forest.roles & _TITLE != 0) == 0
    )
    markup_labels = (ancestor_sum(is_article) > 0) & (
        ancestor_sum(is_boilerplate & (subtree_sum(is_article) == 0)) == 0
    )
    is_main_text = np.where(
        is_annotated, [bool(node.label) for node in forest.nodes], markup_labels
    )
    is_labelled = is_annotated | (subtree_sum(is_article)[root] == 1)
    return np.where(
        is_labelled, subtree_sum(is_main_text & (forest.chars > 0)) > 0, np.nan
    )
