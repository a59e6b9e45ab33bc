"""A trie of the distinct pre-tokens in a chunk of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatmart.llm.arrays import count_leading_true, lengths_to_offsets, concat_ranges
from flatmart.llm.text import SPACE, to_byte_view, to_code_points, from_bytes
from flatmart.llm.tokens.vocabulary import SPACE_MARKER


@dataclass(frozen=True)
class PreTokenTrie:
    """A trie of pre-tokens, each a word with its leading spaces. Pieces never span pre-tokens.

    Pre-tokens are inserted in sorted order. Each diverges from the previous one at the depth given
    in `forks` and adds one branch of new nodes, ending in its terminal node. `terminals` and
    `offsets` represent each text as a list of terminal indices.
    """

    pre_tokens: pa.Array
    forks: np.ndarray
    terminals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, texts: pa.Array) -> "PreTokenTrie":
        pre_tokens, offsets = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        sorted_pre_tokens = encoded.dictionary.take(order)
        terminals = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
        return cls(
            sorted_pre_tokens,
            _common_prefix_lengths(sorted_pre_tokens),
            terminals,
            offsets,
        )

    def branches(self) -> Iterator[tuple[int, str]]:
        """Yield (fork depth, suffix) per branch in depth-first order, visiting each node once."""
        words = self.pre_tokens.to_numpy(zero_copy_only=False)
        return (
            (depth, word[depth:]) for depth, word in zip(self.forks.tolist(), words)
        )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    padded = pc.binary_join_element_wise(
        prefix, pc.replace_substring(texts, SPACE_MARKER, " "), ""
    )
    data, bounds = to_byte_view(padded)
    is_start = data == SPACE
    is_start[1:] &= data[:-1] != SPACE
    is_start[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(is_start)
    return from_bytes(data, np.append(starts, len(data))), np.searchsorted(
        starts, bounds
    )


def _common_prefix_lengths(words: pa.Array) -> np.ndarray:
    """Return the length, in characters, of each word's common prefix with the previous word."""
    chars, offsets = to_code_points(words)
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[1:], lengths[:-1])
    matches = (
        chars[concat_ranges(offsets[1:-1], min_lengths)]
        == chars[concat_ranges(offsets[:-2], min_lengths)]
    )
    prefix_lengths = np.zeros(len(words), np.int64)
    prefix_lengths[1:] = count_leading_true(matches, lengths_to_offsets(min_lengths))
    return prefix_lengths
