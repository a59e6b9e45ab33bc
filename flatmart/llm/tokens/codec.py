"""SentencePiece byte-pair encoding (BPE) and decoding.

The encoder avoids applying merges to the full text. A piece sequence is a valid BPE encoding if and
only if every adjacent pair is the encoding of its own concatenated text (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). Of the pieces that end a prefix, exactly one is
therefore compatible with the last piece of the text before it. The encoder records this last piece
for every prefix, then backtracks to recover the encoding.
"""

import math
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import iter_batch_slices, from_lists, to_lists, to_structs
from flatmart.llm.columns import CHUNK_BYTES, map_texts, with_struct_fields
from flatmart.llm.text import to_byte_view, from_bytes
from flatmart.llm.tokens.trie import PreTokenTrie
from flatmart.llm.tokens.vocabulary import PieceAutomaton, Vocabulary

_PAIR_CACHE_SIZE = 300_000
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    *,
    add_begin: bool = False,
    add_end: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add token `ids` matching the sentencepiece library, plus `decoded` if `round_trip` is set.

    Null and empty texts produce only the requested BOS and EOS ids. Texts are never truncated, and
    merges of equal rank are applied left to right. Duplicate rows are preserved, and existing
    columns with the output names are overwritten. Does not shuffle.
    """
    if not vocabulary.ranked:
        raise ValueError("encoding needs a byte-pair model")
    encoder = _Encoder(
        vocabulary, [vocabulary.begin_id] * add_begin, [vocabulary.end_id] * add_end
    )
    decoder = _Decoder(vocabulary) if round_trip else None

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return (
            to_structs(ids=ids, decoded=decoder.decode(ids))
            if decoder
            else to_structs(ids=ids)
        )

    result_type = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_struct_fields(
        docs, map_texts(encode_chunk, result_type, text, chunk_bytes=2 * CHUNK_BYTES)
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids") -> DataFrame:
    """Decode token ids into a `decoded` text column, overwriting it if it exists.

    Null arrays are treated as empty. Control ids are skipped, null and out-of-vocabulary ids decode
    to the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = _Decoder(vocabulary)

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return df.withColumn("decoded", decode_ids(ids_column))


class _PairCompatibilityCache(dict):
    """Bounded cache where `self[left, right]` is True if `left + right` encodes to that pair."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        is_compatible = self[pair] = self.merged("".join(pair)) == list(pair)
        return is_compatible

    def merged(self, text: str) -> list[str]:
        """Apply BPE merges to `text`. Intended for short inputs of one or two pieces."""
        get_score, parts = self._scores.get, list(text)
        pair_scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], -math.inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
        return parts


class _Encoder:
    def __init__(
        self, vocabulary: Vocabulary, prefix_ids: list[int], suffix_ids: list[int]
    ):
        self._ids = vocabulary.ids
        self._byte_ids = vocabulary.byte_ids
        self._before, self._after = prefix_ids, suffix_ids
        self._compatible = _PairCompatibilityCache(vocabulary.scores)
        reachable = [
            piece for piece in self._ids if self._compatible.merged(piece) == [piece]
        ]
        self._automaton = PieceAutomaton({piece: piece for piece in reachable})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        trie = PreTokenTrie.build(texts)
        flat_ids, encoding_offsets = array("i"), [0]
        for encoding in chain(
            self._encode_terminals(trie), [self._before, self._after]
        ):
            flat_ids.extend(encoding)
            encoding_offsets.append(len(flat_ids))
        encodings = to_lists(np.array(flat_ids, np.int32), encoding_offsets)
        bos_eos_indices = np.tile([len(encodings) - 2, len(encodings) - 1], len(texts))
        indices = np.insert(
            trie.terminals, np.repeat(trie.offsets, 2)[1:-1], bos_eos_indices
        )
        ids, offsets = from_lists(encodings.take(indices))
        return to_lists(ids, offsets[trie.offsets + 2 * np.arange(len(texts) + 1)])

    def _encode_terminals(self, trie: PreTokenTrie) -> Iterator[list[int]]:
        """Yield each terminal's ids by tracking the last piece of every prefix and backtracking."""
        step = self._automaton.step
        matches = self._automaton.matches
        compatible = self._compatible
        states, last_pieces = [0], [""]
        for fork_depth, branch in trie.branches():
            del states[fork_depth + 1 :], last_pieces[fork_depth + 1 :]
            for char in branch:
                state, last_piece = step(states[-1], char), char
                for length, piece in matches[state]:
                    previous_piece = last_pieces[-length]
                    if not previous_piece or compatible[previous_piece, piece]:
                        last_piece = piece
                        break
                states.append(state)
                last_pieces.append(last_piece)
            yield self._read_backwards(last_pieces)

    def _read_backwards(self, last_pieces: list[str]) -> list[int]:
        ids, end = [], len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            end -= len(piece)
        return ids[::-1]


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        surfaces = vocabulary.surfaces
        first_token_surfaces = list(surfaces)
        for token_id in vocabulary.ids.values():
            first_token_surfaces[token_id] = surfaces[token_id].removeprefix(b" ")
        self._surfaces = pa.array(surfaces + first_token_surfaces, pa.large_binary())
        self._visible = np.array([bool(surface) for surface in surfaces])
        self._unknown_id = vocabulary.unknown_id

    def decode(self, id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        chunks = iter_batch_slices(lengths, CHUNK_BYTES // 4)
        return pa.concat_arrays(
            [self._decode_chunk(id_lists[chunk]) for chunk in chunks]
        )

    def _decode_chunk(self, id_lists: pa.Array) -> pa.Array:
        values, offsets = from_lists(id_lists)
        ids = values.fill_null(-1).to_numpy()
        vocab_size = len(self._visible)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id).astype(
            np.int32
        )
        visible = self._visible[ids]
        ids = ids[visible]
        offsets = offsets - np.searchsorted(np.flatnonzero(~visible), offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = to_byte_view(self._surfaces.take(ids))
        text_bytes = from_bytes(data, byte_offsets[offsets]).cast(pa.large_binary())
        return pa.array(map(_decode_utf8, text_bytes.to_pylist()), pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
