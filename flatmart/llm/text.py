"""Words, code points and edits for a chunk of texts inside a task."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flatmart.llm.arrays import lengths_to_offsets

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def to_byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their offsets, without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `byte_view`."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts and their offsets."""
    wide = str(to_byte_view(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, np.uint32), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """The words of a chunk of texts, with A to Z in lower case and one space after each."""

    values: pa.Array
    offsets: np.ndarray
    _source: np.ndarray
    _text_starts: np.ndarray
    _edges: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Split at runs of the ASCII `separators`, which must include the space."""
        source, bounds = to_byte_view(pc.binary_join_element_wise(texts, "", " "))
        folding = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(source.tobytes().translate(folding), np.uint8)
        kept = data != SPACE
        edges = np.flatnonzero(np.diff(kept, prepend=False)).reshape(-1, 2)
        kept[edges[:, 1]] = True
        values = from_bytes(
            data[kept], lengths_to_offsets(edges[:, 1] - edges[:, 0] + 1)
        )
        return cls(
            values, np.searchsorted(edges[:, 0], bounds), source, bounds[:-1], edges
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """For each word its number among the distinct words, and those."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        codes, distinct = self.encode()
        spellings = distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)[codes]

    def line_offsets(self) -> np.ndarray:
        """The offsets that group the words by line; lines without words are left out."""
        after_breaks = np.searchsorted(
            self._edges[:, 0], np.flatnonzero(self._source == ord("\n"))
        )
        return np.union1d(after_breaks, self.offsets)

    def locate(
        self, text: np.ndarray, first: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Start and end, in code points, of the words `first` up to `end` of each `text`."""
        base = self.offsets[text]
        at = np.stack(
            [
                self._text_starts[text],
                self._edges[base + first, 0],
                self._edges[base + end - 1, 1],
            ]
        )
        at -= np.searchsorted(np.flatnonzero(self._source & 0xC0 == 0x80), at)
        return at[1] - at[0], at[2] - at[0]


def remove_spans(text: str, spans: Iterable[dict]) -> str:
    """Remove sorted, disjoint spans. The white space around each shrinks to one character.

    That is a line break if there was one, else a space, and nothing at either end of the text.
    """
    edges = [0, *(span[edge] for span in spans for edge in ("start", "end")), len(text)]
    pieces = [text[start:end] for start, end in zip(edges[::2], edges[1::2])]
    parts, gap = [], ""
    for number, piece in enumerate(pieces):
        rest = piece.lstrip() if number else piece
        core = rest.rstrip() if number < len(pieces) - 1 else rest
        gap += piece[: len(piece) - len(rest)]
        if core:
            parts += ["\n" if "\n" in gap else " ", core]
            gap = rest[len(core) :]
    return "".join(parts[1:])


def apply_span_edits(
    texts: pa.Array, spans: pa.Array, edit: Callable[[str, list[dict]], str]
) -> pa.Array:
    """`edit` of each text that has spans. The others are null, which saves sending them back."""
    results = [None] * len(texts)
    for row in np.flatnonzero(spans.value_lengths().to_numpy()).tolist():
        results[row] = edit(texts[row].as_py(), spans[row].as_py())
    return pa.array(results, pa.string())
