"""Train a character-level PII tagger on labelled spans and run inference on full texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_lists,
    to_structs,
)
from flatmart.llm.columns import bounded_sample, map_texts
from flatmart.llm.pii import crf
from flatmart.llm.pii.network import Network
from flatmart.llm.pii.patterns import PII_KINDS
from flatmart.llm.text import SPACE, to_code_points

# BIO encoding: tag 0 is outside, tag 2k + 1 begins a span of kind k, and tag 2k + 2 continues it.
NUM_TAGS = 1 + 2 * len(PII_KINDS)
# ASCII characters are encoded unchanged; all other characters map to this symbol.
_NOT_ASCII = 128
_TRAINING_WINDOW = 96
# Small enough for one step to fit in the CPU cache. Not a power of two, to avoid cache conflicts.
_WINDOW_BATCH_SIZE = 496


@dataclass(frozen=True)
class Tagger:
    """Tags texts in windows of `core` characters with `margin` characters of context per side."""

    network: Network
    core: int = 208
    margin: int = 24

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Return (text index, kind, start, end) for the spans on each text's Viterbi path.

        Each character is scored by the window whose core contains it. A single path is then decoded
        for the whole text, so a span may cross any number of windows. Decoding skips positions
        where tag 0 is certain, which does not change the result.
        """
        chars, offsets = to_code_points(texts)
        positions, emissions = self._open_positions(chars, offsets)
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        is_start = np.diff(positions + text_idx, prepend=-2) > 1
        segment_offsets = np.append(np.flatnonzero(is_start), len(positions))
        tags = crf.viterbi_decode(emissions, segment_offsets, self.network.transitions)

        kinds = (tags - 1) // 2
        is_start |= (tags % 2 == 1) | (np.diff(kinds, prepend=-1) != 0)
        first, last = (
            np.flatnonzero(boundary & (tags > 0))
            for boundary in (is_start, np.roll(is_start, -1))
        )
        local_pos = positions - offsets[text_idx]
        kind_names = [PII_KINDS[kind] for kind in kinds[first]]
        return zip(
            text_idx[first].tolist(),
            kind_names,
            local_pos[first].tolist(),
            (local_pos[last] + 1).tolist(),
        )

    def _open_positions(
        self, chars: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return the positions where a non-zero tag is possible, and their emission scores."""
        margins = crf.certainty_margins(self.network.transitions)[1:, None]
        text_idx, starts = _tile_windows(offsets, self.core)
        # Pad between texts with spaces so that no window includes characters from adjacent texts.
        pad_width = self.core + self.margin
        symbols = np.insert(_encode_chars(chars), np.repeat(offsets, pad_width), SPACE)
        padded_starts = starts + (text_idx + 1) * pad_width - self.margin
        windows = sliding_window_view(symbols, self.core + 2 * self.margin)

        results = [(np.zeros(0, np.int64), np.zeros((0, NUM_TAGS), np.float32))]
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = windows[
                padded_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            ]
            scores = self.network.emissions(batch.T, self.margin)
            is_candidate = np.array(
                [(step[1:] + margins).max(axis=0) >= step[0] for step in scores]
            )
            window_idx, step = np.nonzero(is_candidate.T)
            positions = starts[batch_start + window_idx] + step
            in_bounds = positions < offsets[text_idx[batch_start + window_idx] + 1]
            results.append(
                (
                    positions[in_bounds],
                    scores[step[in_bounds], :, window_idx[in_bounds]],
                )
            )
        return [np.concatenate(arrays) for arrays in zip(*results)]


def train_tagger(
    examples: DataFrame, *, max_windows: int = 16_000, steps: int = 600, seed: int = 0
) -> Tagger:
    """Train a tagger on `examples` with columns `text` and `spans` (kind, start, end).

    Span offsets are in code points. Spark splits the texts into windows, and the model is fitted in
    NumPy on at most `max_windows` of them. Spans with unknown kinds or nulls are ignored. With no
    examples, the tagger detects nothing.
    """
    window_type = "array<struct<symbols: array<smallint>, tags: array<smallint>>>"
    windows_col = map_texts(_build_training_windows, window_type, "text", "spans")
    windows = bounded_sample(
        examples.select(F.explode(windows_col).alias("window")), "window", max_windows
    )
    table = windows.select("sample_order", "window.*").toArrow().sort_by("sample_order")
    symbols, tags = (
        table[name].combine_chunks().flatten().to_numpy().reshape(-1, _TRAINING_WINDOW)
        for name in ("symbols", "tags")
    )
    rng = np.random.default_rng(seed)
    network = Network.initial(_build_char_classes(), NUM_TAGS, rng)
    return Tagger(network.trained(symbols, tags, steps, rng) if len(table) else network)


def _encode_chars(chars: np.ndarray) -> np.ndarray:
    return np.minimum(chars, _NOT_ASCII).astype(np.uint8)


def _build_char_classes() -> np.ndarray:
    def classify_char(char: str) -> str:
        return "0" if char.isdigit() else "a" if char.isalpha() else max(char, " ")

    return np.array(
        [ord(classify_char(chr(code))) for code in range(_NOT_ASCII)] + [ord("a")]
    )


def _tile_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into non-overlapping windows and return each window's text index and start."""
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // width))
    text_idx = offsets_to_parent_indices(window_offsets)
    return (
        text_idx,
        offsets[text_idx]
        + (np.arange(len(text_idx)) - window_offsets[text_idx]) * width,
    )


def _build_training_windows(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    """Split each text into training windows, shifting the last one back to align with its end."""
    (chars, offsets), (spans, span_offsets) = to_code_points(texts), from_lists(
        span_lists
    )
    tags = np.zeros(len(chars), np.int16)
    for row, span in zip(offsets_to_parent_indices(span_offsets), spans.to_pylist()):
        if (
            span
            and span["kind"] in PII_KINDS
            and None not in (span["start"], span["end"])
        ):
            span_tags = tags[offsets[row] : offsets[row + 1]][
                span["start"] : span["end"]
            ]
            span_tags[:] = 2 * PII_KINDS.index(span["kind"]) + 2
            span_tags[:1] -= 1

    text_idx, starts = _tile_windows(offsets, _TRAINING_WINDOW)
    starts = np.maximum(
        np.minimum(starts, offsets[text_idx + 1] - _TRAINING_WINDOW), offsets[text_idx]
    )
    positions = starts[:, None] + np.arange(_TRAINING_WINDOW)
    in_bounds = positions < offsets[text_idx + 1, None]
    window_offsets = np.arange(len(text_idx) + 1) * _TRAINING_WINDOW

    def extract_windows(values: np.ndarray, pad_value: int) -> pa.Array:
        padded = np.where(in_bounds, values.take(positions, mode="clip"), pad_value)
        return to_lists(padded.astype(np.int16).ravel(), window_offsets)

    windows = to_structs(
        symbols=extract_windows(_encode_chars(chars), SPACE),
        tags=extract_windows(tags, 0),
    )
    return to_lists(windows, np.searchsorted(text_idx, np.arange(len(texts) + 1)))
