"""Excerpt fingerprinting to detect passages shared by otherwise different paragraphs.

Whole-paragraph similarity misses these passages, so every window of `min_words` words also gets a
single MinHash value over shingles of half that length (winnowing; Schleimer, Wilkerson and Aiken,
2003). The shingle with the minimum hash is an excerpt. Texts that share a window share its excerpt,
and the window extends at most `reach` words on either side of it.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart.llm.arrays import (
    count_leading_true,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    window_hashes,
)


@dataclass(frozen=True)
class Excerpts:
    min_words: int

    @property
    def width(self) -> int:
        return self.min_words // 2 + 1

    @property
    def reach(self) -> int:
        return self.min_words - self.width

    def select(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the excerpt positions and digests for texts given as lists of word hashes."""
        digests = mix64(window_hashes(word_hashes, self.width)) | 1
        window_starts = concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.min_words + 1, 0)
        )
        minima = np.zeros(len(digests) + self.reach, np.uint64)
        minima[window_starts + self.reach] = _sliding_extrema(
            np.minimum, digests, self.reach + 1
        )[window_starts]
        positions = np.flatnonzero(
            _sliding_extrema(np.maximum, minima, self.reach + 1) == digests
        )
        return positions, digests[positions]

    def runs(self, duplicates: DataFrame) -> DataFrame:
        """Merge contiguous duplicate excerpts with the same source alignment into runs.

        `duplicates` has `doc`, `first`, `end` and `source` (doc, first). Each run has `doc`,
        `first`, `end`, its `source` document, and `shift`, the offset to its position there.
        """
        aligned = duplicates.selectExpr(
            "doc",
            "first",
            "end",
            "source.doc AS source",
            "source.first - first AS shift",
        )
        # Leading with a hash lets the sort compare one number instead of two structs.
        alignment_keys = ["doc", "source", "shift"]
        window = Window.partitionBy("home", *alignment_keys).orderBy("first")
        span_id = F.count_if(F.col("first") > F.lag("end").over(window)).over(window)
        with_span_ids = aligned.withColumn("home", F.hash(*alignment_keys)).withColumn(
            "span", span_id
        )
        return _merge_ranges(with_span_ids, *alignment_keys)

    def ends(self, runs: DataFrame) -> DataFrame:
        """Return the run boundaries where a passage may extend beyond the union of all runs.

        Each boundary has `doc`, `first`, `end`, the direction flag `backwards`, and `beyond` (doc,
        first, end): the next `reach` words of the source in that direction. On the opposite side,
        its range covers all adjacent runs. Highly repetitive text has a run at nearly every word,
        but few such boundaries.
        """
        span_window = Window.partitionBy("home", "doc", "span")
        ends = (
            _assign_spans(runs)
            .withColumns(
                {
                    "least": F.min("first").over(span_window),
                    "most": F.max("end").over(span_window),
                }
            )
            .withColumn("backwards", F.explode(F.array(F.lit(True), F.lit(False))))
            .filter(f"if(backwards, first - least, most - end) <= {self.reach}")
        )
        start = (
            F.when(ends.backwards, ends["first"] - self.reach).otherwise(ends.end)
            + ends.shift
        )
        margin_range = F.struct(
            ends.source.alias("doc"),
            start.alias("first"),
            (start + self.reach).alias("end"),
        )
        return ends.select(
            "doc",
            F.expr("if(backwards, first, least) AS first"),
            F.expr("if(backwards, most, end) AS end"),
            "backwards",
            margin_range.alias("beyond"),
        )

    def surroundings(self, runs: DataFrame) -> DataFrame:
        """Return disjoint ranges (doc, first, end) covering all windows with an excerpt in `runs`."""
        padded = runs.selectExpr(
            "doc",
            f"greatest(first - {self.reach}, 0) AS first",
            f"end + {self.reach} AS end",
        )
        return _merge_ranges(_assign_spans(padded), "doc")


def _assign_spans(ranges: DataFrame) -> DataFrame:
    """Assign one `span` id to a document's overlapping or adjacent ranges; add its hash as `home`."""
    window = Window.partitionBy("home", "doc").orderBy("first", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_id = F.count_if(F.col("first") > prev_max_end).over(window)
    return ranges.withColumn("home", F.hash("doc")).withColumn("span", span_id)


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    spans = ranges.groupBy("home", *keys, "span")
    return spans.agg(F.min("first").alias("first"), F.max("end").alias("end")).drop(
        "home", "span"
    )


def count_matching_words(
    word_hashes: np.ndarray,
    boundaries: np.ndarray,
    backwards: np.ndarray,
    margins: np.ndarray,
    margin_offsets: np.ndarray,
) -> np.ndarray:
    """Count the consecutive words that match each boundary's margin, scanning outward."""
    row = offsets_to_parent_indices(margin_offsets)
    step = np.arange(len(margins)) - margin_offsets[row]
    word_idx = np.where(
        backwards[row], boundaries[row] - 1 - step, boundaries[row] + step
    )
    margin_idx = np.where(
        backwards[row], margin_offsets[row + 1] - 1 - step, margin_offsets[row] + step
    )
    return count_leading_true(
        word_hashes.take(word_idx, mode="clip") == margins[margin_idx], margin_offsets
    )


def _sliding_extrema(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of `width` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values
