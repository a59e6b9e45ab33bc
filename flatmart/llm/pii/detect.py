"""Detect and redact PII in documents by combining regex matches with tagger predictions."""

from bisect import bisect_left
from collections import defaultdict
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.llm.arrays import to_structs
from flatmart.llm.columns import map_texts, with_struct_fields
from flatmart.llm.pii.patterns import (
    PII_KINDS,
    PREFILTER_PATTERN,
    find_regex_spans,
    is_plausible,
)
from flatmart.llm.pii.tagger import Tagger
from flatmart.llm.text import apply_span_edits

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"
_RESULT_SCHEMA = f"spans {_SPANS_TYPE}, redacted string"
# Maximum number of characters added to each side of a predicted span to reach a word boundary.
_MAX_EXPANSION_CHARS = 64


def detect_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add or replace the `spans` (kind, start, end, base) and `redacted` columns.

    `base` spans are regex matches; those of different kinds may overlap. The tagger also runs on
    the full text, and its spans are added if they are plausible and overlap no other span. Offsets
    are in code points, and spans are sorted by start, then kind. `redacted` replaces each span with
    a placeholder such as `[EMAIL]`; overlapping spans share the first span's placeholder.

    Null and empty texts have no spans and are unchanged. Duplicate rows are preserved.
    No shuffle is required.
    """
    detected = with_struct_fields(
        docs, map_texts(partial(_scan, tagger), _RESULT_SCHEMA, text)
    )
    return detected.withColumn("redacted", F.coalesce("redacted", text))


def _scan(tagger: Tagger, texts: pa.Array) -> pa.Array:
    predictions = defaultdict(list)
    for row, *span in tagger.spans(texts):
        predictions[row].append(span)
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist()
    spans_by_row = {
        row: _collect_spans(texts[row].as_py(), predictions[row])
        for row in {*predictions, *candidate_rows}
    }
    spans = pa.array(
        [spans_by_row.get(row, []) for row in range(len(texts))],
        pa.list_(_SPAN_ARROW_TYPE),
    )
    return to_structs(spans=spans, redacted=apply_span_edits(texts, spans, _redact))


def _collect_spans(
    text: str, predicted_spans: list
) -> list[tuple[str, int, int, bool]]:
    spans = sorted(
        ((*span, True) for span in find_regex_spans(text)), key=_span_sort_key
    )
    starts = [start for _, start, _, _ in spans]
    prefix_max_end = [0, *accumulate((end for _, _, end, _ in spans), max)]
    last_end = 0
    for kind, start, end in predicted_spans:
        start, end = _expand_to_word_boundaries(text, start, end)
        is_disjoint = start >= max(last_end, prefix_max_end[bisect_left(starts, end)])
        if is_disjoint and is_plausible(kind, text[start:end]):
            spans.append((kind, start, end, False))
            last_end = end
    return sorted(spans, key=_span_sort_key)


def _span_sort_key(span: tuple) -> tuple[int, int]:
    return span[1], PII_KINDS.index(span[0])


def _expand_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    min_start = max(start - _MAX_EXPANSION_CHARS, 0)
    max_end = min(end + _MAX_EXPANSION_CHARS, len(text))
    while start > min_start and text[start - 1 : start + 1].isalnum():
        start -= 1
    while end < max_end and text[end - 1 : end + 1].isalnum():
        end += 1
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    return start, end


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
