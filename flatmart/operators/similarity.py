"""Fuzzy matching of names within an edit distance of two, without comparing all pairs.

Each name is split into `SEGMENTS` segments. Two edits affect at most two segments, so masking the
right two leaves text that appears unchanged in the other name, at nearly the same offsets. Both
sides hash every masked variant into a signature and are equi-joined on it. Each signature covers
three quarters of a name, so a common word such as ROAD is not enough to make a candidate pair, and
the number of signatures is independent of name length. This extends the partition filter of Li,
Deng, Wang and Feng, "Pass-Join" (VLDB 2012).
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.operators.joins import salted_join

MAX_EDITS = 2
SEGMENTS = 8

_MASKED_SEGMENTS = list(combinations(range(SEGMENTS), 2))
# Possible changes in the lengths of the two masked segments, in characters.
_LENGTH_DELTAS = [
    (first, second)
    for first, second in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS
]


def _inline_pairs_sql(pairs: list[tuple[int, int]], aliases: str) -> str:
    return (
        f"inline(array({', '.join(f'struct{pair}' for pair in pairs)})) AS ({aliases})"
    )


def _generate_signatures(
    names_df: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate the signatures of each name's possible originals, given `length_deltas`."""

    def segment_offset(segment: str) -> str:
        return f"int(({segment}) * original_length div {SEGMENTS})"

    prefix = f"substr(name, 1, {segment_offset('i')})"
    middle = f"substr(name, {segment_offset('i + 1')} + grow_i + 1, {segment_offset('j')} - {segment_offset('i + 1')})"
    suffix = f"substr(name, {segment_offset('j + 1')} + grow_i + grow_j + 1)"
    signature_fields = f"scope, original_length, i, j, {prefix}, {middle}, {suffix}"
    return (
        names_df.selectExpr("*", _inline_pairs_sql(length_deltas, "grow_i, grow_j"))
        .selectExpr("*", "bigint(length(name)) - grow_i - grow_j AS original_length")
        .selectExpr("*", _inline_pairs_sql(_MASKED_SEGMENTS, "i, j"))
        .selectExpr("id", f"xxhash64({signature_fields}) AS hash")
    )


def fuzzy_match_names(probe_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Match each probe to the known names in the same scope within `MAX_EDITS` edits.

    Both inputs must be unique on the columns `scope` and `name`. The result has the structs
    `probe` and `known`, each holding a full input row, and `edit_distance`.
    """
    # Shuffle only ids with the signatures. The final filter removes false matches from id collisions.
    probe_df, known_df = (
        df.withColumn("id", F.xxhash64("scope", "name")) for df in (probe_df, known_df)
    )
    probe_signatures = _generate_signatures(probe_df, _LENGTH_DELTAS).toDF(
        "probe_id", "hash"
    )
    known_signatures = (
        _generate_signatures(known_df, [(0, 0)]).toDF("known_id", "hash").hint("merge")
    )
    # Salt the join: many names may differ in only one position and so share a signature.
    candidates = (
        salted_join(probe_signatures, known_signatures, ["hash"], "inner")
        .drop("hash")
        .distinct()
    )
    return (
        candidates.join(
            probe_df.selectExpr("id AS probe_id", "struct(*) AS probe"), "probe_id"
        )
        .join(known_df.selectExpr("id AS known_id", "struct(*) AS known"), "known_id")
        .selectExpr(
            "probe",
            "known",
            f"levenshtein(probe.name, known.name, {MAX_EDITS}) AS edit_distance",
        )
        .filter("edit_distance >= 0 AND probe.scope = known.scope")
    )
