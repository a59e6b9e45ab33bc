"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba de fi go ku la me ni or pu ra se ti vo".split()
# Null, empty and blank texts, a duplicate, and characters that tools tend to mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r",
    "One",
    "two Words",
    "two Words",
    "  leading, double  and trailing   ",
    "\0nul\0 and ▁marks▁▁ and \N{BYTE ORDER MARK}\N{REPLACEMENT CHARACTER}",
    "ÀÉÎ İstanbul straße e\N{COMBINING ACUTE ACCENT} no\N{NO-BREAK SPACE}break",
    "日本語のテキスト 🙂🏽 𝔘𝔫𝔦",
    "<s> </s> <unk> <0x41> 12345",
]


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of `num_words` synthetic words."""
    rng = Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a zero-based `doc_id` and a `text` column."""
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus some that collide with the operators' internal column names."""
    internal_names = [
        "doc",
        "row",
        "salt",
        "id",
        "count",
        "kind",
        "group",
        "sample_order",
        "fields_",
    ]
    return df.withColumns(dict.fromkeys([*names, *internal_names], F.expr("map(1, 2)")))


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts sorted by ID, nulls first."""
    rows = df.toArrow().to_pylist()
    return sorted(
        rows, key=lambda row: (row[id_column] is not None, row[id_column] or 0)
    )
