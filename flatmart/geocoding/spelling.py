"""Suggest corrections for misspelled street names that could not be geocoded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.functions.text import has_text
from flatmart.operators.reuse import materialize
from flatmart.operators.similarity import fuzzy_match_names


def suggest_streets(prices_df: DataFrame, streets_df: DataFrame) -> DataFrame:
    """Fuzzy-match each street missing from `streets_df` to a geocoded street in the same town.

    Digits must match exactly, since AVE 1 and AVE 2 are different streets despite their similar
    names. Ties in edit distance are broken by highest sales count, then by code point order.
    """
    street_counts_df = (
        prices_df.groupBy("town", "street_name")
        .agg(F.count("*").alias("row_count"))
        .filter(has_text("town", "street_name"))
    )
    names_df = materialize(
        street_counts_df.join(streets_df, "street_name", "left").selectExpr(
            "town",
            "street_name AS name",
            "struct(town, regexp_replace(street_name, '[^0-9]', '') AS digits) AS scope",
            "row_count",
            "latitude IS NOT NULL AS located",
        )
    )
    unmatched_df = names_df.filter("NOT located")
    best_matches_df = (
        fuzzy_match_names(unmatched_df, names_df.filter("located"))
        .groupBy("probe.town", "probe.name")
        .agg(F.expr("min(struct(edit_distance, -known.row_count, known.name)) AS best"))
    )
    return unmatched_df.join(best_matches_df, ["town", "name"], "left").selectExpr(
        "town",
        "name AS street_name",
        "row_count",
        "best.name AS matched_street",
        "best.edit_distance",
    )
