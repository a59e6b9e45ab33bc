"""Parse search responses into one lookup row per street, and flag ambiguous searches."""

from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions import geo
from flatmart.functions.text import parse_numeral
from flatmart.operators.joins import prefilter
from flatmart.operators.reuse import compute_once
from flatmart.schemas import ERROR, NOT_FOUND, OK
from flatmart.sources.search_service import MAX_ATTEMPTS, RATE_LIMITED

AMBIGUOUS_SPREAD_M = 1_000

_END_SENTINEL = "end of body"


def _with_results(responses_df: DataFrame) -> DataFrame:
    """Add the `results` array from the JSON body: empty if absent, null if the body is malformed.

    Variants preserve JSON types, so `"results": "[]"` is not mistaken for an array. The parser
    ignores text after the first value, so a sentinel is appended to detect trailing content.
    """
    parsed_df = responses_df.selectExpr(
        "*", f"""try_parse_json(concat('[', body, ',"{_END_SENTINEL}"]')) AS parsed"""
    )
    is_object = F.expr(
        f"try_variant_get(parsed, '$[1]', 'string') = '{_END_SENTINEL}'"
        " AND try_variant_get(parsed, '$[0]', 'map<string, variant>') IS NOT NULL"
    )
    raw_results = F.try_variant_get("parsed", "$[0].results", "variant")
    entries = F.when(
        raw_results.isNull() | F.is_variant_null(raw_results), F.array()
    ).otherwise(raw_results.try_cast("array<variant>"))
    return compute_once(parsed_df, ["parsed"]).withColumn(
        "results", F.when(is_object, entries)
    )


def _parse_point(entry: Column) -> Column:
    """Parse an entry's coordinates from JSON strings or numbers; non-numeric values become null."""
    latitude, longitude = (
        parse_numeral(F.try_variant_get(entry, path, "string"))
        for path in ("$.LATITUDE", "$.LONGITUDE")
    )
    return geo.point(latitude, longitude)


def select_final_attempts(responses_df: DataFrame) -> DataFrame:
    """Select one response per street from its first `MAX_ATTEMPTS` attempts.

    Use the first attempt that received a response and was not rate limited, otherwise the last.
    """
    attempt = F.row_number().over(
        Window.partitionBy("street_name").orderBy("requested_at", "response_id")
    )
    # Spark also applies this limit before the shuffle, so skewed street keys stay cheap.
    attempts_df = responses_df.withColumn("attempt", attempt).filter(
        f"attempt <= {MAX_ATTEMPTS}"
    )
    unthrottled_attempt = F.when(F.col("http_status") != RATE_LIMITED, F.col("attempt"))
    sort_keys = [unthrottled_attempt.asc_nulls_last(), F.desc("attempt")]
    rank = F.row_number().over(Window.partitionBy("street_name").orderBy(sort_keys))
    return (
        attempts_df.withColumn("choice", rank)
        .filter("choice = 1")
        .drop("attempt", "choice")
    )


def search_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return the first hit's coordinates and the `geocode_status` for each searched street."""
    should_parse = (
        f"http_status < {HTTPStatus.BAD_REQUEST.value} OR http_status = {RATE_LIMITED}"
    )
    parsed_df = _with_results(
        select_final_attempts(responses_df).withColumn(
            "body", F.expr(f"if({should_parse}, body, NULL)")
        )
    ).withColumn("hit", _parse_point(F.get("results", 0)))
    has_coordinates = "hit.latitude IS NOT NULL AND hit.longitude IS NOT NULL"
    return parsed_df.selectExpr(
        "street_name",
        f"if({has_coordinates}, hit.latitude, NULL) AS latitude",
        f"if({has_coordinates}, hit.longitude, NULL) AS longitude",
        f"CASE WHEN {has_coordinates} THEN '{OK}' WHEN array_size(results) = 0 THEN '{NOT_FOUND}'"
        f" ELSE '{ERROR}' END AS geocode_status",
    )


@dataclass(frozen=True)
class ResponseGeocoder:
    """Geocodes from landed search responses. A street that was never searched is an `ERROR`."""

    responses: DataFrame

    def __call__(self, streets: DataFrame) -> DataFrame:
        streets = compute_once(streets)
        outcomes_df = search_outcomes(
            prefilter(self.responses, streets, ["street_name"])
        )
        return streets.join(outcomes_df, "street_name", "left").fillna(
            ERROR, ["geocode_status"]
        )


def ambiguous_searches(
    responses_df: DataFrame, max_spread_m: float = AMBIGUOUS_SPREAD_M
) -> DataFrame:
    """Flag searches with a valid hit more than `max_spread_m` from the first valid hit.

    Return one row per successful response with at least two valid hits, with the maximum distance
    as `spread_m`.
    """
    parsed_df = _with_results(
        responses_df.filter(F.col("http_status") == HTTPStatus.OK.value)
    )
    hits = F.filter(F.transform("results", _parse_point), geo.is_valid)
    searches_df = compute_once(
        parsed_df.select("response_id", "street_name", hits.alias("hits"))
    )
    spread = F.array_max(
        F.transform("hits", lambda hit: geo.distance_m(F.get("hits", 0), hit))
    )
    return (
        searches_df.withColumn("hit_count", F.array_size("hits").cast("long"))
        .filter("hit_count >= 2")
        .select("response_id", "street_name", "hit_count", spread.alias("spread_m"))
        .withColumn("ambiguous", F.col("spread_m") > max_spread_m)
    )
