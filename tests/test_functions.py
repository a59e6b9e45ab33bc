"""Test column expressions against hand-calculated expected values."""

import math
import re
import sys
import unicodedata
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from flatmart.functions import calendar, geo, numeric, text
from tests.support import make_df


def assert_function_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    df = make_df(spark, [(value,) for value in cases], f"given {data_type}")
    results = df.select(column_fn(F.col("given"))).toArrow().column(0).to_pylist()
    assert dict(zip(cases, results)) == cases


def test_trim_space_strips_only_unicode_whitespace(spark):
    characters = map(chr, range(sys.maxunicode))
    separators = [c for c in characters if unicodedata.category(c).startswith("Z")]
    whitespace = [*separators, *"\t\n\v\f\r\x85"]
    non_whitespace = [
        "\x00",
        "\x1f",
        "\N{ZERO WIDTH SPACE}",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    cases = {f"{c}a{c}b{c}{c}": f"a{c}b" for c in whitespace} | dict.fromkeys(
        whitespace, ""
    )
    cases |= {f"{c}a{c}": f"{c}a{c}" for c in non_whitespace} | {
        None: None,
        "": "",
        "~à ": "~à",
    }
    assert_function_results(spark, text.trim_space, cases)


def test_clean_name_uppercases_using_unicode_rules(spark):
    assert_function_results(
        spark,
        text.clean_name,
        {" zélumar\t": "ZÉLUMAR", "straße": "STRASSE", "a  b": "A  B"},
    )


def test_parse_month(spark):
    valid = dict.fromkeys(["2019-03", "2019-3", "\t2019-03 "], date(2019, 3, 1))
    boundaries = {"0001-1": date(1, 1, 1), "9999-12": date(9999, 12, 1)}
    invalid = [
        "2019",
        "2019-13",
        "2019-00",
        "2019-003",
        "2019/03",
        "2019-03-15",
        "0000-01",
        "",
    ]
    assert_function_results(
        spark, text.parse_month, valid | boundaries | dict.fromkeys([*invalid, None])
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    valid = {"007": 7.0, " 4.15e5 ": 415_000.0, "+.5": 0.5, "-5.": -5.0, "9" * 20: 1e20}
    invalid = [
        "nan",
        "inf",
        "1e999",
        "12d",
        "1f",
        "0x1A",
        "1,200",
        "1 2",
        ".",
        "",
        "٣",
        None,
    ]
    assert_function_results(spark, text.parse_number, valid | dict.fromkeys(invalid))


def test_parse_integer(spark):
    valid = {" +1979": 1979, "-5": -5, str(2**63 - 1): 2**63 - 1, "0" * 30 + "1": 1}
    assert_function_results(
        spark,
        text.parse_integer,
        valid | dict.fromkeys(["1979.0", str(2**63), "1e3", ""]),
    )


def test_fast_path_parsing_is_as_strict_as_regex_validation(spark):
    infixes = map("".join, product("01.-+eEdxT \x01", repeat=3))
    inputs = [f"{prefix}{infix}1" for infix in infixes for prefix in ("2", "201")]

    def build_cases(pattern: str, convert) -> dict:
        return {
            value: convert(value) if re.fullmatch(pattern, value) else None
            for value in inputs
        }

    def parse_finite_float(value: str) -> float | None:
        return float(value) if math.isfinite(float(value)) else None

    assert_function_results(spark, text.parse_integer, build_cases(r"\d+", int))
    assert_function_results(
        spark,
        text.parse_number,
        build_cases(r"\d+\.?\d*([eE][+-]?\d+)?", parse_finite_float),
    )
    assert_function_results(
        spark,
        text.parse_month,
        build_cases(r"\d{4}-\d\d", lambda month: date.fromisoformat(f"{month}-01")),
    )


def test_storey_midpoint(spark):
    invalid = ["09 TO 07", "07-09", "07  TO 09", "1000 TO 1001", "HIGH", "", None]
    assert_function_results(
        spark,
        text.storey_midpoint,
        {"07 TO 09": 8.0, "1 to 2": 1.5} | dict.fromkeys(invalid),
    )


def test_lease_in_months(spark):
    valid = {"61": 732, "1 Year": 12, "61 years 04 months": 736, "0 YEARS 1 month": 1}
    invalid = ["61 years 04", "61years", "4 months", "1000", "", None]
    assert_function_results(spark, text.lease_in_months, valid | dict.fromkeys(invalid))


def test_stable_round_ignores_floating_point_error_near_half(spark):
    cases = {2.5: 3.0, -2.5: -3.0, 2.4999999999: 3.0, 2.499: 2.0, None: None}
    assert_function_results(spark, numeric.stable_round, cases, "double")


def test_utc_day_ignores_session_time_zone(spark):
    cases = {
        datetime(2026, 3, 5, tzinfo=UTC): date(2026, 3, 5),
        datetime(2026, 3, 4, 23, 59, 59, 999999, tzinfo=UTC): date(2026, 3, 4),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC): date(1969, 12, 31),
    }
    assert_function_results(spark, calendar.utc_day, cases, "timestamp")


def test_calendar_functions(spark):
    day = date(2024, 12, 31)
    assert_function_results(
        spark, calendar.quarter_start, {day: date(2024, 10, 1)}, "date"
    )
    assert_function_results(spark, calendar.day_key, {day: "20241231"}, "date")
    month_starts = {day: date(2024, 12, 1), date(1, 1, 9): date(1, 1, 1)}
    assert_function_results(
        spark,
        lambda d: calendar.month_from_number(calendar.month_number(d)),
        month_starts,
        "date",
    )


@pytest.mark.parametrize(
    ("ends", "degrees"),
    [
        ((0, 0, 0, 0), 0),
        ((0, 179.5, 0, -179.5), 1),
        ((89, 0, 89, 180), 2),
        ((0, 0, 0, 180), 180),
    ],
)
def test_great_circle_distance(spark, ends, degrees):
    df = make_df(spark, [ends], "a double, b double, c double, d double")
    distance_m = df.select(
        geo.distance_m(geo.point("a", "b"), geo.point("c", "d"))
    ).first()[0]
    assert distance_m == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_M)
