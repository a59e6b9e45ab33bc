"""Clean source strings and parse them as months and numbers.

Spark's casts are too permissive for published data (`12d` and `nan` cast to double, `2019` to
date), so values are validated with a regex and invalid input returns null. Regexes are slow, so
nearly all values skip them through a fast path that checks the first and last byte.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match all Unicode whitespace, including tabs, non-breaking spaces and full-width spaces.
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_TRIMMED_TEXT_PATTERN = r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?"

_YEAR_MONTH_PATTERN = r"(?!0000)[0-9]{4}-(?:0?[1-9]|1[0-2])"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_STOREY_RANGE_PATTERN = r"(?i)[0-9]{1,3} TO [0-9]{1,3}"
_LEASE_PATTERN = r"(?i)[0-9]{1,3}(?: years?(?: [0-9]{1,3} months?)?)?"


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _last_byte(text: Column) -> Column:
    return F.substring(text.cast("binary"), -1, 1)


def _has_digit_ends(text: Column) -> Column:
    """Check that `text` starts with 1-9 and ends with a digit.

    This rules out the extra forms that casts accept: surrounding whitespace, literals such as
    `nan`, suffixes such as `d`, and the `0x` prefix.
    """
    return (text >= "1") & (text < ":") & _last_byte(text).between(b"0", b"9")


def _sanitize_for_cast(text: Column, pattern: str, skip_regex: Column) -> Column:
    """Return the trimmed text if it matches `pattern`, otherwise an empty string.

    Values where `skip_regex` is true are returned unchanged.
    """
    trimmed = F.regexp_extract(
        text, rf"\A{_PADDING_PATTERN}({pattern}){_PADDING_PATTERN}\z", 1
    )
    return F.when(skip_regex, text).otherwise(trimmed)


def trim_space(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    is_trimmed = text.between("!", "~") & _last_byte(text).between(b"!", b"~")
    trimmed = F.regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)
    return F.when(is_trimmed, text).otherwise(trimmed)


def clean_name(text: Column) -> Column:
    """Normalize a name for comparison by trimming and uppercasing it."""
    return F.upper(trim_space(text))


def has_text(*columns: str) -> Column:
    """Check that all the given columns are non-null and non-empty."""
    return reduce(operator.and_, [F.col(column) != "" for column in columns])


def parse_month(text: Column) -> Column:
    """Parse `2019-03` or `2019-3` as the month's first day, ignoring surrounding whitespace."""
    skip_regex = (
        _has_digit_ends(text) & (F.octet_length(text) == 7) & (F.instr(text, "-") == 5)
    )
    return _sanitize_for_cast(text, _YEAR_MONTH_PATTERN, skip_regex).try_cast("date")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with an optional sign, ignoring surrounding whitespace."""
    return _sanitize_for_cast(text, _INTEGER_PATTERN, _has_digit_ends(text)).try_cast(
        "bigint"
    )


def _cast_finite(text: Column) -> Column:
    """Cast to double, returning null for non-finite values.

    Modulo infinity turns infinities into NaN and leaves finite values unchanged. This avoids the
    second cast that a comparison would need.
    """
    return F.nanvl(text.try_cast("double") % math.inf, F.lit(None).cast("double"))


def parse_numeral(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent; reject whitespace."""
    return F.when(_matches(text, _DECIMAL_PATTERN), _cast_finite(text))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace."""
    return _cast_finite(
        _sanitize_for_cast(text, _DECIMAL_PATTERN, _has_digit_ends(text))
    )


def storey_midpoint(storey_range: Column) -> Column:
    """Return the midpoint of a trimmed range such as `07 TO 09`, or null for reversed bounds."""
    min_storey = F.substring_index(storey_range, " ", 1).try_cast("int")
    max_storey = F.substring_index(storey_range, " ", -1).try_cast("int")
    midpoint = F.when(min_storey <= max_storey, (min_storey + max_storey) / 2)
    return F.when(_matches(storey_range, _STOREY_RANGE_PATTERN), midpoint)


def lease_in_months(remaining_lease: Column) -> Column:
    """The months in a trimmed `61`, `61 years` or `61 years 04 months`."""
    years = F.substring_index(remaining_lease, " ", 1)
    first_three_tokens = F.substring_index(
        F.concat(remaining_lease, F.lit(" 0 0")), " ", 3
    )
    months = F.substring_index(first_three_tokens, " ", -1)
    total_months = years.try_cast("int") * 12 + months.try_cast("int")
    return F.when(_matches(remaining_lease, _LEASE_PATTERN), total_months)
