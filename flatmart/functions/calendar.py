"""Calendar arithmetic on days, months and quarters."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    """Return the current UTC time, used as the run timestamp."""
    return datetime.now(UTC)


def utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a Python datetime."""
    return timestamp.astimezone(UTC).date()


def date_literal(day: date | None) -> Column:
    """Build a date literal from its ISO string, because `lit` fails on years before 1000."""
    return F.lit(day and day.isoformat()).cast("date")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def day_key(day: Column) -> Column:
    """Format a date as YYYYMMDD, as used in folder names."""
    return F.replace(day.cast("string"), F.lit("-"))


def quarter_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its quarter."""
    return F.trunc(day, "QUARTER")


def month_number(day: Column | str) -> Column:
    """Return the months since January of year 1, so month differences are simple subtractions."""
    return (F.year(day) - 1) * 12 + F.month(day) - 1


def month_from_number(month_index: Column | str) -> Column:
    """Convert a `month_number` index back to the first day of that month."""
    return F.add_months(date_literal(date.min), month_index)
