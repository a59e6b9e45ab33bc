"""Fixed dates and filters that make the predefined queries reproducible."""

from datetime import UTC, date, datetime

from flatmart.analytics.dashboard import Filters

RUN_TIME = datetime(2026, 3, 5, 2, tzinfo=UTC)
SECOND_RUN_TIME = datetime(2026, 3, 5, 14, tzinfo=UTC)
RESTORE_TIME = datetime(2025, 11, 4, tzinfo=UTC)
AS_OF = date(2026, 1, 15)
RESTATED_SINCE = date(2025, 11, 1)

FIRST_MONTH = date(2016, 1, 1)
GROWTH_YEARS = (2020, 2025)
HOTSPOTS_SINCE = date(2024, 1, 1)
HOLDOUT_SINCE = date(2025, 1, 1)

PRICE_TREND_FILTERS = Filters(
    towns=("VELMORA", "OSTRAVALE", "ZÉLUMAR"),
    flat_types=("3 ROOM", "4 ROOM", "5 ROOM"),
    start=date(2018, 1, 1),
    end=date(2025, 12, 1),
)
QUARTERLY_CHANGE_FILTERS = Filters(start=date(2021, 1, 1), end=date(2025, 10, 1))
