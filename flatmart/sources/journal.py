"""An ordered log of changes to the raw table, with the landed data needed to replay them."""

from dataclasses import dataclass
from datetime import date
from enum import StrEnum, auto

from pyspark.sql import DataFrame

from flatmart.functions.calendar import utc_now
from flatmart.sources.filesystem import Location
from flatmart.sources.landing import LANDING_KEY, LandingArea

_OWNER_MARKER_PREFIX = "_load-"


class JournalAction(StrEnum):
    """Action types. The subject is a load name for REPLACE and APPEND, a timestamp for ROLLBACK."""

    REPLACE = auto()
    APPEND = auto()
    REPAIR = auto()
    ROLLBACK = auto()


@dataclass(frozen=True)
class LoadJournal:
    """Stores one marker file per action under `location`, and one landing folder per load and day.

    Each partition in `days` holds that day's latest download. All other loads have their own
    landing area: superseded downloads, incremental updates and streaming micro-batches.
    """

    location: Location
    days: LandingArea

    def record(self, action: JournalAction, subject: str = "") -> None:
        """Record an action after it has been applied to the raw table."""
        (
            self.location / f"journal/{utc_now():%Y%m%dT%H%M%S.%f}-{action}-{subject}"
        ).touch()

    def actions(self) -> list[tuple[JournalAction, str]]:
        """Return the (action, subject) pairs from the latest REPLACE onwards, oldest first."""
        entries = []
        for name in (self.location / "journal").names():
            _, action, subject = name.split("-", 2)
            if action == JournalAction.REPLACE:
                entries.clear()
            entries.append((JournalAction(action), subject))
        return entries

    def land_download(self, df: DataFrame, day: date, load_name: str) -> None:
        """Overwrite the day's partition, first archiving the load that owns it, if any."""
        folder = self.days.folder(day)
        if previous_load := _get_owner(folder):
            self._area(previous_load).location.make_folder()
            folder.move_to(self._area(previous_load).folder(day))
        self.days.write_day(df, day)
        (folder / f"{_OWNER_MARKER_PREFIX}{load_name}").touch()

    def add(self, df: DataFrame, load_name: str) -> None:
        """Land rows and record an APPEND. Retrying the same load does not duplicate rows."""
        self._area(load_name).write_by_load_day(df)
        self.record(JournalAction.APPEND, load_name)

    def folders(self) -> dict[str | None, list[Location]]:
        """Map each load name to its folders. Days landed without the journal are keyed by None."""
        folders_by_load = {
            name: [self._area(name).location]
            for name in (self.location / "loads").names()
        }
        for name in self.days.location.names():
            if name.startswith(LANDING_KEY):
                folder = self.days.location / name
                folders_by_load.setdefault(_get_owner(folder), []).append(folder)
        return folders_by_load

    def _area(self, load_name: str) -> LandingArea:
        return LandingArea(self.location / "loads" / load_name, self.days.schema)


def _get_owner(folder: Location) -> str | None:
    load_names = (
        name.removeprefix(_OWNER_MARKER_PREFIX)
        for name in folder.names()
        if name.startswith(_OWNER_MARKER_PREFIX)
    )
    return next(load_names, None)
