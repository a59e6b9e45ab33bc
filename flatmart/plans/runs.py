"""Persistent checkpoints of a job's completed steps, so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from enum import Enum

from flatmart.functions.calendar import utc_now
from flatmart.sources.filesystem import Location
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S.%f"


class RunOutcome(Enum):
    """Final status of a run. A step that errors raises an exception instead."""

    PASSED = "passed"
    TESTS_FAILED = "tests failed"
    STOPPED = "stopped"
    REFUSED = "download refused"
    UNREADABLE_MONTHS = "stopped by unreadable months"

    @property
    def is_failure(self) -> bool:
        """True unless the run passed or stopped at the requested step."""
        return self not in (RunOutcome.PASSED, RunOutcome.STOPPED)


@dataclass(frozen=True)
class Run:
    """A job run, stored as a timestamped directory with an empty marker file per completed step."""

    folder: Location
    time: datetime

    @classmethod
    def last(cls, warehouse: Warehouse, job: str) -> "Run | None":
        """Return the job's latest run, if any, with its original timestamp."""
        runs_dir = warehouse.root / f"runs/{job}"
        if not (run_name := max(runs_dir.names(), default=None)):
            return None
        run_time = datetime.strptime(run_name.partition("-")[2], _TIMESTAMP_FORMAT)
        return cls(runs_dir / run_name, run_time.replace(tzinfo=UTC))

    @classmethod
    def unfinished(cls, warehouse: Warehouse, job: str) -> "Run | None":
        """Return the job's latest run if it is unfinished, otherwise None."""
        run = cls.last(warehouse, job)
        return run if run and not (run.folder / "finished").exists() else None

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        job: str,
        now: datetime | None = None,
        resume: bool = True,
    ) -> "Run":
        """Resume the job's unfinished run if `resume` is set and one exists, or start a new run."""
        if resume and (run := cls.unfinished(warehouse, job)):
            log.info("resuming %s", run.folder.path)
            return run
        runs_dir = warehouse.root / f"runs/{job}"
        run_number = int(max(runs_dir.names(), default="0").partition("-")[0]) + 1
        run_time = (now or utc_now()).astimezone(UTC)
        return cls(
            (
                runs_dir / f"{run_number:08d}-{run_time:{_TIMESTAMP_FORMAT}}"
            ).make_folder(),
            run_time,
        )

    @classmethod
    def give_up_all(cls, warehouse: Warehouse, but: str | None = None) -> None:
        """Abandon the unfinished runs of all jobs except `but`. Use when their state is stale."""
        for job in (warehouse.root / "runs").names():
            if job != but and (run := cls.unfinished(warehouse, job)):
                log.warning("giving up %s", run.folder.path)
                run.finish()

    @property
    def day(self) -> date:
        return self.time.date()

    def note(self, metric: str, count: int) -> None:
        """Record a count metric with the run for later inspection."""
        (self.folder / f"findings/{metric}={count}").touch()

    def findings(self) -> dict[str, int]:
        """Return the recorded metrics by name."""
        entries = (name.split("=") for name in (self.folder / "findings").names())
        return {metric: int(count) for metric, count in entries}

    def finish(self) -> None:
        """Mark the run as finished so that it is not resumed."""
        (self.folder / "finished").touch()

    def complete(
        self, steps: Mapping[str, Callable[[], object]], stop_after: str | None = None
    ) -> bool:
        """Execute the pending steps in order and return True if the run finishes.

        A step is checkpointed only after it returns, so every step must be idempotent.
        """
        if stop_after is not None and stop_after not in steps:
            raise ValueError(f"{stop_after!r} is not one of the steps {list(steps)}")
        for name, step in steps.items():
            marker = self.folder / f"{name}.done"
            if not marker.exists():
                try:
                    step()
                except Exception:
                    log.error(
                        "step %s of %s failed, which ends the run",
                        name,
                        self.folder.path,
                    )
                    raise
                marker.touch()
            if name == stop_after:
                return False
        self.finish()
        return True
