"""Run a full refresh, from downloaded files to tested marts."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from flatmart.geocoding.lookup import Geocoder
from flatmart.plans import build
from flatmart.plans.geocode import geocode_transactions
from flatmart.plans.load import DownloadRejectedError, load_transactions
from flatmart.plans.runs import RunOutcome, Run
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB = "full_refresh"


def full_refresh(
    lines: DataFrame,
    geocoder: Geocoder,
    warehouse: Warehouse,
    now: datetime | None = None,
    resume: bool = True,
    stop_after: str | None = None,
    *,
    strict: bool = False,
    accuracy: int | None = None,
    allow_empty: bool = False,
) -> RunOutcome:
    """Run the load, geocode, build and test steps, each reading the stored output of earlier ones.

    An empty download is rejected before anything is written, unless `allow_empty` is set. With
    `strict`, so is a download with any rejected file, and invalid months abort the run before the
    marts are overwritten. The run records `refused_files` and `unreadable_months` counts. Test
    failures fail the run but leave the marts in place. `accuracy` applies to the marts' medians.

    An unfinished run resumes with its original run time, so a restart after midnight still finds
    its landing folder. An unfinished incremental refresh is abandoned once the raw table has been
    overwritten.
    """
    run = Run.open(warehouse, JOB, now, resume)

    def load() -> None:
        options = {"backfill": True, "strict": strict, "allow_empty": allow_empty}
        summary = load_transactions(lines, warehouse, run.time, **options)
        run.note("refused_files", summary.refused_files)
        Run.give_up_all(warehouse, but=JOB)

    def geocode() -> None:
        geocode_transactions(
            warehouse.landing.read_day(run.day), geocoder, warehouse, run.time
        )

    def build_all() -> None:
        invalid_count = build.stage(warehouse.raw.read(), warehouse)
        run.note("unreadable_months", invalid_count)
        build.report_invalid_months(invalid_count, strict)
        build.build_marts(warehouse.lookup.read(), warehouse, run.day, accuracy)
        build.register_views(build.read_warehouse_models(warehouse))
        build.mark_current(warehouse)

    run_tests = partial(build.store_test_report, warehouse)
    steps = {"load": load, "geocode": geocode, "build": build_all, "test": run_tests}
    try:
        return (
            build.evaluate_test_report(warehouse)
            if run.complete(steps, stop_after)
            else RunOutcome.STOPPED
        )
    except DownloadRejectedError as error:
        run.note("refused_files", error.refused_files)
        return _abort_run(run, RunOutcome.REFUSED, error)
    except build.InvalidMonthError as month_error:
        return _abort_run(run, RunOutcome.UNREADABLE_MONTHS, month_error)


def _abort_run(run: Run, outcome: RunOutcome, error: Exception) -> RunOutcome:
    """Log the error and close the run so it is not resumed, as the same input would fail again."""
    log.error("%s: %s", outcome.value, error)
    run.finish()
    return outcome
