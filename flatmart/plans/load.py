"""Load downloaded files into the raw table via a CSV copy in the landing area."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flatmart.functions.calendar import utc_date, utc_now
from flatmart.operators.reuse import materialize
from flatmart.operators.tasks import run_concurrently
from flatmart.schemas import SOURCE_COLUMNS
from flatmart.sources.downloads import DownloadBatch
from flatmart.sources.journal import JournalAction
from flatmart.sources.landing import LandingArea
from flatmart.sources.tables import Table
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREVIEW_RECORDS = 5

WriteFn = Callable[[Table, DataFrame], None]


class DownloadRejectedError(ValueError):
    """Raised when a download is rejected. `report` lists rejected files and their missing columns."""

    def __init__(self, reason: str, rejected_count: int, report: DataFrame):
        super().__init__(f"{reason}; refused files: {rejected_count}")
        self.refused_files = rejected_count
        self.report = report


@dataclass(frozen=True)
class LoadSummary:
    rows_loaded: int
    refused_files: int
    folder: str
    write_mode: str


def check_download(
    download: DownloadBatch, strict: bool = False, needs_records: bool = False
) -> int:
    """Log each rejected file and return their count, or raise if the whole download is rejected."""
    report = download.refused_files()
    rejected_count = 0
    for file in report.toLocalIterator():
        log.warning("refused: file %s lacks %s", file.file_name, file.missing_columns)
        rejected_count += 1
    if strict and rejected_count:
        raise DownloadRejectedError(
            "a strict load takes all files or none", rejected_count, report
        )
    if needs_records and not download.has_records():
        raise DownloadRejectedError(
            "there is no record to replace the raw table by", rejected_count, report
        )
    return rejected_count


def _with_ingested_at(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.drop("arrived_at").withColumn("ingested_at", F.lit(run_time))


def _extract_records(download: DownloadBatch, run_time: datetime) -> DataFrame:
    return _with_ingested_at(download.records().select(*SOURCE_COLUMNS), run_time)


def _quarantine(
    download: DownloadBatch,
    warehouse: Warehouse,
    run_time: datetime,
    write_fn: WriteFn = Table.append,
) -> None:
    write_fn(warehouse.bad_lines, _with_ingested_at(download.bad_lines(), run_time))
    write_fn(
        warehouse.refused_files, _with_ingested_at(download.refused_files(), run_time)
    )


def load_transactions(
    lines: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    backfill: bool = False,
    strict: bool = False,
    landing: LandingArea | None = None,
    allow_empty: bool = False,
) -> LoadSummary:
    """Write downloaded records to the run date's landing folder and append them to the raw table.

    A `backfill` overwrites the raw and quarantine tables instead, keeping the old rows until the
    new ones are fully written. `DownloadRejectedError` is raised before anything is written if a
    `strict` load has a rejected file, or if a backfill has no records and `allow_empty` is not set.
    `landing` overrides the warehouse's landing area; a restore does not read from the override.
    """
    run_time = run_time or utc_now()
    run_date = utc_date(run_time)
    load_id = uuid.uuid4().hex
    action, write_fn = (
        (JournalAction.REPLACE, Table.rewrite)
        if backfill
        else (JournalAction.APPEND, Table.append)
    )
    download = DownloadBatch(lines)
    landing_area = landing or warehouse.landing
    rejected_count = check_download(
        download, strict, needs_records=backfill and not allow_empty
    )

    def load_records() -> int:
        write_metrics = Observation()
        records = _extract_records(download, run_time).observe(
            write_metrics, F.count("*").alias("rows")
        )
        if landing:
            landing.write_day(records, run_date)
        else:
            warehouse.journal.land_download(records, run_date, load_id)
        write_fn(warehouse.raw, landing_area.read_day(run_date))
        warehouse.journal.record(action, load_id)
        return write_metrics.get["rows"]

    row_count, _ = run_concurrently(
        warehouse.spark,
        load_records,
        lambda: _quarantine(download, warehouse, run_time, write_fn),
    )
    summary = LoadSummary(
        row_count, rejected_count, landing_area.folder(run_date).path, action.value
    )
    log.info("%s", summary)
    return summary


def read_batch(
    lines: DataFrame, warehouse: Warehouse, run_time: datetime, strict: bool = False
) -> DataFrame:
    """Validate a download, quarantine bad input, and return the records without loading them."""
    download = DownloadBatch(lines)
    check_download(download, strict)
    _quarantine(download, warehouse, run_time)
    return materialize(_extract_records(download, run_time))


def dry_run_load(lines: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Log the schema and first records of a load, and return the per-file validation report."""
    download = DownloadBatch(lines)
    check_download(download)
    records = _extract_records(download, run_time or utc_now())
    log.info("columns: %s", records.schema.simpleString())
    for record in records.take(PREVIEW_RECORDS):
        log.info("record: %s", record.asDict())
    return download.file_report()
