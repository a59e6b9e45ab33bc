"""Streaming ingestion jobs: file loading, staging and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flatmart import schemas
from flatmart.geocoding.lookup import add_coordinates, street_points
from flatmart.models.staging import clean_column, faulty_rows, is_dropped, stage_prices
from flatmart.operators.copies import symmetric_difference
from flatmart.operators.joins import prefilter
from flatmart.operators.reuse import materialize
from flatmart.operators.sizes import fits_one_task
from flatmart.operators.tasks import run_concurrently
from flatmart.plans.load import check_download
from flatmart.schemas import SOURCE_COLUMNS, build_schema
from flatmart.sources.downloads import DownloadBatch, add_line_numbers
from flatmart.sources.tables import PartitionSpec, Table
from flatmart.sources.warehouse import Warehouse
from flatmart.streaming.runner import (
    LookupReader,
    batch_partitioned_table,
    foreach_batch,
    get_job_state_location,
    write_batch,
)

_BY_SALE_MONTH = PartitionSpec(
    "sale_month", schemas.DATE, lambda: clean_column("month")
)


def raw_table_with_file_ids(warehouse: Warehouse) -> Table:
    """Return the raw table with the `file_id` column from `load_files`; other readers ignore it."""
    raw = warehouse.raw
    return Table(
        raw.location, build_schema(raw.schema, file_id=schemas.LONG), raw.partitioning
    )


def load_files(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each incoming file to the raw table exactly once, with its arrival timestamp.

    `lines` comes from `runner.read_text_stream` or is a stream of download lines that never splits
    a file across batches. Rejected files and malformed lines are quarantined without failing the
    stream. Records are also written to the landing area so that the raw table can be restored.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        download = DownloadBatch(
            batch if "line_no" in batch.columns else add_line_numbers(batch)
        )
        check_download(download)

        def append(table: Table, df: DataFrame, name: str) -> None:
            attempt_marker = (
                get_job_state_location(warehouse, "load_files")
                / f"attempted/{batch_id}-{name}"
            )
            table.append_once(
                df.withColumnRenamed("arrived_at", "ingested_at"), attempt_marker
            )

        records = materialize(download.records())
        landing_records = records.drop("file_id").withColumnRenamed(
            "arrived_at", "ingested_at"
        )
        run_concurrently(
            batch.sparkSession,
            lambda: append(raw_table_with_file_ids(warehouse), records, "records"),
            lambda: warehouse.journal.add(landing_records, f"stream-{batch_id}"),
            lambda: append(warehouse.bad_lines, download.bad_lines(), "lines"),
            lambda: append(warehouse.refused_files, download.refused_files(), "files"),
        )

    return foreach_batch(lines, process_batch, warehouse, "load_files")


def geocoded_prices_table(warehouse: Warehouse) -> Table:
    """Return the table that `stage_and_geocode` appends valid rows to."""
    return batch_partitioned_table(
        warehouse, "staging/located_prices", build_schema(schemas.STAGED, schemas.POINT)
    )


def dropped_rows_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table that `stage_and_geocode` appends dropped rows to."""
    return batch_partitioned_table(
        warehouse, "quarantine/dropped_rows", schemas.INVALID_ROWS
    )


def stage_and_geocode(
    raw: DataFrame, lookup: LookupReader, warehouse: Warehouse
) -> DataStreamWriter:
    """Clean, cast and geocode incoming transactions, and quarantine those that staging drops."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        geocoded = add_coordinates(stage_prices(batch), street_points(lookup()))
        dropped = faulty_rows(batch.filter(is_dropped()))
        run_concurrently(
            batch.sparkSession,
            lambda: write_batch(geocoded_prices_table(warehouse), geocoded, batch_id),
            lambda: write_batch(dropped_rows_table(warehouse), dropped, batch_id),
        )

    return foreach_batch(raw, process_batch, warehouse, "stage_and_locate")


def distinct_records(warehouse: Warehouse) -> Table:
    """Return the output table of `deduplicate_records`."""
    return warehouse.table("raw/distinct_records", schemas.RECORDS, _BY_SALE_MONTH)


def deduplicate_records(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the first occurrence of each record and drop duplicates, however late they arrive.

    The output table is the deduplication state. Spark's streaming `dropDuplicates` would keep a
    second copy of every record in its state store and shuffle all of its duplicates to one task.
    """
    table = distinct_records(warehouse)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        existing = prefilter(
            table.prepare().read_partitions_of(batch), batch, SOURCE_COLUMNS
        )
        new_records = (
            symmetric_difference(batch, existing, SOURCE_COLUMNS)
            .filter("is_left")
            .drop("is_left")
        )
        # The output of a large comparison is already range-partitioned by month.
        table.append(new_records, regroup=fits_one_task(new_records))

    return foreach_batch(raw, process_batch, warehouse, "pass_records_once")
