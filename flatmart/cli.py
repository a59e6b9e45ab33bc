"""Load, geocode, build, test and query flat resale data on Spark."""

import argparse
import csv
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from flatmart import schemas
from flatmart.analytics import dashboard
from flatmart.functions.calendar import utc_date, utc_now
from flatmart.geocoding.gazetteer import GazetteerGeocoder
from flatmart.geocoding.live import LiveGeocoder
from flatmart.geocoding.lookup import Geocoder, preview_geocoding
from flatmart.geocoding.responses import ResponseGeocoder
from flatmart.operators.reuse import materialize
from flatmart.plans import (
    build,
    geocode,
    incremental,
    load,
    publish,
    refresh,
    repair,
    restore,
)
from flatmart.plans.runs import RunOutcome, Run
from flatmart.queries.catalog import QUERIES
from flatmart.session import build_session
from flatmart.sources.downloads import read_download_folder
from flatmart.sources.filesystem import Location
from flatmart.sources.landing import LandingArea, read_landing_csv
from flatmart.sources.warehouse import Warehouse
from flatmart.streaming import aggregates, ingest, runner

Command = Callable[[SparkSession, Namespace], RunOutcome | None]

_STRICT_HELP = "stop if any file is refused or any month is unreadable"
_STREAMS_WITH_LOOKUP = {
    "stage": ingest.stage_and_geocode,
    "monthly-mart": aggregates.maintain_monthly_mart,
    "new-streets": aggregates.queue_new_streets,
}
_STREAMS = {
    "load": ingest.load_files,
    "distinct-records": ingest.deduplicate_records,
    "price-records": aggregates.track_price_records,
    "quality": aggregates.monitor_data_quality,
}
# Maps each dashboard view to its query function and source mart.
_VIEWS = {
    "price-trend": (dashboard.price_trend, "mart_by_month"),
    "affordability": (dashboard.town_comparison, "mart_affordability"),
    "map": (dashboard.map_points, "mart_by_month"),
    "quarterly-change": (dashboard.quarterly_change, "mart_price_trends"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if the input is rejected or a data test fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flatmart").setLevel(logging.INFO)
    try:
        outcome = options.command(build_session(options.master), options)
    except (
        load.DownloadRejectedError,
        build.InvalidMonthError,
        restore.IncompleteLandingError,
    ) as error:
        logging.getLogger(__name__).error("%s", error)
        return 1
    return 1 if outcome and outcome.is_failure else 0


def _load(spark: SparkSession, options: Namespace) -> None:
    """Validate downloaded CSV files and write their records to the landing area and raw table."""
    lines_df = _read_download_lines(spark, options)
    if options.dry_run:
        report_df = materialize(load.dry_run_load(lines_df, options.run_time))
        _write_output(report_df.orderBy("file_id"), options)
        report_df.selectExpr(
            "count(*) AS files",
            "count_if(NOT accepted) AS refused_files",
            "sum(record_count) AS records",
            "sum(quarantined_lines) AS quarantined_lines",
        ).show()
        return
    landing = options.landing_path and LandingArea(
        Location(spark, options.landing_path), schemas.RAW
    )
    warehouse = Warehouse(spark, options.warehouse)
    load_args = options.backfill, options.strict, landing, options.allow_empty
    load.load_transactions(lines_df, warehouse, options.run_time, *load_args)


def _geocode(spark: SparkSession, options: Namespace) -> None:
    """Geocode the streets of landed transactions; store the lookup and an enriched CSV copy."""
    warehouse = Warehouse(spark, options.warehouse)
    input_path = (
        options.input or warehouse.landing.folder(utc_date(options.run_time)).path
    )
    transactions_df = read_landing_csv(Location(spark, input_path), schemas.RAW)
    geocoder = _create_geocoder(warehouse, options)
    if options.dry_run:
        preview_geocoding(transactions_df, geocoder).show(truncate=False)
        return
    output = options.output and LandingArea(
        Location(spark, options.output), schemas.ENRICHED
    )
    geocode.geocode_transactions(
        transactions_df, geocoder, warehouse, options.run_time, output
    )


def _build(spark: SparkSession, options: Namespace) -> None:
    """Build the staging views and overwrite the three marts."""
    source = Warehouse(spark, options.warehouse)
    settings = (
        options.as_of or utc_date(options.run_time),
        options.median_accuracy,
        options.strict,
    )
    if options.target:
        target = Warehouse(spark, options.target)
        models = build.build_models(
            source.raw.read(), source.lookup.read(), target, *settings
        )
    else:
        models = build.build_warehouse(source, *settings)
    build.compute_control_totals(models).show()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Register the raw tables, staging views and marts in the Spark catalog."""
    print(
        *publish.publish(Warehouse(spark, options.warehouse), options.prefix).values(),
        sep="\n",
    )


def _test(spark: SparkSession, options: Namespace) -> RunOutcome:
    """Run the column tests on the staging views and marts, and store their report."""
    warehouse = Warehouse(spark, options.warehouse)
    build.store_test_report(warehouse)
    return build.evaluate_test_report(warehouse)


def _refresh(spark: SparkSession, options: Namespace) -> RunOutcome:
    """Run a full refresh (load, geocode, build and test), or resume an unfinished one."""
    warehouse = Warehouse(spark, options.warehouse)
    resumed_run = Run.unfinished(warehouse, refresh.JOB) if options.resume else None
    inputs = (
        _read_download_lines(spark, options),
        _create_geocoder(warehouse, options, resumed_run),
        warehouse,
    )
    return refresh.full_refresh(
        *inputs,
        options.run_time,
        options.resume,
        options.stop_after,
        strict=options.strict,
        accuracy=options.median_accuracy,
        allow_empty=options.allow_empty,
    )


def _update(spark: SparkSession, options: Namespace) -> RunOutcome:
    """Load new records incrementally, geocode new or failed streets, update and test the marts."""
    warehouse = Warehouse(spark, options.warehouse)
    now = options.run_time
    strict = options.strict
    if options.batch:
        batch_df = spark.read.schema(schemas.RAW).parquet(options.batch)
    else:
        batch_df = load.read_batch(
            _read_download_lines(spark, options), warehouse, now, strict
        )
    geocoder = _create_geocoder(
        warehouse, options, Run.unfinished(warehouse, incremental.JOB_NAME)
    )
    return incremental.incremental_refresh(
        batch_df, geocoder, warehouse, now, strict=strict
    )


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the raw table from the landed CSV folders."""
    restore.restore_raw(Warehouse(spark, options.warehouse), options.force)


def _rollback(spark: SparkSession, options: Namespace) -> RunOutcome:
    """Roll back the raw table, lookup and marts to a point in time."""
    lookup_runs_df = spark.read.schema(schemas.LOOKUP).parquet(options.lookup_runs)
    return restore.roll_back(
        Warehouse(spark, options.warehouse), options.to, lookup_runs_df
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Remove rows duplicated by later loads from the raw table."""
    repair.remove_reloads(Warehouse(spark, options.warehouse))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    warehouse = Warehouse(spark, options.warehouse)
    read_stream = (
        runner.read_text_stream if options.job == "load" else runner.read_parquet_stream
    )
    stream_df = read_stream(spark, options.inbox)
    if options.job in _STREAMS_WITH_LOOKUP:
        writer = _STREAMS_WITH_LOOKUP[options.job](
            stream_df, warehouse.lookup.read, warehouse
        )
    else:
        writer = _STREAMS[options.job](stream_df, warehouse)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        runner.run_until_caught_up(writer)


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Query the stored marts for a dashboard chart's data."""
    view, mart = _VIEWS[options.view]
    filters = dashboard.Filters(
        options.town, options.flat_type, options.start, options.end
    )
    _write_output(
        view(Warehouse(spark, options.warehouse).marts[mart].read(), filters), options
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL on the warehouse's sources, staging views and marts."""
    build.register_views(
        build.read_warehouse_models(Warehouse(spark, options.warehouse))
    )
    _write_output(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_output(QUERIES[options.name](spark, options.data), options)


def _write_output(df: DataFrame, options: Namespace) -> None:
    """Write `df` to Parquet, or print all rows to stdout as CSV one partition at a time."""
    if options.output:
        df.write.parquet(options.output)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _read_download_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.downloads:
        return read_download_folder(spark, options.downloads)
    return spark.read.schema(schemas.DOWNLOAD_LINES).parquet(options.download_lines)


def _create_geocoder(
    warehouse: Warehouse, options: Namespace, resumed_run: Run | None = None
) -> Geocoder:
    reader = warehouse.spark.read
    if options.responses:
        return ResponseGeocoder(
            reader.schema(schemas.SEARCH_RESPONSES).parquet(options.responses)
        )
    if options.gazetteer:
        return GazetteerGeocoder(
            reader.schema(schemas.GAZETTEER).parquet(options.gazetteer)
        )
    # Key receipts by run date: a resumed run skips completed calls, a later day retries failures.
    run_date = resumed_run.day if resumed_run else utc_date(options.run_time)
    receipts_dir = (
        warehouse.root / "receipts" / (options.receipts or f"{run_date:%Y%m%d}")
    )
    return LiveGeocoder.over_http(
        options.search_url, options.search_parameter, receipts_dir
    )


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_download_options(
    command: argparse.ArgumentParser, or_batch: bool = False
) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--downloads", metavar="FOLDER", help="downloaded CSV files")
    source.add_argument(
        "--download-lines", metavar="PARQUET", help="the same as a table of lines"
    )
    if or_batch:
        source.add_argument(
            "--batch", metavar="PARQUET", help="rows in the raw table's schema"
        )


def _add_geocoder_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--responses", metavar="PARQUET", help="geocode from landed responses"
    )
    source.add_argument(
        "--gazetteer", metavar="PARQUET", help="geocode from address points"
    )
    source.add_argument(
        "--search-url", metavar="URL", help="geocode through a search service"
    )
    command.add_argument(
        "--search-parameter", default="q", help="its parameter for the street"
    )
    command.add_argument(
        "--receipts",
        metavar="NAME",
        help="no call is repeated under one name (default: run's day)",
    )


def _add_output_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--output", metavar="PARQUET", help="a new folder (default: print CSV)"
    )


def _add_accuracy_option(command: argparse.ArgumentParser) -> None:
    help_text = "sketch the medians, to within 1/N of each group (default: exact)"
    command.add_argument("--median-accuracy", type=int, metavar="N", help=help_text)


def _add_empty_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--allow-empty", action="store_true", help="replace even by no records"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flatmart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, unless run through spark-submit"
    )
    parser.add_argument(
        "--run-time",
        type=_parse_utc_time,
        default=utc_now(),
        help="ISO time to stamp rows with, in UTC",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(command=handler)
        if needs_warehouse:
            command.add_argument("--warehouse", required=True, metavar="FOLDER")
        return command

    command = add_command("load", _load)
    _add_download_options(command)
    command.add_argument(
        "--backfill", action="store_true", help="replace the table, do not append"
    )
    command.add_argument(
        "--strict", action="store_true", help="stop if any file is refused"
    )
    command.add_argument(
        "--landing-path", metavar="FOLDER", help="where to put the dated folder"
    )
    command.add_argument(
        "--dry-run", action="store_true", help="only report what would be loaded"
    )
    _add_empty_option(command)
    _add_output_option(command)

    command = add_command("geocode", _geocode)
    _add_geocoder_options(command)
    command.add_argument(
        "--input", metavar="FOLDER", help="landed CSV (default: the run day's)"
    )
    command.add_argument(
        "--output", metavar="FOLDER", help="where to put the dated folder"
    )
    command.add_argument(
        "--dry-run", action="store_true", help="only show the first ten streets"
    )

    command = add_command("build", _build)
    command.add_argument(
        "--target", metavar="FOLDER", help="another warehouse to put the marts in"
    )
    command.add_argument(
        "--as-of", type=date.fromisoformat, help="default: the run's day"
    )
    command.add_argument(
        "--strict", action="store_true", help="stop if any month is unreadable"
    )
    _add_accuracy_option(command)

    add_command("test", _test)

    command = add_command("publish", _publish)
    command.add_argument(
        "--prefix", default="", help="goes before raw, staging and marts"
    )

    command = add_command("refresh", _refresh)
    _add_download_options(command)
    _add_geocoder_options(command)
    command.add_argument(
        "--resume", action=argparse.BooleanOptionalAction, default=True
    )
    command.add_argument("--stop-after", choices=["load", "geocode", "build"])
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)
    _add_accuracy_option(command)
    _add_empty_option(command)

    command = add_command("update", _update)
    _add_download_options(command, or_batch=True)
    _add_geocoder_options(command)
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    command = add_command("restore", _restore)
    command.add_argument(
        "--force", action="store_true", help="even if rows would be lost"
    )

    command = add_command("rollback", _rollback)
    command.add_argument(
        "--to", type=_parse_utc_time, required=True, help="ISO time, in UTC"
    )
    command.add_argument(
        "--lookup-runs", required=True, metavar="PARQUET", help="earlier lookups"
    )

    add_command("repair", _repair)

    command = add_command("stream", _stream)
    command.add_argument("job", choices=[*_STREAMS, *_STREAMS_WITH_LOOKUP])
    command.add_argument(
        "--inbox",
        required=True,
        metavar="FOLDER",
        help="CSV for the job load, else raw Parquet",
    )
    command.add_argument(
        "--every", help="keep running, e.g. '5 minutes' (default: just catch up)"
    )

    command = add_command("dashboard", _dashboard)
    command.add_argument("view", choices=list(_VIEWS))
    command.add_argument(
        "--town", action="append", help="in upper case; may be repeated"
    )
    command.add_argument(
        "--flat-type", action="append", help="in upper case; may be repeated"
    )
    command.add_argument(
        "--start", type=date.fromisoformat, help="the first day to show"
    )
    command.add_argument("--end", type=date.fromisoformat, help="the last day to show")
    _add_output_option(command)

    command = add_command("sql", _sql)
    command.add_argument("statement")
    _add_output_option(command)

    command = add_command("query", _query, needs_warehouse=False)
    command.add_argument(
        "name", choices=list(QUERIES), metavar="NAME", help="%(choices)s"
    )
    command.add_argument("--data", required=True, metavar="FOLDER")
    _add_output_option(command)
    return parser
