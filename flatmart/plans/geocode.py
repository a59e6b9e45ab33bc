"""Geocode the streets of landed transactions, and write the lookup and the enriched rows."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flatmart.functions.calendar import utc_date, utc_now
from flatmart.geocoding.lookup import (
    Geocoder,
    add_coordinates,
    build_lookup,
    distinct_streets,
)
from flatmart.schemas import ERROR, NOT_FOUND, OK
from flatmart.sources.landing import LandingArea
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GeocodeSummary:
    streets_by_status: dict[str, int]
    enriched_rows: int
    rows_without_coordinates: int
    folder: str


def replace_lookup(
    transactions: DataFrame,
    geocoder: Geocoder,
    warehouse: Warehouse,
    run_time: datetime,
) -> DataFrame:
    """Geocode every distinct street, overwrite the lookup table, and return the stored rows."""
    warehouse.lookup.rewrite(
        build_lookup(distinct_streets(transactions), geocoder, run_time)
    )
    return warehouse.lookup.read()


def geocode_transactions(
    transactions: DataFrame,
    geocoder: Geocoder,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    output: LandingArea | None = None,
) -> GeocodeSummary:
    """Rebuild the lookup, and write the transactions with coordinates to the run date's folder."""
    run_time = run_time or utc_now()
    lookup = replace_lookup(transactions, geocoder, warehouse, run_time)

    write_metrics = Observation()
    enriched = add_coordinates(transactions, lookup).observe(
        write_metrics,
        F.expr("count(*) AS enriched_rows"),
        F.expr("count_if(latitude IS NULL) AS rows_without_coordinates"),
    )
    folder = (output or warehouse.enriched).write_day(enriched, utc_date(run_time))

    count_exprs = [
        f"count_if(geocode_status = '{status}') AS {status}"
        for status in (OK, NOT_FOUND, ERROR)
    ]
    status_counts = lookup.selectExpr(*count_exprs).first().asDict()
    summary = GeocodeSummary(status_counts, folder=folder.path, **write_metrics.get)
    log.info("%s", summary)
    if summary.rows_without_coordinates:
        log.warning(
            "%d transactions are not on the map", summary.rows_without_coordinates
        )
    return summary
