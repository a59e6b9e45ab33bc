"""Queries for geocoding streets and blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.geocoding import lookup
from flatmart.geocoding.gazetteer import GazetteerGeocoder, locate_blocks
from flatmart.geocoding.history import extend_history
from flatmart.geocoding.responses import ResponseGeocoder, ambiguous_searches
from flatmart.geocoding.spelling import suggest_streets
from flatmart.plans.geocode import geocode_transactions, replace_lookup
from flatmart.queries.inputs import read_staged_prices
from flatmart.queries.settings import RUN_TIME
from flatmart.sources.datasets import Dataset
from flatmart.sources.warehouse import Warehouse


def geocode_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the street lookup from landed search responses."""
    dataset = Dataset(spark, data_dir)
    geocoder = ResponseGeocoder(dataset.responses)
    return replace_lookup(
        dataset.transactions, geocoder, Warehouse.scratch(spark), RUN_TIME
    )


def geocode_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode landed transactions and return the CSV output enriched with coordinates."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_date = RUN_TIME.date()
    warehouse.landing.write_day(dataset.transactions, run_date)
    landed = warehouse.landing.read_day(run_date)
    geocode_transactions(
        landed, ResponseGeocoder(dataset.responses), warehouse, RUN_TIME
    )
    return warehouse.enriched.read_day(run_date)


def geocode_from_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the distinct streets offline, from address points."""
    dataset = Dataset(spark, data_dir)
    return GazetteerGeocoder(dataset.gazetteer)(
        lookup.distinct_streets(dataset.transactions)
    )


def geocode_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the first ten streets, without writing anything."""
    dataset = Dataset(spark, data_dir)
    return lookup.preview_geocoding(
        dataset.transactions, ResponseGeocoder(dataset.responses)
    )


def geocode_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lookup coverage: streets by status and transactions without coordinates."""
    dataset = Dataset(spark, data_dir)
    return lookup.compute_coverage(dataset.transactions, dataset.lookup)


def geocode_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches with multiple hits, flagging hits too far apart to trust the first."""
    return ambiguous_searches(Dataset(spark, data_dir).responses)


def geocode_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streets whose coordinates the newer search responses would change, remove or add."""
    dataset = Dataset(spark, data_dir)
    return lookup.detect_drift(
        dataset.transactions, dataset.lookup, ResponseGeocoder(dataset.responses)
    )


def street_lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each street's version history from the earlier runs, then merge in the latest run."""
    runs = Dataset(spark, data_dir).lookup_runs
    history = Warehouse.scratch(spark).lookup_history
    is_latest = F.col("geocoded_at") == runs.select(F.max("geocoded_at")).scalar()
    for batch in (runs.filter(~is_latest), runs.filter(is_latest)):
        history.rewrite(extend_history(history.prepare().read(), batch))
    return history.read()


def street_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid point per cleaned street name."""
    return lookup.street_points(Dataset(spark, data_dir).lookup)


def geocode_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each block with sales to its address point, falling back to its street's point."""
    gazetteer = Dataset(spark, data_dir).gazetteer
    return locate_blocks(
        read_staged_prices(spark, data_dir), gazetteer, street_points(spark, data_dir)
    )


def match_unlocated_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match streets without coordinates to geocoded streets to find likely misspellings."""
    return suggest_streets(
        read_staged_prices(spark, data_dir), street_points(spark, data_dir)
    )
