"""Data quality tests and audits."""

from pyspark.sql import DataFrame, SparkSession

from flatmart.models import marts
from flatmart.models.staging import clean_rows, faulty_rows, select_staged_prices
from flatmart.operators.reuse import materialize
from flatmart.plans import build
from flatmart.quality import audits, outliers, suite
from flatmart.queries.geocoding import street_points
from flatmart.queries.inputs import read_staged_prices, overwrite_and_read
from flatmart.queries.models import sale_features, stage_locations
from flatmart.queries.settings import AS_OF
from flatmart.sources.datasets import Dataset
from flatmart.sources.warehouse import Warehouse


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run the 24 column tests, log failures and return the report."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    models = build.build_models(data.transactions, data.lookup, warehouse, AS_OF)
    build.store_test_report(warehouse, models)
    build.evaluate_test_report(warehouse)
    return warehouse.test_report.read()


def failed_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions that fail column tests, each with its failed tests."""
    return suite.get_failing_rows(
        read_staged_prices(spark, data_dir), suite.SUITE["stage_prices"]
    )


def check_mart_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and check that they and the staged lookup have one row per key."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return suite.check_grain(
        build.build_models(data.transactions, data.lookup, warehouse, AS_OF)
    )


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw rows that staging drops or partly nulls, with the reasons."""
    invalid_df = faulty_rows(Dataset(spark, data_dir).transactions)
    return overwrite_and_read(Warehouse.scratch(spark).faulty_rows, invalid_df)


def check_duplicate_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate streets in the staged lookup and how much each inflates the monthly mart."""
    return audits.find_duplicate_streets(
        read_staged_prices(spark, data_dir), stage_locations(spark, data_dir)
    )


def check_flat_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flat types that are not among the accepted values."""
    return audits.find_unknown_flat_types(read_staged_prices(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the raw, staging and mart layers by quarter."""
    cleaned_df = materialize(
        clean_rows(Dataset(spark, data_dir).transactions).drop("record_hash")
    )
    staged_df = select_staged_prices(cleaned_df)
    accuracy = marts.DEFAULT_MEDIAN_ACCURACY
    # Approximate medians are cheaper and do not affect the marts' counts.
    monthly_df = marts.by_month(staged_df, stage_locations(spark, data_dir), accuracy)
    return audits.reconcile(
        cleaned_df, marts.price_trends(staged_df, accuracy), monthly_df
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string columns to show what cleaning they need."""
    return audits.profile_columns(Dataset(spark, data_dir).transactions)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's months, late-arriving rows and whether it only repeats earlier loads."""
    return audits.audit_loads(Dataset(spark, data_dir).transactions)


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in months from sale to ingestion, to show when monthly figures are final."""
    return audits.compute_reporting_delays(Dataset(spark, data_dir).transactions)


def check_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towns and months with anomalous transaction volume relative to the preceding year."""
    return outliers.find_volume_anomalies(read_staged_prices(spark, data_dir))


def check_lease_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose remaining lease is inconsistent with the lease commencement year."""
    return outliers.find_inconsistent_leases(read_staged_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers among comparable sales, such as those caused by a misplaced digit."""
    return outliers.price_outliers(sale_features(spark, data_dir))


def check_geocode_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets that were geocoded far from the rest of their town."""
    return outliers.find_location_outliers(
        read_staged_prices(spark, data_dir), street_points(spark, data_dir)
    )
