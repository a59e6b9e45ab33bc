"""Queries that train, save and evaluate machine learning models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatmart.analytics.proximity import station_access, with_distance_band
from flatmart.learning import hedonic
from flatmart.learning.evaluation import median_relative_errors
from flatmart.learning.forecast import forecast_medians
from flatmart.learning.price_model import PriceModel, with_baseline
from flatmart.learning.segments import SEGMENT_MODEL_SCHEMA, SegmentModel, fit_segments
from flatmart.models.marts import MONTH_GRAIN
from flatmart.operators.reuse import materialize
from flatmart.queries.geocoding import street_points
from flatmart.queries.models import mart_price_trends, sale_features
from flatmart.queries.settings import FIRST_MONTH, HOLDOUT_SINCE
from flatmart.sources.datasets import Dataset
from flatmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of area, storey, remaining lease and time on price in each town."""
    return hedonic.fit_town_models(sale_features(spark, data_dir), FIRST_MONTH)


def predict_resale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a price model, score the holdout set, and log the prediction error."""
    access = station_access(
        street_points(spark, data_dir), Dataset(spark, data_dir).amenities
    )
    sales = materialize(with_distance_band(sale_features(spark, data_dir), access))
    holdout = sales.filter(F.col("month") >= HOLDOUT_SINCE)
    flat_columns = [
        "block",
        "street_name",
        "flat_model",
        "floor_area_sqm",
        "storey_mid",
        "lease_months",
    ]
    output_columns = [*MONTH_GRAIN, *flat_columns, "resale_price"]
    if holdout.isEmpty():
        return holdout.select(
            *output_columns, F.lit(None).cast("double").alias("predicted_price")
        )
    model = PriceModel(Warehouse.scratch(spark).root / "models/price").train(
        sales, HOLDOUT_SINCE
    )
    predictions = materialize(model.predict(holdout))

    evaluation_df = with_baseline(predictions, sales, HOLDOUT_SINCE)
    errors = median_relative_errors(
        evaluation_df, "resale_price", ["predicted_price", "baseline_price"]
    )
    log.info("median relative errors: %s", errors)
    return predictions.select(*output_columns, "predicted_price")


def forecast_quarterly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four holdout quarters per town and flat type, and log the forecast error."""
    forecasts = materialize(
        forecast_medians(mart_price_trends(spark, data_dir), HOLDOUT_SINCE)
    )
    errors = median_relative_errors(
        forecasts, "actual_median", ["forecast_median", "last_median"]
    )
    log.info("median relative errors: %s", errors)
    return forecasts


def market_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sales into six market segments, save the model, and reload it to label each sale."""
    feature_columns = ["floor_area_sqm", "price_per_sqm", "lease_months"]
    sales = sale_features(spark, data_dir).select(*MONTH_GRAIN, *feature_columns)
    table = Warehouse.scratch(spark).table("models/segments", SEGMENT_MODEL_SCHEMA)
    fit_segments(sales).save(table)
    return SegmentModel.load(table).assign(sales)
