"""Tests for fitted models: least-squares reference fits, holdout accuracy and invariants."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flatmart.analytics.indices import same_block_index
from flatmart.learning import hedonic
from flatmart.learning.forecast import forecast_medians
from flatmart.learning.price_model import PriceModel
from flatmart.learning.segments import fit_segments
from flatmart.models.features import sale_features
from flatmart.operators.joins import join_lookup
from flatmart.queries import learning, market, models
from flatmart.queries.settings import FIRST_MONTH, HOLDOUT_SINCE
from flatmart.queries.sql import statement
from tests.support import assert_same_rows, executed_plan, make_df, run_sql, make_sale

SERIES_KEYS = ["town", "flat_type"]


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_expected_sale_features(data_dir: str) -> pd.DataFrame:
    return run_sql(statement("sale_features"), data_dir).to_pandas()


def median_relative_error(predicted: pd.Series, actual: pd.Series) -> float:
    return ((predicted - actual).abs() / actual)[actual > 0].median()


def test_hedonic_coefficients_match_numpy_least_squares(spark, data_dir):
    expected = []
    complete_pdf = load_expected_sale_features(data_dir).dropna(
        subset=["storey_mid", "lease_months"]
    )
    for town, town_pdf in complete_pdf.groupby("town"):
        years = [month.year - 2016 + (month.month - 1) / 12 for month in town_pdf.month]
        features = [
            np.log(town_pdf.floor_area_sqm),
            town_pdf.storey_mid,
            town_pdf.lease_months / 12,
            years,
        ]
        design_matrix = np.column_stack([np.ones(len(town_pdf)), *features])
        if len(town_pdf) >= hedonic.MIN_SALES:
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix, np.log(town_pdf.resale_price)
            )
            expected.append(
                (town, len(town_pdf), *coefficients, np.sqrt(rss / len(town_pdf)))
            )
    assert_same_rows(
        learning.hedonic_price_model(spark, data_dir), expected, tolerance=1e-8
    )


def test_hedonic_coefficients_are_null_for_collinear_features(spark):
    rows = []
    for year, storey, area in product(
        range(2018, 2023), (1, 4, 7), ("60", "75", "90", "99")
    ):
        fields = {
            "month": f"{year}-01",
            "storey_range": f"{storey} TO 9",
            "floor_area_sqm": area,
        }
        rows.append(make_sale(town="CONSTANT LEASE", **fields))
        rows.append(
            make_sale(
                town="LEASE FOLLOWS TIME", remaining_lease=str(2090 - year), **fields
            )
        )
    fits_df = hedonic.fit_town_models(
        sale_features(make_df(spark, [*rows, make_sale()])), FIRST_MONTH
    )
    assert_same_rows(fits_df.drop("town"), [(60, *[None] * 6)] * 2)


def test_same_block_index_matches_numpy_least_squares(spark, data_dir):
    sales_pdf = load_expected_sale_features(data_dir)
    sales_pdf = sales_pdf[
        (sales_pdf.street_name.str.len() > 0) & (sales_pdf.block.str.len() > 0)
    ]
    expected = []
    for town, town_pdf in sales_pdf.groupby("town"):
        quarters = town_pdf.month.map(
            lambda month: month.replace(month=(month.month - 1) // 3 * 3 + 1)
        )
        quarter_dummies = pd.get_dummies(quarters, dtype=float)
        unit_keys = zip(
            town_pdf.street_name, town_pdf.block.str.upper(), town_pdf.flat_type
        )
        unit_dummies = pd.get_dummies(list(map(repr, unit_keys)))
        design_matrix = np.hstack([quarter_dummies.values[:, 1:], unit_dummies.values])
        pseudoinverse = np.linalg.pinv(design_matrix, rcond=1e-10)
        effects = [0.0, *pseudoinverse @ np.log(town_pdf.price_per_sqm)]
        # An effect is identifiable iff its unit vector lies in the row space of the design matrix.
        identifiable = [True, *np.isclose(np.diag(pseudoinverse @ design_matrix), 1)]
        for quarter, effect, is_identifiable in zip(
            quarter_dummies, effects, identifiable
        ):
            price_index = 100 * np.exp(effect) if is_identifiable else None
            expected.append(
                (town, quarter, int(quarter_dummies[quarter].sum()), price_index)
            )
    assert_same_rows(
        market.same_block_price_index(spark, data_dir), expected, tolerance=1e-8
    )


def test_same_block_index_chains_connected_quarters_only(spark):
    sales = [
        ("A", 1, 100),
        ("A", 4, 110),
        ("B", 4, 500),
        ("B", 7, 1000),
        ("C", 10, 300),
    ]
    rows = [
        make_sale(block=b, month=f"2024-{month}", resale_price=str(p))
        for b, month, p in sales
    ]
    index_df = same_block_index(sale_features(make_df(spark, rows)))
    result_df = index_df.select(F.month("quarter"), "price_index")
    assert_same_rows(result_df, [(1, 100.0), (4, 110.0), (7, 220.0), (10, None)])


def test_price_model_outperforms_baseline_on_holdout(spark, data_dir):
    sales_pdf = load_expected_sale_features(data_dir)
    scored_pdf = learning.predict_resale_price(spark, data_dir).toPandas()
    train_pdf = sales_pdf[sales_pdf.month < HOLDOUT_SINCE]
    last_year_prices = (
        train_pdf[train_pdf.month >= date(2024, 1, 1)]
        .groupby(SERIES_KEYS)
        .price_per_sqm
    )
    median_per_sqm = scored_pdf.join(
        last_year_prices.quantile(0.5, "lower"), on=SERIES_KEYS
    ).price_per_sqm
    baseline = scored_pdf.floor_area_sqm * median_per_sqm.fillna(
        train_pdf.price_per_sqm.quantile(0.5, "lower")
    )

    assert len(scored_pdf) == len(sales_pdf) - len(train_pdf)
    assert (
        np.isfinite(scored_pdf.predicted_price).all()
        and (scored_pdf.predicted_price > 0).all()
    )
    error = median_relative_error(scored_pdf.predicted_price, scored_pdf.resale_price)
    assert error <= 0.8 * median_relative_error(baseline, scored_pdf.resale_price)


def test_holdout_prices_do_not_leak_into_predictions(spark, small_data, warehouse):
    sales_df = models.sale_features(spark, small_data).withColumn(
        "distance_band", F.lit("unknown")
    )
    is_holdout = F.col("month") >= HOLDOUT_SINCE
    scale = F.when(is_holdout, 7).otherwise(1)
    perturbed_df = sales_df.withColumns(
        {c: F.col(c) * scale for c in ("resale_price", "price_per_sqm")}
    )
    predictions = []
    for name, df in {"true": sales_df, "altered": perturbed_df}.items():
        PriceModel(warehouse.root / name).train(df, HOLDOUT_SINCE)
        scored_df = PriceModel(warehouse.root / name).predict(df.where(is_holdout))
        predictions.append(
            scored_df.select("month", "street_name", "block", "predicted_price")
        )
    assert_same_rows(*predictions)


def test_training_does_not_repeat_shuffle_joins(
    spark, small_data, warehouse, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    upstream_join_counts = []

    def spy_join_lookup(facts_df, *args):
        upstream_join_counts.append(executed_plan(facts_df).count("Join"))
        return join_lookup(facts_df, *args)

    monkeypatch.setattr("flatmart.learning.price_model.join_lookup", spy_join_lookup)
    sales_df = models.sale_features(spark, small_data).withColumn(
        "distance_band", F.lit("unknown")
    )
    PriceModel(warehouse.root).train(sales_df, HOLDOUT_SINCE)
    assert upstream_join_counts == [0] * 6


@pytest.mark.parametrize("tables", ["small_data", "medium_data"])
def test_forecast_outperforms_last_median_baseline(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    forecasts_df = learning.forecast_quarterly_median(spark, data_dir)
    expected = run_sql(statement("forecast_targets"), data_dir)
    assert_same_rows(forecasts_df.drop("forecast_median"), expected)

    pdf = forecasts_df.toPandas()
    assert np.isfinite(pdf.forecast_median).all() and (pdf.forecast_median > 0).all()
    errors = [
        median_relative_error(pdf[c], pdf.actual_median)
        for c in ("forecast_median", "last_median")
    ]
    assert errors[0] <= 0.95 * errors[1]


def test_forecast_has_no_lookahead_bias(spark, odd_data):
    trends_df = models.mart_price_trends(spark, odd_data)
    train_df = trends_df.where(F.col("quarter") < HOLDOUT_SINCE)
    forecasts = [
        forecast_medians(df, HOLDOUT_SINCE).drop("actual_median")
        for df in (trends_df, train_df)
    ]
    assert_same_rows(*forecasts)


def assert_good_segments(sales_pdf: pd.DataFrame, num_segments: int) -> None:
    features = [
        np.log(sales_pdf.price_per_sqm),
        np.log(sales_pdf.floor_area_sqm),
        sales_pdf.lease_months,
    ]
    z_scores = [
        (v - v.mean()) / v.std(ddof=0) if v.nunique() > 1 else v * 0 for v in features
    ]
    points = pd.concat(z_scores, axis=1)
    centroids = points.groupby(sales_pdf.segment).mean()
    sq_distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(sales_pdf)), sales_pdf.segment - 1
    ]

    assert list(centroids.index) == list(range(1, num_segments + 1))
    assert centroids.price_per_sqm.is_monotonic_increasing
    assert sales_pdf.groupby(list(points)).segment.nunique().max() == 1
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= (points.values**2).sum() / 2


def test_segment_clustering_converges(spark, data_dir):
    sales_pdf = learning.market_segment_clusters(spark, data_dir).toArrow().to_pandas()
    assert len(sales_pdf) == load_expected_sale_features(data_dir).lease_months.count()
    assert_good_segments(sales_pdf, 6)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_near_duplicate_points_produce_no_empty_segments(spark, distinct):
    prices = ["100000"] * 30 + [str(900_000 + n) for n in range(distinct - 1)]
    sales_df = sale_features(
        make_df(spark, [make_sale(resale_price=price) for price in prices])
    )
    assert_good_segments(fit_segments(sales_df).assign(sales_df).toPandas(), distinct)
