"""Per-town hedonic regression of price on floor area, storey, remaining lease and time.

A least-squares fit needs only the means and covariances of its variables. Spark aggregates those,
so a town of any size reaches Python as a single row.
"""

from collections.abc import Iterator
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatmart.functions.calendar import month_number
from flatmart.models.features import filter_not_null
from flatmart.operators.tasks import ship_module_to_executors

ship_module_to_executors(__name__)

MIN_SALES = 50
_FEATURES = ("log_area", "storey", "lease_year", "year")
_VARIABLES = (*_FEATURES, "log_price")
_FIT_COLUMNS = ("intercept", *(f"b_{feature}" for feature in _FEATURES), "rmse")
# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


def fit_town_models(
    sales: DataFrame, origin: date, min_sales: int = MIN_SALES
) -> DataFrame:
    """Fit a linear model of log price per town, with null results if there is no unique solution.

    Time is measured in years from the month of `origin`.
    """
    variables = filter_not_null(sales, "storey_mid", "lease_months").select(
        "town",
        F.expr("ln(floor_area_sqm) AS log_area"),
        F.expr("storey_mid AS storey"),
        F.expr("lease_months / 12 AS lease_year"),
        ((month_number("month") - month_number(F.lit(origin))) / 12).alias("year"),
        F.expr("ln(resale_price) AS log_price"),
    )
    covariances = [
        f"covar_pop({min(pair)}, {max(pair)})" for pair in product(_VARIABLES, repeat=2)
    ]
    moments = variables.groupBy("town").agg(
        F.expr("count(*) AS sale_count"),
        F.expr(f"array({', '.join(f'avg({name})' for name in _VARIABLES)}) AS means"),
        F.expr(f"array({', '.join(covariances)}) AS covariances"),
        F.expr(" AND ".join(f"min({name}) < max({name})" for name in _FEATURES)).alias(
            "all_vary"
        ),
    )
    fit_schema = ", ".join(f"{name} double" for name in _FIT_COLUMNS)
    return moments.where(F.col("sale_count") >= min_sales).mapInPandas(
        _fit_batches, f"town string, sale_count long, {fit_schema}"
    )


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for towns in batches:
        fits = np.full((len(towns), len(_FIT_COLUMNS)), np.nan)
        for row in np.flatnonzero(towns.all_vary):
            fits[row] = _fit(towns.means.iloc[row], towns.covariances.iloc[row])
        yield towns[["town", "sale_count"]].assign(**dict(zip(_FIT_COLUMNS, fits.T)))


def _fit(means: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    covariances = covariances.reshape(len(means), len(means))
    price_covariances = covariances[:-1, -1]
    price_variance = covariances[-1, -1]
    stddevs = np.sqrt(np.diag(covariances)[:-1])
    correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _SINGULARITY_TOLERANCE:
        return np.full(len(_FIT_COLUMNS), np.nan)
    slopes = np.linalg.solve(correlations, price_covariances / stddevs) / stddevs
    residual_variance = max(price_variance - slopes @ price_covariances, 0.0)
    return np.array(
        [means[-1] - slopes @ means[:-1], *slopes, np.sqrt(residual_variance)]
    )
