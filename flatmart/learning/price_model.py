"""Predict the price of a flat from historical sales.

The log price per square metre is a linear function of the flat's numeric features and of time, plus
an effect for each category the sale belongs to, from its town down to its block. The linear part is
fitted by Spark ML. Effects are fitted sequentially: each is the mean residual of its category,
shrunk towards zero where there are few sales, and zero for an unseen category.

Every block has its own effect, so effects are stored as lookup tables instead of a weight vector.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.functions.calendar import month_number
from flatmart.functions.numeric import clamp
from flatmart.models.marts import SERIES_KEYS
from flatmart.operators.joins import (
    is_broadcastable,
    join_lookup,
    with_source_partition,
)
from flatmart.operators.quantiles import exact_median
from flatmart.operators.reuse import materialize
from flatmart.schemas import DATE, REAL, TEXT, build_schema
from flatmart.sources.filesystem import Location
from flatmart.sources.tables import Table

# Terms of the linear model. `years` is relative to the training cutoff, so it is negative in the
# past. Hinge terms make the trend piecewise linear, and predictions extrapolate its last segment.
TERMS = {
    "log_area": "ln(floor_area_sqm)",
    "storey": "coalesce(storey_mid, 0)",
    "storey_unknown": "double(storey_mid IS NULL)",
    "log_lease": "coalesce(ln(12 + lease_months), 0)",
    "lease_unknown": "double(lease_months IS NULL)",
    "trend": "years",
    "trend_before_2_years": "least(years + 2, 0)",
    "trend_before_5_years": "least(years + 5, 0)",
}
# Grouping keys for each level of categorical effects, in fitting order.
LEVELS = {
    "town": ("town",),
    "design": ("flat_type", "flat_model"),
    "station": ("distance_band",),
    "street": ("town", "street_name"),
    "town_lately": ("town", "era"),
    "block": ("street_name", "block"),
}
# Shrinkage pseudo-count: each category is treated as having this many extra zero-residual sales.
PRIOR_SALES = 2
# Clip residuals to this magnitude so that a data entry error cannot distort a block's effect.
MAX_RESIDUAL = 0.4
# Fit the linear model only to sales within this many interquartile ranges of the quartiles.
OUTLIER_FENCE_FACTOR = 3
RIDGE_PENALTY = 1e-6
# Bound the log price so that extrapolated prices remain positive, finite doubles.
_MAX_LOG_PRICE = 700

_COEFFICIENTS_SCHEMA = build_schema(
    trained_until=DATE, intercept=REAL, **dict.fromkeys(TERMS, REAL)
)
_CATEGORICAL_COLUMNS = list(
    dict.fromkeys(column for keys in LEVELS.values() for column in keys)
)


@dataclass(frozen=True)
class PriceModel:
    """A price model stored in a folder. Expects `sale_features` rows with `distance_band`."""

    folder: Location

    def train(self, sales: DataFrame, cutoff: date) -> "PriceModel":
        """Fit the model to the sales before `cutoff` and save it."""
        df = _with_terms(sales.filter(F.col("month") < cutoff), cutoff)
        df = materialize(
            df.selectExpr(*TERMS, *_CATEGORICAL_COLUMNS, "ln(price_per_sqm) AS label")
        )
        if df.isEmpty():
            raise ValueError(f"there are no sales before {cutoff} to learn from")

        coefficients = _fit_linear_model(df)
        record = {"trained_until": cutoff, **coefficients}
        literals = [F.lit(value).alias(name) for name, value in record.items()]
        self._coefficients.replace(
            self.folder.spark.range(0, 1, 1, 1).select(*literals)
        )

        # Effects add to the error just as they do to the estimate, so carry one column through the
        # joins instead of both estimate and label.
        error = _linear_predictor(coefficients) - F.col("label")
        df = with_source_partition(
            df.select(*_CATEGORICAL_COLUMNS, error.alias("error"))
        )
        residual = clamp(-F.col("error"), MAX_RESIDUAL)
        effect = (F.sum(residual) / (F.count("*") + PRIOR_SALES)).alias("effect")
        remaining_levels = dict(LEVELS)
        for level in LEVELS:
            self._effects(level).replace(
                df.groupBy(*remaining_levels.pop(level)).agg(effect)
            )
            unused_columns = set(_CATEGORICAL_COLUMNS).difference(
                *remaining_levels.values()
            )
            df = self._add_effect(df, level, "error").drop(*unused_columns)
        return self

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `predicted_price` using only the saved model; actual sale prices are not read."""
        coefficients = self._coefficients.read().first().asDict()
        df = _with_terms(sales, coefficients["trained_until"])
        estimate = _linear_predictor(coefficients).alias("estimate")
        df = with_source_partition(df.select(*sales.columns, "era", estimate))
        for level in LEVELS:
            df = self._add_effect(df, level, "estimate")
        price = F.exp(
            clamp(F.col("estimate") + F.expr(TERMS["log_area"]), _MAX_LOG_PRICE)
        )
        return df.select(*sales.columns, price.alias("predicted_price"))

    @property
    def _coefficients(self) -> Table:
        return Table(self.folder / "coefficients", _COEFFICIENTS_SCHEMA)

    def _effects(self, level: str) -> Table:
        schema = build_schema(**dict.fromkeys(LEVELS[level], TEXT), effect=REAL)
        return Table(self.folder / f"effects/{level}", schema)

    def _add_effect(self, df: DataFrame, level: str, column: str) -> DataFrame:
        """Join the effects for `level` and add them to `column`.

        A shuffle join is materialized if a later level would otherwise recompute it.
        """
        effects = self._effects(level).read()
        joined = join_lookup(df, effects, LEVELS[level])
        adjusted = F.expr(f"{column} + coalesce(effect, 0)")
        df = joined.withColumn(column, adjusted).drop("effect")
        is_last = level == list(LEVELS)[-1]
        return df if is_last or is_broadcastable(effects) else materialize(df)


def _with_terms(sales: DataFrame, cutoff: date) -> DataFrame:
    df = sales.withColumn(
        "years", (month_number("month") - month_number(F.lit(cutoff))) / 12
    )
    terms = [f"{term} AS {name}" for name, term in TERMS.items()]
    return df.selectExpr("*", "if(years >= -1, 'lately', 'earlier') AS era", *terms)


def _fit_linear_model(df: DataFrame) -> dict[str, float]:
    """Fit a ridge regression, excluding outliers beyond the IQR fences.

    Without the filter, one mistyped area or price could skew the least-squares fit arbitrarily.
    """
    q1, q3 = df.approxQuantile("label", [0.25, 0.75], 0.001)
    margin = OUTLIER_FENCE_FACTOR * (q3 - q1)
    inliers = df.filter(F.col("label").between(q1 - margin, q3 + margin))
    vectors = VectorAssembler(inputCols=list(TERMS), outputCol="features").transform(
        inliers
    )
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(vectors)
    return {
        "intercept": model.intercept,
        **dict(zip(TERMS, map(float, model.coefficients))),
    }


def _linear_predictor(coefficients: dict) -> Column:
    return sum(
        (F.col(term) * coefficients[term] for term in TERMS), coefficients["intercept"]
    )


def with_baseline(sales: DataFrame, history: DataFrame, cutoff: date) -> DataFrame:
    """Add `baseline_price`, a naive prediction to evaluate models against.

    It is the area times the median price per square metre of the town and flat type in the twelve
    months of `history` before `cutoff`, falling back to the median of all sales before `cutoff`.
    """
    past_sales = history.filter(F.col("month") < cutoff)
    last_year = past_sales.filter(F.col("month") >= F.add_months(F.lit(cutoff), -12))
    series_medians = exact_median(
        last_year, SERIES_KEYS, "price_per_sqm", "usual"
    ).drop("sale_count")
    global_median = (
        exact_median(past_sales, [], "price_per_sqm", "usual").select("usual").scalar()
    )
    baseline = (F.col("floor_area_sqm") * F.coalesce("usual", global_median)).alias(
        "baseline_price"
    )
    return join_lookup(sales, series_medians, SERIES_KEYS).select(
        *sales.columns, baseline
    )
