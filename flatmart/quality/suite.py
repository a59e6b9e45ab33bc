"""Column-level data quality tests that every model build must pass."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatmart.models.marts import MONTH_GRAIN, QUARTER_GRAIN, SERIES_KEYS
from flatmart.models.staging import filter_failed_checks

# The flat types that the publisher uses; the last two are spellings of the same type.
ACCEPTED_FLAT_TYPES = (
    "1 ROOM",
    "2 ROOM",
    "3 ROOM",
    "4 ROOM",
    "5 ROOM",
    "EXECUTIVE",
    "MULTI-GENERATION",
    "MULTI GENERATION",
)


@dataclass(frozen=True)
class Expectations:
    """Column constraints for one model. All tests except `not_null` ignore nulls."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)


SUITE = {
    "stage_prices": Expectations(
        not_null=(*MONTH_GRAIN, "resale_price", "floor_area_sqm", "street_name"),
        accepted_values={"flat_type": ACCEPTED_FLAT_TYPES},
    ),
    "stage_locations": Expectations(
        not_null=("street_name", "latitude", "longitude"), unique=("street_name",)
    ),
    "mart_by_month": Expectations(
        not_null=(
            *MONTH_GRAIN,
            "transaction_count",
            "avg_resale_price",
            "median_resale_price",
        )
    ),
    "mart_affordability": Expectations(not_null=(*SERIES_KEYS, "affordability_index")),
    "mart_price_trends": Expectations(not_null=(*QUARTER_GRAIN, "median_resale_price")),
}

GRAINS = {
    "mart_by_month": MONTH_GRAIN,
    "mart_affordability": SERIES_KEYS,
    "mart_price_trends": QUARTER_GRAIN,
    "stage_locations": ("street_name",),
}


def is_unaccepted_value(column: str, accepted_values: Sequence[str]) -> Column:
    """Return a predicate that is true for non-null values outside `accepted_values`."""
    return F.col(column).isNotNull() & ~F.col(column).isin(*accepted_values)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their `count`."""
    return (
        df.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
    )


def _count_failures(df: DataFrame, expectations: Expectations) -> Iterator[DataFrame]:
    """Yield (`column_name`, `test`, `failures`) results. All tests but `unique` share one scan."""

    def build_result_expr(column: str, test: str, count_expr: str) -> str:
        return f"struct('{column}' AS column_name, '{test}' AS test, {count_expr} AS failures)"

    def explode_results(source_df: DataFrame, result_exprs: Sequence[str]) -> DataFrame:
        return source_df.selectExpr(f"inline(array({', '.join(result_exprs)}))")

    for column in expectations.unique:
        yield explode_results(
            find_duplicate_values(df, column),
            [build_result_expr(column, "unique", "count(*)")],
        )

    single_scan_exprs = [
        build_result_expr(name, "not_null", f"count_if({name} IS NULL)")
        for name in expectations.not_null
    ]
    for name, accepted_values in expectations.accepted_values.items():
        df = df.withColumn(
            f"other_{name}",
            F.when(is_unaccepted_value(name, accepted_values), F.col(name)),
        )
        single_scan_exprs.append(
            build_result_expr(name, "accepted_values", f"count(DISTINCT other_{name})")
        )
    if single_scan_exprs:
        yield explode_results(df, single_scan_exprs)


def run_suite(
    models: Mapping[str, DataFrame], suite: Mapping[str, Expectations] = SUITE
) -> DataFrame:
    """Return one row per test with its failure count. A failing test does not stop the others."""
    results = [
        result.withColumn("model", F.lit(model))
        for model, expectations in suite.items()
        for result in _count_failures(models[model], expectations)
    ]
    return reduce(DataFrame.unionByName, results).selectExpr(
        "model", "column_name", "test", "failures", "failures = 0 AS passed"
    )


def get_failing_rows(df: DataFrame, expectations: Expectations) -> DataFrame:
    """Return rows failing `not_null` or `accepted_values`, listing the tests in `failed_tests`."""
    failure_conditions = {
        f"not_null:{column}": F.isnull(column) for column in expectations.not_null
    }
    for column, accepted_values in expectations.accepted_values.items():
        failure_conditions[f"accepted_values:{column}"] = is_unaccepted_value(
            column, accepted_values
        )
    return filter_failed_checks(df, failure_conditions, "failed_tests")


def check_grain(
    models: Mapping[str, DataFrame], grains: Mapping[str, Sequence[str]] = GRAINS
) -> DataFrame:
    """Return one row per model reporting whether its key is unique, using null-safe equality."""

    def compute_key_stats(model: str, keys: Sequence[str]) -> DataFrame:
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        key_counts = models[model].groupBy(*keys).count()
        return key_counts.selectExpr(
            f"'{model}' AS model",
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS key_count",
            "count_if(count > 1) AS repeated_keys",
            f"coalesce(sum(count) FILTER (WHERE {has_null_key}), 0) AS null_key_rows",
        )

    key_stats = reduce(
        DataFrame.unionByName, [compute_key_stats(*grain) for grain in grains.items()]
    )
    return key_stats.selectExpr("*", "repeated_keys = 0 AS passed")
