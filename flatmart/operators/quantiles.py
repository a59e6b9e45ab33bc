"""Exact quantiles without shuffling all values of a large group to a single task.

Spark's exact percentiles hold each group in one aggregation buffer. Here values stay distributed:

1. Assign values to ordered buckets, splitting any bucket larger than the average partition.
2. Build a histogram per group to locate the bucket that contains the target rank.
3. Sort only that bucket to find the value.

Overlapping groups, such as trailing windows or cube levels, are combined in step 2, so the input
rows are not duplicated for each group. The small groups of a large input would have nearly as many
buckets as rows, so `exact_quantiles` sorts those groups directly after a single shuffle.

The quantile at fraction f of n non-null values is the value at rank ceil(f * n). It is never
interpolated, so for an even n the median is the lower of the two middle values.

`weight` is a column of frequency weights. `sums` are additive columns aggregated in the same pass,
which avoids a second scan for means. Results contain the keys, `row_count`, `value_count` (rows
with a non-null value), the `sums` and one column per fraction.
"""

import math
import operator
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.numeric import Totals, build_aggregates
from flatmart.operators.joins import (
    Lookup,
    is_broadcastable,
    join_copartitioned,
    join_lookup,
    join_null_safe,
    join_materialized_lookup,
    filter_candidate_matches,
)
from flatmart.operators.reuse import compute_once, materialize, flatten_struct
from flatmart.operators.sizes import (
    fits_one_task,
    input_bytes,
    shuffle_partitions,
    estimate_sort_partitions,
)
from flatmart.operators.skew import (
    find_hot_keys,
    is_hot_key,
    get_sample_fraction,
    sample_for_skew,
)

LOWER_QUARTILE = Fraction(1, 4)
MEDIAN = Fraction(1, 2)
UPPER_QUARTILE = Fraction(3, 4)

# Bounds on the *resolution*: the number of buckets between a value and e times that value.
COARSEST, FINEST = 8, 65_536
# Trailing windows repeat each bucket of a series once per window, so keep buckets about 3% or wider.
MAX_TRAILING_RESOLUTION = 32
# Buckets with at most this many values are never split.
SMALL_BUCKET = 1000
# Split oversized buckets so that this many splits fill a partition, which evens out hash collisions.
SPLITS_PER_PARTITION = 8

Fractions = Mapping[str, Fraction]
"""Mapping of output column name to quantile fraction."""
Sums = Sequence[str] | Mapping[str, str]
"""Additive columns, or a mapping of names to SQL expressions evaluated after the shuffle."""


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Fractions,
    weight: str | None = None,
    sums: Sums = (),
    resolution: int | None = None,
    related: Sequence[str] = (),
    like: DataFrame | None = None,
    source: DataFrame | None = None,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Return one row of exact quantiles per group, or for the whole table if `keys` is empty.

    The default `resolution` suits values that differ by a few percent, such as prices. Increase it
    for more tightly clustered values. Small groups that share the `related` keys are colocated,
    since similar rows compress much better in the shuffle.

    Large inputs are sampled to detect large groups. If `df` is expensive to compute, e.g. after a
    join, pass a DataFrame with similar keys and values as `like` to sample instead. A materialized
    subset of columns understates the input size, so pass its original table as `source`.

    `lookup` is left-joined to `df` for use in `weight` and `sums`. Unlike joining beforehand, this
    needs no extra shuffle for the small groups of a large input.
    """
    totals, like = _sum_aggregations(sums), df if like is None else like

    def compute_bucketed_quantiles(subset_df: DataFrame, like: DataFrame) -> DataFrame:
        subset_df = _join_optional_lookup(subset_df, lookup)
        values = bucketize_values(
            subset_df, keys, value, weight, sums, resolution=resolution, like=like
        )
        targets = target_buckets(
            _build_histogram(values, totals), keys, fractions, totals
        )
        candidates = values.selectExpr(
            "slot AS target", "value", "row_count AS copies"
        ).join(targets.hint("shuffle_hash"), "target")
        return select_quantile_values(candidates, fractions, totals)

    largest_df = df if source is None else max(df, source, key=input_bytes)
    if fits_one_task(largest_df) or not keys:
        return compute_bucketed_quantiles(df, like)
    small_groups_df, is_large = _partition_small_groups(
        df, keys, related, like, _estimate_num_partitions(largest_df), lookup
    )
    values = small_groups_df.select("home", *keys, *_measures(value, weight, sums))
    quantiles_df = _small_group_quantiles(values, keys, fractions, totals)
    if is_large is None:
        return quantiles_df
    return quantiles_df.unionByName(
        compute_bucketed_quantiles(df.filter(is_large), like.filter(is_large))
    )


def _partition_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    related: Sequence[str],
    like: DataFrame,
    tasks: int,
    lookup: Lookup | None,
) -> tuple[DataFrame, Column | None]:
    """Return groups that fit in a task, partitioned by `home`, and a filter for the rest, if any."""
    min_count = SMALL_BUCKET * get_sample_fraction(like)
    sample = materialize(sample_for_skew(like).select(*keys))
    hot_keys = find_hot_keys(sample, keys, tasks, min_count)
    hot_related_keys = (
        find_hot_keys(sample, related, 2 * tasks, min_count) if related else []
    )

    is_large = is_hot_key(keys, hot_keys)
    partition_key = F.hash(*keys)
    if related:
        partition_key = F.when(
            is_hot_key(related, hot_related_keys), partition_key
        ).otherwise(F.hash(*related))
    small_groups_df = df.filter(~is_large).withColumn("home", partition_key)
    if lookup:
        small_groups_df = join_copartitioned(small_groups_df, lookup, "home", tasks)
    else:
        small_groups_df = small_groups_df.repartition(tasks, "home")
    return small_groups_df, is_large if hot_keys else None


def _join_optional_lookup(df: DataFrame, lookup: Lookup | None) -> DataFrame:
    return (
        join_materialized_lookup(df, *lookup, tasks=estimate_sort_partitions(df))
        if lookup
        else df
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str, count: str = "sale_count"
) -> DataFrame:
    """Return the keys, the row count as `count` and the lower median of `value` as `name`."""
    medians = exact_quantiles(df, keys, value, {name: MEDIAN})
    return medians.select(*keys, F.col("row_count").alias(count), name)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Fractions,
    accuracy: int,
    weight: str | None = None,
    sums: Sums = (),
    related: Sequence[str] = (),
    lookup: Lookup | None = None,
) -> DataFrame:
    """Approximate `exact_quantiles` with a single shuffle of one sketch per group and task.

    Each quantile is an input value with a relative rank error of at most 1 / `accuracy`.
    If `lookup` already requires a shuffle, small groups are sketched in the task that joins
    them, and their sketches are not shuffled.
    """
    # The sketch is unweighted, so replicate each row per unit of weight and sum only the first copy.
    copy_expr = f"explode(sequence(1, {weight})) copy" if weight else "1 AS copy"
    aggregates = [
        F.count("*").alias("row_count"),
        F.count(value).alias("value_count"),
        *[
            F.expr(f"sum({sql}) FILTER (WHERE copy = 1) AS {name}")
            for name, sql in _normalize_sums(sums)
        ],
        *[
            F.percentile_approx(value, float(fraction), accuracy).alias(name)
            for name, fraction in fractions.items()
        ],
    ]

    def aggregate_groups(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        return (
            subset_df.selectExpr("*", copy_expr)
            .groupBy(*partition_cols, *keys)
            .agg(*aggregates)
            .drop(*partition_cols)
        )

    if not lookup or is_broadcastable(lookup.rows) or fits_one_task(df) or not keys:
        return aggregate_groups(_join_optional_lookup(df, lookup))
    small_groups_df, is_large = _partition_small_groups(
        df, keys, related, df, _estimate_num_partitions(df), lookup
    )
    quantiles_df = aggregate_groups(small_groups_df, "home")
    if is_large is None:
        return quantiles_df
    return quantiles_df.unionByName(
        aggregate_groups(_join_optional_lookup(df.filter(is_large), lookup))
    )


def large_group_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Fractions
) -> DataFrame:
    """Like `exact_quantiles`, but optimized for a few groups with high-cardinality values.

    The input is scanned twice, first for the histogram and then for the target buckets, so that
    only the values in those buckets are shuffled.
    """
    totals = _sum_aggregations([])
    count = F.count("*")
    bucketed_df = df.withColumn("bucket", log_bucket(value, buckets_per_e_fold(df)))
    histogram = bucketed_df.groupBy(*keys, "bucket").agg(count.alias("row_count"))
    targets = target_buckets(histogram, keys, fractions, totals)
    values = bucketed_df.select(
        _slot_key(keys).alias("target"), F.col(value).alias("value")
    )
    target_values = join_lookup(values, targets, ["target"], "inner")
    candidates = target_values.groupBy(*targets.columns, "value").agg(
        count.alias("copies")
    )
    return select_quantile_values(candidates, fractions, totals)


def trailing_quantiles(
    df: DataFrame,
    series_keys: Sequence[str],
    length: int,
    value: str,
    fractions: Fractions,
    weight: str | None = None,
    sums: Sums = (),
) -> DataFrame:
    """Return quantiles per series for each non-empty trailing window of `length` periods.

    `df` must have an integer `period` column. In the result, `period` is the last period of the
    window and `latest_count` is the row count of that period alone.
    """
    if length < 1:
        raise ValueError("a run must be at least one period long")
    totals = _sum_aggregations(["latest_count"])
    window_keys = [*series_keys, "period"]

    def explode_windows(periods_df: DataFrame) -> DataFrame:
        exploded_df = periods_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(length - 1)))
        )
        return exploded_df.withColumn("period", F.expr("period + age"))

    resolution = min(buckets_per_e_fold(df), MAX_TRAILING_RESOLUTION)
    # All periods of a bucket share a partition, so the exploded rows are aggregated without a shuffle.
    values = bucketize_values(
        df, series_keys, value, weight, sums, ["period"], resolution
    )
    histogram = (
        explode_windows(
            values.groupBy("slot", "period").agg(
                *build_aggregates(_sum_aggregations([]))
            )
        )
        .withColumn("latest_count", F.expr("if(age = 0, row_count, 0)"))
        .groupBy("slot", "period")
        .agg(*build_aggregates(totals))
    )
    targets = target_buckets(
        _repartition_by_keys(flatten_struct(histogram, "slot"), *window_keys),
        window_keys,
        fractions,
        totals,
    )
    targets = targets.withColumn("slot", _slot_key(series_keys, within="target."))
    candidates = (
        values.selectExpr("slot", "period", "value", "row_count AS copies")
        .join(targets.hint("shuffle_hash"), "slot")
        .filter(f"period <= target.period AND period > target.period - {length}")
    )
    quantiles_df = select_quantile_values(
        candidates, fractions, totals, partitioned_by="slot"
    )
    if not sums:
        return quantiles_df
    # Aggregate sums separately: they need no buckets and would dominate the shuffle size per bucket.
    sum_aggregates = build_aggregates(dict.fromkeys(sums, "sum"))
    periods_df = (
        flatten_struct(values, "slot").groupBy(*window_keys).agg(*sum_aggregates)
    )
    periods_df = periods_df.repartition(*series_keys) if series_keys else periods_df
    return join_null_safe(
        quantiles_df,
        explode_windows(periods_df).groupBy(*window_keys).agg(*sum_aggregates),
        window_keys,
    )


def pooled_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    assign_pools: Callable[[DataFrame], DataFrame],
    value: str,
    fractions: Fractions,
    weight: str | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return quantiles per `pool` of groups, where a group may belong to several pools.

    `assign_pools` receives a DataFrame containing `keys`. It must return each row once per pool
    its group belongs to, with the pool name in a new `pool` column.
    """
    totals = _sum_aggregations(sums)
    values = bucketize_values(df, keys, value, weight, sums)
    group_histogram = _build_histogram(values, totals)
    # All groups of a bucket share a partition, so pools are aggregated without shuffling the copies.
    pool_members = assign_pools(
        group_histogram
        if fits_one_task(df)
        else _repartition_by_keys(group_histogram, "bucket")
    )
    histogram = pool_members.groupBy("pool", "bucket").agg(*build_aggregates(totals))
    targets = compute_once(target_buckets(histogram, ["pool"], fractions, totals))
    slot_mapping = assign_pools(group_histogram).select(
        _slot_key(["pool"]).alias("target"), _slot_key(keys).alias("slot")
    )
    if not fits_one_task(df):
        slot_mapping = filter_candidate_matches(slot_mapping, targets, ["target"])
    target_slots = slot_mapping.join(targets.hint("shuffle_hash"), "target")
    candidates = values.selectExpr("slot", "value", "row_count AS copies").join(
        target_slots.hint("shuffle_hash"), "slot"
    )
    # A common price occurs in most groups of a large pool, so merge duplicates before sorting.
    value_counts = candidates.groupBy(*targets.columns, "value").agg(
        F.sum("copies").alias("copies")
    )
    return select_quantile_values(value_counts, fractions, totals)


def buckets_per_e_fold(df: DataFrame) -> int:
    """Choose a bucket resolution that balances the work across steps. It does not affect results.

    The resolution grows with the square root of the input size, so neither the number of buckets
    per group nor the size of a bucket grows linearly with the data.
    """
    return min(max(math.isqrt(input_bytes(df)) // 200, COARSEST), FINEST)


def log_bucket(value: str, resolution: int) -> Column:
    """Return a log-scale bucket index that is non-decreasing in `value`."""
    log_value = F.signum(value) * F.log1p(F.abs(value))
    return F.floor(F.nanvl(log_value, F.lit(math.inf)) * resolution)


def bucketize_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str | None,
    sums: Sums,
    details: Sequence[str] = (),
    resolution: int | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Step 1: return totals by `value` and `details`, partitioned by `slot`. Values may repeat.

    Pre-aggregating equal values costs a second shuffle and memory for each distinct value, so for
    large inputs it is limited to values frequent enough to fill half a partition.
    """
    bucket = log_bucket(value, resolution or buckets_per_e_fold(df))
    is_small, split_points = fits_one_task(df), []
    if not is_small:
        like = (df if like is None else like).withColumn("bucket", bucket)
        split_points = _find_split_points(
            like, keys, value, _estimate_num_partitions(df)
        )
    if split_points:
        # Infinity already has the maximum bucket index, so keep that index on overflow.
        bucket = F.coalesce(
            F.try_add(bucket, _count_points_below(split_points, value)), bucket
        )

    def select_measures(bucketed_df: DataFrame) -> DataFrame:
        return bucketed_df.select("slot", *details, *_measures(value, weight, sums))

    def aggregate_by_value(bucketed_df: DataFrame) -> DataFrame:
        return (
            select_measures(bucketed_df)
            .groupBy("slot", *details, "value")
            .agg(*build_aggregates(_sum_aggregations(sums)))
        )

    bucketed_df = df.withColumn("bucket", bucket).withColumn("slot", _slot_key(keys))
    hot_values = [
        point
        for point, n in Counter(split_points).items()
        if n >= SPLITS_PER_PARTITION / 2
    ]
    if is_small:
        values = _repartition_by_keys(aggregate_by_value(bucketed_df), "slot")
    elif hot_values:
        is_hot_value = _to_split_point(value).isin(hot_values)
        other_values = select_measures(bucketed_df.filter(~is_hot_value))
        values = _repartition_by_keys(
            other_values.unionByName(
                aggregate_by_value(bucketed_df.filter(is_hot_value))
            ),
            "slot",
        )
    else:
        values = select_measures(_repartition_by_keys(bucketed_df, "slot"))
    return compute_once(values, [*details, "value", "row_count", *sums])


def _find_split_points(
    bucketed_df: DataFrame, keys: Sequence[str], value: str, tasks: int
) -> list[float]:
    """Find bucket split points so that no slot has more rows than the average partition.

    The points come from a sample of the oversized slots, and their number is bounded by the task
    count. All groups use the same points, so the buckets of overlapping groups stay aligned.
    """
    columns = _slot_key(keys).alias("slot"), F.col(value).cast("double").alias("value")
    sample = materialize(sample_for_skew(bucketed_df).select(*columns))
    hot_slots = find_hot_keys(
        sample, ["slot"], tasks, SMALL_BUCKET * get_sample_fraction(bucketed_df)
    )
    if not hot_slots:
        return []
    hot_sample = sample.filter(is_hot_key(["slot"], hot_slots))
    num_splits = math.ceil(
        SPLITS_PER_PARTITION * tasks * hot_sample.count() / sample.count()
    )
    split_fractions = _double_array_literal(
        [i / num_splits for i in range(1, num_splits)]
    )
    return hot_sample.agg(
        F.percentile_approx(_to_split_point("value"), split_fractions, 2 * num_splits)
    ).first()[0]


def _to_split_point(value: str) -> Column:
    """Map null and NaN to infinity: they cannot be split, but are still detected as hot values."""
    return F.coalesce(
        F.nanvl(F.col(value).cast("double"), F.lit(math.inf)), F.lit(math.inf)
    )


def _count_points_below(split_points: Sequence[float], value: str) -> Column:
    """Count the sorted `split_points` that are less than `value`, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        point = F.get(_double_array_literal(split_points), count + step - 1)
        return F.when(point < F.col(value), count + step).otherwise(count)

    steps = [2**power for power in reversed(range(len(split_points).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _double_array_literal(numbers: Sequence[float]) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(repr, numbers))), ",").cast("array<double>")


def target_buckets(
    histogram: DataFrame, keys: Sequence[str], fractions: Fractions, totals: Totals
) -> DataFrame:
    """Step 2: find the buckets containing a target rank, with keys and index in struct `target`.

    In the result, `totals` cover the whole group and `below` counts its rows in lower buckets.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    window_spec = f"{partition_clause} ORDER BY bucket NULLS LAST"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    group_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    ranked_df = histogram.withColumn("target", _slot_key(keys)).selectExpr(
        "target",
        f"sum(row_count) {running_window} - row_count AS below",
        f"sum(row_count) {running_window} AS through",
        f"sum(if(bucket IS NULL, 0, row_count)) {group_window} AS value_count",
        *[
            f"{agg_func}({column}) {group_window} AS {column}"
            for column, agg_func in totals.items()
        ],
    )
    return ranked_df.filter(_contains_any_quantile(fractions)).drop("through")


def select_quantile_values(
    candidates: DataFrame,
    fractions: Fractions,
    totals: Totals,
    partitioned_by: str = "target",
) -> DataFrame:
    """Step 3: sort each target bucket and return the values at the target ranks.

    `candidates` joins the rows of `target_buckets` to each `value` in the bucket and its count,
    `copies`. No shuffle is needed if it is already `partitioned_by` a subset of the target key.
    """
    # Leading with the hash lets the sort compare one number instead of a struct of strings.
    bucket_window = Window.partitionBy(
        F.hash("target"), *dict.fromkeys([partitioned_by, "target"])
    )
    running_window = bucket_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hits = (
        candidates.withColumn(
            "through", F.col("below") + F.sum("copies").over(running_window)
        )
        .withColumn("below", F.col("through") - F.col("copies"))
        .filter(_contains_any_quantile(fractions))
        .select("target", "value_count", *totals, *_quantile_columns(fractions))
    )
    return _merge_quantile_rows(
        flatten_struct(hits, "target").drop("bucket"), fractions
    )


def _small_group_quantiles(
    values: DataFrame, keys: Sequence[str], fractions: Fractions, totals: Totals
) -> DataFrame:
    """Compute quantiles for groups that fit in one task, from `values` partitioned by `home`."""
    keys_sql = ", ".join(keys)
    window_spec = (
        f"PARTITION BY hash({keys_sql}), home, {keys_sql} ORDER BY value NULLS LAST"
    )
    group_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    ranked_df = values.selectExpr(
        *keys,
        "value",
        "row_count AS copies",
        f"sum(row_count) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS through",
        f"sum(if(value IS NULL, 0, row_count)) {group_window} AS value_count",
        *[
            f"{agg_func}({column}) {group_window} AS {column}"
            for column, agg_func in totals.items()
        ],
    )
    hits = ranked_df.withColumn("below", F.expr("through - copies")).filter(
        _contains_any_quantile(fractions)
    )
    hits = hits.select(*keys, "value_count", *totals, *_quantile_columns(fractions))
    return _merge_quantile_rows(hits, fractions)


def _quantile_columns(fractions: Fractions) -> list[Column]:
    return [
        F.when(_contains_quantile(fraction), F.col("value")).alias(name)
        for name, fraction in fractions.items()
    ]


def _merge_quantile_rows(hits: DataFrame, fractions: Fractions) -> DataFrame:
    if len(fractions) == 1:
        return hits
    group_cols = [column for column in hits.columns if column not in fractions]
    return hits.groupBy(*group_cols).agg(
        *build_aggregates(dict.fromkeys(fractions, "min"))
    )


def _measures(value: str, weight: str | None, sums: Sums) -> list[Column]:
    """Build the per-row measure columns, normalizing negative zero to zero."""
    return [
        F.expr(f"if({value} = 0, abs({value}), {value}) AS value"),
        F.expr(f"{weight or '1L'} AS row_count"),
        *[F.expr(f"{sql} AS {name}") for name, sql in _normalize_sums(sums)],
    ]


def _normalize_sums(sums: Sums) -> list[tuple[str, str]]:
    return list(sums.items() if isinstance(sums, Mapping) else zip(sums, sums))


def _estimate_num_partitions(df: DataFrame) -> int:
    return max(shuffle_partitions(df.sparkSession), estimate_sort_partitions(df))


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, sizing the partitions of a large input to fit in task memory."""
    return (
        df.repartition(*keys)
        if fits_one_task(df)
        else df.repartition(_estimate_num_partitions(df), *keys)
    )


def _build_histogram(values: DataFrame, totals: Totals) -> DataFrame:
    """Return the keys, `bucket` and totals for each slot produced by `bucketize_values`."""
    return flatten_struct(values.groupBy("slot").agg(*build_aggregates(totals)), "slot")


def _slot_key(keys: Sequence[str], within: str = "") -> Column:
    """Build the key of a slot (one bucket of one group). The struct makes joins null-safe."""
    return F.struct(*[within + column for column in [*keys, "bucket"]])


def _sum_aggregations(sums: Sequence[str]) -> dict[str, str]:
    return dict.fromkeys(["row_count", *sums], "sum")


def _contains_quantile(fraction: Fraction) -> Column:
    """Check whether the quantile's rank is in the interval (`below`, `through`].

    Nulls sort last, so an all-null group yields the null at rank 1.
    """
    numerator, denominator = fraction.as_integer_ratio()
    rank = f"greatest((value_count * {numerator} + {denominator - 1}) div {denominator}, 1)"
    return F.expr(f"below < {rank} AND {rank} <= through")


def _contains_any_quantile(fractions: Fractions) -> Column:
    return reduce(operator.or_, map(_contains_quantile, fractions.values()))
