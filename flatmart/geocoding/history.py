"""SCD Type 2 history of the street lookup: each row version and its validity interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart import schemas
from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import materialize

_TRACKED_COLUMNS = ("latitude", "longitude", "geocode_status")


def extend_history(history_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Merge runs newer than the last recorded change into `history_df`, ignoring older runs.

    Each run is a full snapshot of the lookup, identified by `geocoded_at`. A version stays open
    while consecutive runs contain the street with the same values, and is closed by the first run
    that changes or omits it.
    """
    last_change = history_df.selectExpr("max(greatest(valid_from, valid_to))").scalar()
    new_runs_df = runs_df.filter(
        F.coalesce(F.col("geocoded_at") > last_change, F.lit(True))
    )
    # An unpartitioned window is safe here because it holds only one row per run.
    next_run_time = F.lead("geocoded_at").over(Window.orderBy("geocoded_at"))
    run_times_df = materialize(
        new_runs_df.select("geocoded_at")
        .distinct()
        .withColumn("valid_to", next_run_time)
    )

    first_new_time = run_times_df.select(F.min("geocoded_at")).scalar()
    existing_df = history_df.drop("version_no").withColumn(
        "valid_to", F.coalesce("valid_to", first_new_time)
    )
    incoming_df = join_lookup(runs_df, run_times_df, ["geocoded_at"], "inner")
    intervals_df = existing_df.unionByName(
        incoming_df.withColumnRenamed("geocoded_at", "valid_from")
    )

    window = Window.partitionBy("street_name").orderBy("valid_from")
    start_state, end_state = (
        F.struct(F.col(name).alias("at"), *_TRACKED_COLUMNS)
        for name in ("valid_from", "valid_to")
    )
    is_new_version = ~start_state.eqNullSafe(F.lag(end_state).over(window))
    numbered_df = intervals_df.withColumn(
        "version_no", F.count_if(is_new_version).over(window).cast("int")
    )
    versions_df = numbered_df.groupBy("street_name", "version_no").agg(
        F.min(F.struct("valid_from", *_TRACKED_COLUMNS)).alias("first"),
        F.max_by("valid_to", "valid_from").alias("valid_to"),
    )
    return versions_df.select("*", "first.*").select(*schemas.LOOKUP_HISTORY.names)
