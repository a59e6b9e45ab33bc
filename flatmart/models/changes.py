"""Change detection and deduplication for incremental loads into the raw table.

The source has no primary key. A *record* is identified by the exact text of all source columns,
using null-safe equality. Identical rows within one load are separate sales, while identical rows in
a later load are reloads.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatmart.functions.calendar import date_literal
from flatmart.models.staging import clean_column
from flatmart.operators.copies import (
    count_first_load_copies,
    symmetric_difference,
    repeat_rows,
    exclude_known_records,
)
from flatmart.operators.joins import filter_candidate_matches, prefilter
from flatmart.operators.reuse import materialize
from flatmart.operators.sizes import get_broadcast_threshold, fits_one_task
from flatmart.schemas import SOURCE_COLUMNS


def get_latest_month(raw: DataFrame) -> date | None:
    """Return the latest parseable month, or None if there is none."""
    return raw.select("month").distinct().agg(F.max(clean_column("month"))).first()[0]


def filter_new_months(batch: DataFrame, high_watermark: date | None) -> DataFrame:
    """Return the rows added if each load in `batch`, oldest first, appends only newer months.

    Each month after `high_watermark` is taken from the earliest load that contains it or any later
    month, which avoids looping over the loads.
    """
    dated_df = batch.withColumn("sale_month", clean_column("month")).filter(
        "sale_month IS NOT NULL"
    )
    if high_watermark:
        dated_df = dated_df.filter(F.col("sale_month") > date_literal(high_watermark))
    # Years have four digits, so the unpartitioned window and broadcast stay under 120,000 rows.
    month_window = Window.orderBy(F.desc("sale_month"))
    first_load_by_month = (
        dated_df.groupBy("sale_month")
        .agg(F.min("ingested_at").alias("ingested_at"))
        .withColumn("ingested_at", F.min("ingested_at").over(month_window))
    )
    new_df = dated_df.join(
        F.broadcast(first_load_by_month), ["sale_month", "ingested_at"], "semi"
    )
    return new_df.select(*batch.columns)


def counted_first_loads(raw: DataFrame) -> DataFrame:
    """Return one row per record, with its first load and its row count (`copies`) in that load."""
    return count_first_load_copies(raw, SOURCE_COLUMNS, "ingested_at")


def find_reload_candidates(raw: DataFrame) -> DataFrame:
    """Return all rows of every record that may occur in multiple loads, allowing false positives.

    Large tables are prefiltered by record hash, since hashes are much cheaper to shuffle than rows.
    """
    if fits_one_task(raw) or get_broadcast_threshold(raw.sparkSession) < 0:
        return raw
    record_hash = F.xxhash64(*SOURCE_COLUMNS).alias("record_hash")
    hashed_df = raw.select(record_hash, *SOURCE_COLUMNS, "ingested_at")
    is_repeated = F.expr("min(ingested_at) < max(ingested_at) AS is_repeated")
    repeated_hashes = (
        hashed_df.groupBy("record_hash").agg(is_repeated).filter("is_repeated")
    )
    return materialize(
        filter_candidate_matches(hashed_df, repeated_hashes, ["record_hash"]).drop(
            "record_hash"
        )
    )


def deduplicate_reloads(raw: DataFrame) -> DataFrame:
    """Keep only the rows from each record's first load."""
    return repeat_rows(counted_first_loads(raw))


def filter_new_records(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the `batch` rows whose record is not in `existing_df` or an earlier load of the batch.

    The existing table is much larger than a batch, so only its candidate matches are shuffled.
    """
    candidates = prefilter(existing_df, batch, SOURCE_COLUMNS)
    return repeat_rows(
        exclude_known_records(counted_first_loads(batch), candidates, SOURCE_COLUMNS)
    )


def get_restated_rows(batch: DataFrame, since: date) -> DataFrame:
    """Return the rows of the batch's latest load for months on or after `since`."""
    latest_load = batch.selectExpr("max(ingested_at)").scalar()
    return batch.filter(
        (F.col("ingested_at") == latest_load) & (clean_column("month") >= since)
    )


def detect_source_changes(
    existing_df: DataFrame, batch: DataFrame, since: date
) -> DataFrame:
    """Return records the latest load added or removed (`change_kind`), from `since` onwards."""
    previous_df = existing_df.filter(clean_column("month") >= since)
    return symmetric_difference(
        previous_df, get_restated_rows(batch, since), SOURCE_COLUMNS
    ).selectExpr(*SOURCE_COLUMNS, "if(is_left, 'removed', 'added') AS change_kind")
