"""Streaming aggregations: monthly mart, record-high prices, geocoding queue and quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatmart.analytics.trends import record_high_prices
from flatmart.functions.calendar import utc_day
from flatmart.models import marts
from flatmart.models.features import sale_features
from flatmart.models.marts import MONTH_GRAIN
from flatmart.models.staging import (
    CLEANERS,
    clean_column,
    is_dropped,
    stage_locations,
    stage_prices,
)
from flatmart.operators.joins import filter_by_keys
from flatmart.operators.reuse import materialize
from flatmart.quality.suite import ACCEPTED_FLAT_TYPES, SUITE, is_unaccepted_value
from flatmart.schemas import DATE, LONG, MART_BY_MONTH, REAL, TEXT, TIME, build_schema
from flatmart.sources.tables import Table
from flatmart.sources.warehouse import BY_MONTH, BY_YEAR, Warehouse
from flatmart.streaming.runner import LookupReader, foreach_batch


def monthly_mart_table(warehouse: Warehouse) -> Table:
    """Return the output table of `maintain_monthly_mart`.

    It covers only streamed rows, so it is separate from the mart built from the raw table.
    """
    return warehouse.table("marts/by_month_streamed", MART_BY_MONTH, BY_YEAR)


def maintain_monthly_mart(
    raw: DataFrame, lookup: LookupReader, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update the monthly mart to match a full rebuild over all rows received.

    An exact median needs every price in its group, so the state holds a weight per price,
    partitioned by month. Sums are stored once per group, in a row with null price and zero weight.
    A batch reads and rewrites only its own months, tagging them with its ID to detect retries.
    """
    weight, *sums = [
        F.sum(column).alias(column) for column in ("weight", *marts.MONTHLY_SUMS)
    ]

    def merge_measures(measures: DataFrame) -> DataFrame:
        per_price = (
            measures.filter("weight > 0")
            .groupBy(*MONTH_GRAIN, "resale_price")
            .agg(weight)
        )
        per_group = measures.groupBy(*MONTH_GRAIN).agg(F.expr("0L AS weight"), *sums)
        return per_price.unionByName(per_group, allowMissingColumns=True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_tag = {"batch_id": F.lit(batch_id).cast("long")}
        sales = materialize(
            marts.enrich_with_locations(stage_prices(batch), stage_locations(lookup()))
        )
        incoming = marts.to_monthly_measures(sales).withColumns(batch_tag)
        state = warehouse.table(
            "streams/keep_monthly_mart/tallies", incoming.schema, BY_MONTH
        )
        existing = state.prepare().read_partitions_of(incoming)
        if existing.filter(F.col("batch_id") == batch_id).isEmpty():
            state.rewrite_partitions(
                merge_measures(existing.unionByName(incoming)).withColumns(batch_tag)
            )
        monthly_measures = state.read_partitions_of(incoming)
        affected = filter_by_keys(monthly_measures, incoming, MONTH_GRAIN)
        changes = marts.aggregate_monthly_measures(
            affected, like=monthly_measures, source=batch
        )
        monthly_mart_table(warehouse).upsert(changes, MONTH_GRAIN)

    return foreach_batch(raw, process_batch, warehouse, "keep_monthly_mart")


def price_records_table(warehouse: Warehouse) -> Table:
    """Return the output table of `track_price_records`."""
    schema = build_schema(
        town=TEXT, flat_type=TEXT, month=DATE, record_price=REAL, previous_record=REAL
    )
    return warehouse.table("marts/price_records", schema)


def track_price_records(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track months with a record-high price; a late-arriving sale can invalidate later highs."""
    table = price_records_table(warehouse)

    def process_batch(sales: DataFrame, _batch_id: int) -> None:
        existing = (
            table.prepare()
            .read()
            .selectExpr(*MONTH_GRAIN, "record_price AS resale_price")
        )
        table.rewrite(record_high_prices(sales.unionByName(existing)))

    sales = sale_features(raw).select(*MONTH_GRAIN, "resale_price")
    return foreach_batch(sales, process_batch, warehouse, "track_price_records")


def street_queue_table(warehouse: Warehouse) -> Table:
    """Return the output table of `queue_new_streets`."""
    schema = build_schema(
        street_name=TEXT, row_count=LONG, first_seen=TIME, last_seen=TIME
    )
    return warehouse.table("raw/street_queue", schema)


def queue_new_streets(
    raw: DataFrame, lookup: LookupReader, warehouse: Warehouse
) -> DataStreamWriter:
    """Queue streets missing from the lookup, with transaction counts and first/last seen times.

    A street is dequeued by the first batch after it has been geocoded. The queue is the only state,
    so known streets need none. Each row stores the last batch ID to detect retries.
    """
    public_table = street_queue_table(warehouse)
    queue = Table(
        public_table.location, build_schema(public_table.schema, batch_id=LONG)
    )

    def process_batch(occurrences: DataFrame, batch_id: int) -> None:
        pending = queue.prepare().read()
        if not pending.filter(F.col("batch_id") == batch_id).isEmpty():
            return
        by_street = occurrences.unionByName(pending.drop("batch_id")).groupBy(
            "street_name"
        )
        street_stats = by_street.agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        queue.rewrite(street_stats.join(lookup(), "street_name", "anti"))

    occurrences = raw.filter("street_name IS NOT NULL").selectExpr(
        "street_name",
        "1L AS row_count",
        "ingested_at AS first_seen",
        "ingested_at AS last_seen",
    )
    return foreach_batch(occurrences, process_batch, warehouse, "queue_new_streets")


def daily_quality_table(warehouse: Warehouse) -> Table:
    """Return the output table of `monitor_data_quality`."""
    count_fields = dict.fromkeys(
        ("raw_rows", "dropped_rows", "null_rows", "bad_type_rows"), LONG
    )
    return warehouse.table(
        "quality/by_day", build_schema(ingest_date=DATE, **count_fields)
    )


def monitor_data_quality(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count the rows that staging drops or that fail its quality checks, per UTC ingestion date."""
    staged = raw.select(
        utc_day("ingested_at").alias("ingest_date"),
        is_dropped().alias("dropped"),
        *[clean_column(column).alias(column) for column in CLEANERS],
    )
    is_retained = ~F.col("dropped")
    has_null = F.expr(
        " OR ".join(f"{column} IS NULL" for column in SUITE["stage_prices"].not_null)
    )
    daily_counts = staged.groupBy("ingest_date").agg(
        F.count("*").alias("raw_rows"),
        F.count_if("dropped").alias("dropped_rows"),
        F.count_if(is_retained & has_null).alias("null_rows"),
        F.count_if(
            is_retained & is_unaccepted_value("flat_type", ACCEPTED_FLAT_TYPES)
        ).alias("bad_type_rows"),
    )

    def process_batch(changes: DataFrame, _batch_id: int) -> None:
        daily_quality_table(warehouse).upsert(changes, ["ingest_date"])

    return foreach_batch(daily_counts, process_batch, warehouse, "watch_quality")
