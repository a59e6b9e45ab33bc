"""Sources, checkpoints and triggers shared by the streaming jobs.

A job is a function that returns a `DataStreamWriter`; the caller chooses the trigger. Spark may
reprocess the last micro-batch after a restart, so every job writes its batches idempotently. No job
uses a watermark, because a sale may be published any time after it took place.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from flatmart import schemas
from flatmart.sources.downloads import with_file_metadata
from flatmart.sources.filesystem import Location, scratch_scope
from flatmart.sources.tables import PartitionSpec, Table
from flatmart.sources.warehouse import Warehouse

# Approximate micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

LookupReader = Callable[[], DataFrame]
"""Reads the street lookup. Jobs call it for every batch, since geocoding replaces the files."""

_BY_BATCH = PartitionSpec("batch_id", schemas.LONG, lambda: F.col("batch_id"))


def _stream_reader(
    spark: SparkSession, bytes_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest, which copied files may be.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType = schemas.RAW,
    bytes_per_batch: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `folder`; `bytes_per_batch=None` removes the batch size limit."""
    return _stream_reader(spark, bytes_per_batch).schema(schema).parquet(folder)


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from the text files in `folder`, with file metadata but no line numbers."""
    return with_file_metadata(_stream_reader(spark, MAX_BYTES_PER_BATCH).text(folder))


def get_job_state_location(warehouse: Warehouse, job_name: str) -> Location:
    """Return a job's checkpoint and state directory, stored alongside the tables it describes."""
    return warehouse.root / f"streams/{job_name}"


def foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    job_name: str,
) -> DataStreamWriter:
    """Call `process_batch` with each batch's new rows or, for an aggregation, its updated rows."""

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    checkpoint = get_job_state_location(warehouse, job_name) / "checkpoint"
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint.path
    )
    return writer.foreachBatch(process_with_cleanup)


def batch_partitioned_table(
    warehouse: Warehouse, name: str, schema: StructType
) -> Table:
    """Return a table partitioned by an added `batch_id` column; see `write_batch`."""
    return warehouse.table(
        name, schemas.build_schema(schema, batch_id=schemas.LONG), _BY_BATCH
    )


def write_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Write a batch to its own partition, so that a retry overwrites it idempotently."""
    table.replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")))


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
