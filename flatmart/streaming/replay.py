"""Replay a stored table through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flatmart.sources.filesystem import create_scratch_folder
from flatmart.sources.parquet import write_parquet
from flatmart.streaming.runner import run_until_caught_up, read_parquet_stream


def replay(
    rows: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    unit: str,
    deliveries: int = 2,
) -> None:
    """Replay `rows` in up to `deliveries` batches, starting and stopping the job once per batch.

    Rows with the same value in the `unit` column, such as a file or a load, arrive together. These
    values are assigned to batches by hash, so they arrive out of order.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    pending_dir = scratch_dir / "waiting"
    input_dir = (scratch_dir / "inbox").make_folder()
    bucketed = rows.withColumn("delivery", F.pmod(F.xxhash64(unit), F.lit(deliveries)))
    write_parquet(bucketed, pending_dir.path, "delivery")
    for name in pending_dir.names():
        if name.startswith("delivery="):
            (pending_dir / name).move_to(input_dir / name.replace("=", "-"))
            stream = read_parquet_stream(
                spark, input_dir.path, rows.schema, bytes_per_batch=None
            )
            run_until_caught_up(job(stream))
