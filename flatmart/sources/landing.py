"""A CSV landing area, partitioned by day, in which every value round-trips unchanged."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatmart.functions.calendar import day_key, utc_day
from flatmart.operators.sizes import ensure_parallelism
from flatmart.schemas import enforce_schema
from flatmart.sources.filesystem import Location

LANDING_KEY = "landing_key"

# Multiline CSV files are not splittable, so cap the number of rows per file instead.
ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting. Without the second option the parser drops NUL characters in quoted fields.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
# The fastest gzip level already reduces size by 75%, and the files are not splittable anyway.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class LandingArea:
    """CSV files with headers, stored in `landing_key=YYYYMMDD` partitions.

    Nulls are written as empty fields and empty strings as `""`, so both are preserved. Files are
    written with gzip, and can be read compressed or uncompressed.
    """

    location: Location
    schema: StructType

    def folder(self, day: date) -> Location:
        return self.location / f"{LANDING_KEY}={day:%Y%m%d}"

    def write_day(self, df: DataFrame, day: date) -> Location:
        """Overwrite the partition for `day` and return its location."""
        folder = self.folder(day)
        _csv_writer(ensure_parallelism(enforce_schema(df, self.schema))).csv(
            folder.path
        )
        return folder

    def write_by_load_day(self, df: DataFrame) -> None:
        """Overwrite the partition for each UTC day present in `ingested_at`."""
        keyed_df = enforce_schema(df, self.schema).withColumn(
            LANDING_KEY, day_key(utc_day("ingested_at"))
        )
        writer = _csv_writer(keyed_df.hint("rebalance", LANDING_KEY)).partitionBy(
            LANDING_KEY
        )
        writer.option("partitionOverwriteMode", "dynamic").csv(
            self.location.make_folder().path
        )

    def read_day(self, day: date) -> DataFrame:
        return read_landing_csv(self.folder(day), self.schema)

    def read_all(self) -> DataFrame:
        """Read all partitions, including the `landing_key` column."""
        return read_with_landing_key(self.location.spark, [self.location], self.schema)


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.mode("overwrite").options(**_GZIP_OPTIONS)
    return writer.options(
        **_CSV_OPTIONS,
        timestampFormat=_TIMESTAMP_FORMAT,
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def read_landing_csv(folder: Location, schema: StructType) -> DataFrame:
    """Read landed CSV. A header that differs from `schema` or a malformed record fails the job."""
    return _csv_reader(folder.spark, schema).csv(folder.path)


def read_with_landing_key(
    spark: SparkSession, folders: Sequence[Location], schema: StructType
) -> DataFrame:
    """Read landed CSV recursively from `folders`, deriving `landing_key` from each file's path."""
    landing_key = F.regexp_extract(
        "_metadata.file_path", rf"/{LANDING_KEY}=(\d+)/[^/]*$", 1
    )
    reader = _csv_reader(spark, schema).option("recursiveFileLookup", True)
    return reader.csv([folder.path for folder in folders]).withColumn(
        LANDING_KEY, landing_key
    )


def _csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Use a random sentinel: the default `nullValue` also turns quoted empty strings into null.
        nullValue=uuid.uuid4().hex,
    )
