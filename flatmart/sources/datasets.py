"""Readers for a folder of input tables, each a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatmart import schemas


@dataclass(frozen=True)
class Dataset:
    """The source tables from which all downstream data is derived."""

    spark: SparkSession
    folder: str

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    @property
    def transactions(self) -> DataFrame:
        """Raw transactions appended by successive loads, with source columns as strings."""
        return self._read("resale_raw", schemas.RAW)

    @property
    def batch(self) -> DataFrame:
        """Incremental loads not yet appended to `transactions`."""
        return self._read("resale_batch", schemas.RAW)

    @property
    def download_lines(self) -> DataFrame:
        """Downloaded CSV files, one row per line."""
        return self._read("download_lines", schemas.DOWNLOAD_LINES)

    @property
    def lookup(self) -> DataFrame:
        """The raw street lookup from a previous geocoding run."""
        return self._read("street_locations", schemas.LOOKUP)

    @property
    def lookup_runs(self) -> DataFrame:
        """Full snapshots of the street lookup, one per geocoding run."""
        return self._read("lookup_runs", schemas.LOOKUP)

    @property
    def responses(self) -> DataFrame:
        """Raw responses from the street search service, one per attempt."""
        return self._read("geocode_responses", schemas.SEARCH_RESPONSES)

    @property
    def gazetteer(self) -> DataFrame:
        """Address points for offline geocoding."""
        return self._read("gazetteer", schemas.GAZETTEER)

    @property
    def amenities(self) -> DataFrame:
        """Stations and schools."""
        return self._read("amenities", schemas.AMENITIES)
