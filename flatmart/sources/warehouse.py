"""Warehouse directory layout: the tables, their locations and their schemas."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatmart import schemas
from flatmart.sources.filesystem import Location, create_scratch_folder
from flatmart.sources.journal import LoadJournal
from flatmart.sources.landing import LandingArea
from flatmart.sources.tables import BY_INGEST_DATE, PartitionSpec, SourceTable, Table

BY_MONTH = PartitionSpec("month", schemas.DATE, lambda: F.col("month"))
BY_YEAR = PartitionSpec("sale_year", schemas.INT, lambda: F.year("month"))


class Warehouse:
    """All datasets stored by the batch jobs, under one root. Each is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

        self.landing = LandingArea(self.root / "landing/transactions", schemas.RAW)
        self.enriched = LandingArea(self.root / "landing/enriched", schemas.ENRICHED)
        self.journal = LoadJournal(self.root / "landing", self.landing)

        self.raw = SourceTable(
            self.root / "raw/transactions", schemas.RAW, BY_INGEST_DATE
        )
        self.lookup = self.table("raw/street_lookup", schemas.LOOKUP)
        self.lookup_history = self.table(
            "raw/street_lookup_history", schemas.LOOKUP_HISTORY
        )

        self.refused_files = self.table(
            "quarantine/files", schemas.REJECTED_FILES, BY_INGEST_DATE
        )
        self.bad_lines = self.table(
            "quarantine/lines", schemas.BAD_LINES, BY_INGEST_DATE
        )
        self.faulty_rows = self.table("quarantine/rows", schemas.INVALID_ROWS)

        self.cleaned_rows = self.table(
            "staging/cleaned_rows", schemas.CLEANED_ROWS, BY_MONTH
        )
        self.staged_by_month = self.table(
            "staging/prices_by_month", schemas.STAGED, BY_MONTH
        )

        self.mart_by_month = self.table(
            "marts/by_month", schemas.MART_BY_MONTH, BY_YEAR
        )
        self.mart_affordability = self.table(
            "marts/affordability", schemas.MART_AFFORDABILITY
        )
        self.mart_price_trends = self.table(
            "marts/price_trends", schemas.MART_PRICE_TRENDS
        )
        self.affordability_history = self.table(
            "marts/affordability_history", schemas.AFFORDABILITY_HISTORY
        )
        self.failing_sales = self.table("quality/failing_sales", schemas.FAILING_SALES)
        self.test_report = self.table("quality/test_report", schemas.TEST_REPORT)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared cluster storage, kept until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def table(
        self, name: str, schema: StructType, partitioning: PartitionSpec | None = None
    ) -> Table:
        """Return the table at `name`, relative to the warehouse root."""
        return Table(self.root / name, schema, partitioning)

    @property
    def marts(self) -> dict[str, Table]:
        """The three mart tables, keyed by model name."""
        return {
            "mart_by_month": self.mart_by_month,
            "mart_affordability": self.mart_affordability,
            "mart_price_trends": self.mart_price_trends,
        }
