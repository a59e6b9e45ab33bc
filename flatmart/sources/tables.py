"""Parquet tables with schema enforcement and support for idempotent writes."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from flatmart.functions.calendar import utc_day, utc_now
from flatmart.operators.joins import join_null_safe
from flatmart.operators.reuse import materialize
from flatmart.operators.sizes import rebalance_for_write
from flatmart.schemas import DATE, enforce_schema, build_schema
from flatmart.sources.filesystem import Location
from flatmart.sources.parquet import write_parquet


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column and the expression that derives it."""

    column: str
    data_type: DataType
    derive: Callable[[], Column]


BY_INGEST_DATE = PartitionSpec("ingest_date", DATE, lambda: utc_day("ingested_at"))

# Spark's partitionOverwriteMode values: overwrite the whole table, or only partitions with new rows.
_WHOLE_TABLE = "static"
_OWN_PARTITIONS = "dynamic"
# Spark's placeholder for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class IncompleteRewriteError(RuntimeError):
    """Raised when reading a table whose rewrite is in progress or was interrupted."""


@dataclass(frozen=True)
class Table:
    """A plain Parquet directory that any tool can read. Assumes a single writer at a time.

    Every write validates the schema first, so a mismatch leaves the table unchanged. With
    `regroup`, rows are first rebalanced by the partition column, splitting large partitions; use it
    where every task would otherwise write a small file into every partition.
    """

    location: Location
    schema: StructType
    partitioning: PartitionSpec | None = None

    def is_empty(self) -> bool:
        """Return True if nothing has been written yet."""
        return not self.location.has_entries()

    def read(self) -> DataFrame:
        """Read the table. Raises if it is missing or only partially rewritten."""
        return self.read_with_partition().select(*self.schema.names)

    def read_with_partition(self) -> DataFrame:
        """Read the table with its partition column, so that filters can prune partitions."""
        if self._unapplied_copies():
            raise IncompleteRewriteError(
                f"run the job that was writing {self.location.path} again"
            )
        schema, spec = self.schema, self.partitioning
        if spec and spec.column not in schema.names:
            schema = build_schema(schema, **{spec.column: spec.data_type})
        return self.location.spark.read.schema(schema).parquet(self.location.path)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that `df` would be written to."""
        if not self.partitioning:
            return self.read()
        return self._read_partitions(self._partitions_of(df))

    def version(self) -> str:
        """Return a fingerprint that changes whenever the table's set of files changes."""
        return hashlib.sha256(
            " ".join(sorted(self._file_names())).encode()
        ).hexdigest()[:32]

    def prepare(self) -> "Table":
        """Recover any interrupted rewrite and create the table directory if it is missing."""
        for staging_dir, scope in self._unapplied_copies():
            self._replace_from(staging_dir, scope)
        self.location.make_folder()
        return self

    def replace(self, df: DataFrame, regroup: bool = False) -> None:
        """Overwrite the table with `df`, which must not be derived from this table."""
        df = enforce_schema(df, self.schema)
        self.prepare()._write(df, "overwrite", regroup)

    def replace_partitions(self, df: DataFrame, regroup: bool = False) -> None:
        """Overwrite the partitions present in `df` and leave all others untouched."""
        df = enforce_schema(df, self.schema)
        self.prepare()._write(df, "overwrite", regroup, _OWN_PARTITIONS)

    def append(self, df: DataFrame, regroup: bool = False) -> None:
        df = enforce_schema(df, self.schema)
        self.prepare()._write(df, "append", regroup)

    def append_and_read(self, df: DataFrame) -> DataFrame:
        """Append `df` and read back only the newly written files."""
        existing_files = self.prepare()._file_names()
        self.append(df)
        is_new = F.col("_metadata.file_name").isin(
            sorted(self._file_names() - existing_files)
        )
        return self.read_with_partition().filter(is_new).select(*self.schema.names)

    def append_once(
        self, df: DataFrame, attempt_marker: Location, regroup: bool = False
    ) -> None:
        """Append idempotently: a retry adds no duplicates, even after a partially committed write.

        `attempt_marker` is created before the write. If it already exists, only rows missing from
        the table are appended. The rows in `df` must therefore differ from those of other appends,
        for example in their load timestamp.
        """
        df = enforce_schema(df, self.schema)
        if attempt_marker.exists():
            df = df.exceptAll(self.prepare().read_partitions_of(df))
        attempt_marker.touch()
        self.append(df, regroup)

    def rewrite(self, df: DataFrame, regroup: bool = False) -> None:
        """Overwrite the table in a crash-safe way; `df` may be derived from the table itself.

        Rows are first written to a staging directory next to the table. The table is untouched
        until the staged copy is complete, after which `prepare` can finish an interrupted rewrite.
        """
        df = enforce_schema(df, self.schema)
        if self.prepare().is_empty():
            self._write(df, "overwrite", regroup)
            return
        self._write_through_copy(df, regroup, _WHOLE_TABLE)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Like `rewrite`, but overwrite only the partitions present in `df`."""
        df = enforce_schema(df, self.schema)
        self.prepare()._write_through_copy(df, regroup=True, scope=_OWN_PARTITIONS)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Replace rows that match `changes` on `keys` (null-safe) and insert the remaining changes.

        Only affected partitions are read and written, with the same crash safety as `rewrite`. A
        row's partition must therefore be determined by its keys.
        """
        changes = enforce_schema(changes, self.schema)
        if self.prepare().is_empty():
            self._write(changes, "overwrite", regroup=True)
            return
        changes = materialize(changes)
        unchanged = join_null_safe(
            self.read_partitions_of(changes), changes.select(*keys), keys, "anti"
        )
        self.rewrite_partitions(unchanged.unionByName(changes).hint("rebalance"))

    def _partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect distinct partition values; these take less memory than Spark's file listing."""
        values = df.select(self.partitioning.derive()).distinct()
        return [row[0] for row in values.select(values[0].cast("string")).collect()]

    def _read_partitions(self, values: Sequence[str | None]) -> DataFrame:
        spec = self.partitioning
        literals = [
            f"CAST('{value}' AS {spec.data_type.simpleString()})"
            for value in values
            if value
        ]
        predicate = F.expr(f"{spec.column} IN ({', '.join(literals) or 'NULL'})")
        if None in values:
            predicate |= F.col(spec.column).isNull()
        return self.read_with_partition().filter(predicate).select(*self.schema.names)

    def _file_names(self) -> set[str]:
        return {path.rpartition("/")[2] for path in self.read().inputFiles()}

    @property
    def _copies(self) -> Location:
        return Location(self.location.spark, f"{self.location.path}.rewrite")

    def _unapplied_copies(self) -> list[tuple[Location, str]]:
        """List complete staged copies that are not fully applied, with their overwrite modes."""
        return [
            (self._copies / name, scope)
            for name in self._copies.names()
            for scope in (_WHOLE_TABLE, _OWN_PARTITIONS)
            if (self._copies / name / f"complete.{scope}").exists()
        ]

    def _table_in(self, staging_dir: Location) -> "Table":
        return Table(staging_dir / "rows", self.schema, self.partitioning)

    def _write_through_copy(
        self,
        df: DataFrame,
        regroup: bool,
        scope: str,
        also_replacing: Sequence[str] = (),
    ) -> None:
        staging_dir = self._copies.new_folder("copy")
        self._table_in(staging_dir)._write(df, "errorifexists", regroup)
        for partition_dir in also_replacing:
            (self._table_in(staging_dir).location / partition_dir).make_folder()
        (staging_dir / f"complete.{scope}").touch()
        self._replace_from(staging_dir, scope)
        staging_dir.remove()

    def _replace_from(self, staging_dir: Location, scope: str) -> None:
        self._take_over(staging_dir, scope)
        (staging_dir / f"complete.{scope}").move_to(staging_dir / "applied")

    def _take_over(self, staging_dir: Location, scope: str) -> None:
        self._write(
            self._table_in(staging_dir).read(), "overwrite", regroup=False, scope=scope
        )

    def _write(
        self, df: DataFrame, mode: str, regroup: bool, scope: str = _WHOLE_TABLE
    ) -> None:
        spec = self.partitioning
        if spec:
            df = df.withColumn(spec.column, spec.derive())
            df = rebalance_for_write(df, spec.column) if regroup else df
        partition_column = spec.column if spec else None
        write_parquet(
            df, self.location.path, partition_column, mode, partitionOverwriteMode=scope
        )


class SourceTable(Table):
    """A partitioned table that is too large to write twice and cannot be recomputed.

    A rewrite moves the staged partition directories into place. Replaced directories are archived
    in `<table>.replaced` rather than deleted, and left for the storage retention policy to expire.
    """

    def revise_partitions_of(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        regroup: bool = True,
    ) -> None:
        """Rewrite the partitions that `df` maps to by applying `transform` to their stored rows."""
        if values := self.prepare()._partitions_of(df):
            transformed = enforce_schema(
                transform(self._read_partitions(values)), self.schema
            )
            partition_dirs = [
                f"{self.partitioning.column}={value or _NULL_PARTITION_VALUE}"
                for value in values
            ]
            self._write_through_copy(
                transformed, regroup, _OWN_PARTITIONS, also_replacing=partition_dirs
            )

    def _take_over(self, staging_dir: Location, scope: str) -> None:
        """Archive the old partitions, then move the staged ones in. Both phases are resumable."""
        staged = self._table_in(staging_dir).location
        cleared_marker = staging_dir / "cleared"
        if not cleared_marker.exists():
            existing = set(self.location.names())
            archive_root = Location(
                self.location.spark, f"{self.location.path}.replaced"
            )
            archive_dir = (archive_root / f"{utc_now():%Y%m%dT%H%M%S.%f}").make_folder()
            for name in (
                existing if scope == _WHOLE_TABLE else existing & set(staged.names())
            ):
                (self.location / name).move_to(archive_dir / name)
            cleared_marker.touch()
        for name in staged.names():
            if (staged / name).has_entries():
                (staged / name).move_to(self.location / name)
