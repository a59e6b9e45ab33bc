"""Header validation, record parsing and malformed line detection for downloaded CSV files.

Files are handled as a table of lines (`schemas.DOWNLOAD_LINES`). Every file has its own header, so
Spark's file reader, which applies one column order to a whole folder, cannot be used directly.
Working on lines also lets a very large file be parsed in parallel.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatmart.operators.joins import join_lookup
from flatmart.operators.reuse import compute_once, materialize
from flatmart.schemas import SOURCE_COLUMNS
from flatmart.sources.landing import CSV_QUOTING

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Maximum ratio of the parsing schema's width to a file's own column count.
_WIDTH_RATIO = 3.0

# RFC 4180 field patterns. Possessive quantifiers avoid backtracking on long lines.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^",]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add file and split metadata to rows from Spark's batch or streaming text source."""
    return text_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_name",
        "_metadata.file_block_start AS split",
        "value AS line_text",
        "_metadata.file_modification_time AS fetched_at",
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Convert a batch from `with_file_metadata` to download lines, numbered from 1 in each file.

    The window runs over per-split line counts, so a file's lines are never shuffled to one task.
    """
    # Materialize before reuse because the ids depend on how splits are assigned to tasks.
    lines_df = materialize(
        text_df.withColumn("line_id", F.monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy("file_id", "split").agg(
        F.expr("max(line_id) AS last_id"), F.expr("count(*) AS lines")
    )
    running_count = F.sum("lines").over(Window.partitionBy("file_id").orderBy("split"))
    offsets_df = splits_df.select(
        "file_id", "split", (running_count - F.col("last_id")).alias("shift")
    )
    return join_lookup(lines_df, offsets_df, ["file_id", "split"], "inner").selectExpr(
        "file_id", "line_id + shift AS line_no", "line_text", "fetched_at", "file_name"
    )


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files in a folder as numbered download lines."""
    return add_line_numbers(with_file_metadata(spark.read.text(folder)))


def _csv_line_error(line: Column) -> Column:
    """Return an error code for a line, or null if it is a single well-formed CSV record."""
    return F.when(line.contains("\n") | line.contains("\r"), "line_break").when(
        line.contains('"') & ~line.rlike(_WELL_QUOTED_LINE), "broken_quoting"
    )


def _field_count(line: Column) -> Column:
    unquoted_text = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted_text)
        - F.octet_length(F.replace(unquoted_text, F.lit(",")))
        + 1
    )


def _replace_null_tokens(df: DataFrame) -> DataFrame:
    """Replace `NULL_TOKENS` with null in the source columns.

    Uses one array lookup per field; a comparison per token would make the generated code too long.
    """
    template = "if(array_contains(tokens, {0}), NULL, {0})"
    with_tokens_df = df.withColumn("tokens", F.lit(list(NULL_TOKENS)))
    cleaned_df = with_tokens_df.withColumns(
        {name: F.expr(template.format(name)) for name in SOURCE_COLUMNS}
    )
    return cleaned_df.drop("tokens")


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's source column positions, missing columns and `accepted` flag."""
    first_lines_df = lines_df.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"), F.max("fetched_at").alias("arrived_at")
    )
    file_name_expr = (
        "file_name" if "file_name" in lines_df.columns else "string(file_id)"
    )
    headers_df = join_lookup(
        lines_df, first_lines_df, ["file_id", "line_no"], "inner"
    ).withColumns(
        {
            "file_name": F.expr(file_name_expr),
            "header_no": F.col("line_no"),
            "header": F.regexp_replace("line_text", r"\A\x{FEFF}", ""),
        }
    )
    header = F.col("header")
    fields = F.regexp_extract_all(F.concat(F.lit(","), header), F.lit(f",({_FIELD})"))
    column_names = F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"|"\z', "")
    )
    positions_sql = ", ".join(
        f"array_position(names, '{name}')" for name in SOURCE_COLUMNS
    )
    missing_columns = F.array_except(F.lit(sorted(SOURCE_COLUMNS)), "names")
    return headers_df.withColumn(
        "names",
        F.when(_csv_line_error(header).isNull(), column_names).otherwise(F.array()),
    ).select(
        "file_id",
        "file_name",
        "header_no",
        "arrived_at",
        F.size("names").alias("width"),
        F.expr(f"array({positions_sql})").cast("array<int>").alias("positions"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        (F.size(missing_columns) == 0).alias("accepted"),
    )


class DownloadBatch:
    """A batch of downloaded files whose headers have been checked.

    Reports identify a file by `file_name`, falling back to its id if that column is absent.
    """

    def __init__(self, lines_df: DataFrame):
        self.files = materialize(check_headers(lines_df))
        line = F.col("line_text")
        error = _csv_line_error(line).when(
            _field_count(line) > F.col("width"), "surplus_fields"
        )
        self._data_lines = (
            join_lookup(lines_df.drop("file_name"), self.files, ["file_id"], "inner")
            .filter("line_no > header_no AND line_text != ''")
            .withColumn("fault", error)
        )

    def refused_files(self) -> DataFrame:
        """Return the files rejected for a malformed header or missing source columns."""
        return self.files.filter("NOT accepted").select(
            "file_name", "missing_columns", "arrived_at"
        )

    def has_records(self) -> bool:
        """Return True if any accepted file has a valid data line."""
        return not self._data_lines.filter("accepted AND fault IS NULL").isEmpty()

    def bad_lines(self) -> DataFrame:
        """Return the malformed lines of accepted files, with the error code in `fault`."""
        malformed_df = self._data_lines.filter("accepted AND fault IS NOT NULL")
        return malformed_df.select(
            "file_name", "line_no", "line_text", "fault", "arrived_at"
        )

    def records(self) -> DataFrame:
        """Parse valid lines into string source columns, plus `file_id` and `arrived_at`.

        Lines with too few fields are padded with nulls.
        """
        # Bucket files by column count so that one very wide file does not slow down the others.
        width_bucket = F.floor(
            F.log(_WIDTH_RATIO, F.col("width") / len(SOURCE_COLUMNS))
        )
        buckets = (
            self.files.filter("accepted").groupBy(width_bucket).max("width").collect()
        )
        valid_df = self._data_lines.filter("accepted AND fault IS NULL")
        max_widths = dict(buckets) or {0: 1}
        parsed_dfs = [
            self._parse(valid_df.filter(width_bucket == n), width)
            for n, width in max_widths.items()
        ]
        return reduce(DataFrame.union, parsed_dfs)

    @staticmethod
    def _parse(lines_df: DataFrame, width: int) -> DataFrame:
        fields = [f"field_{i}" for i in range(width)]
        # Prepend an empty field, or the parser would strip a BOM from each task's first line.
        line = F.concat(F.lit(","), "line_text")
        schema_ddl = ", ".join(f"{field} STRING" for field in ["lead_in", *fields])
        parsed_df = lines_df.select(
            "file_id",
            "arrived_at",
            "positions",
            F.inline(F.array(F.from_csv(line, schema_ddl, CSV_QUOTING))),
        )
        fields_df = compute_once(
            parsed_df.withColumn("fields", F.array(*fields)), ["fields"]
        )
        records_df = fields_df.selectExpr(
            *[
                f"fields[positions[{i}] - 1] AS {name}"
                for i, name in enumerate(SOURCE_COLUMNS)
            ],
            "file_id",
            "arrived_at",
        )
        return _replace_null_tokens(records_df)

    def file_report(self) -> DataFrame:
        """Return each file's validation status and its counts of records and malformed lines."""
        counts_df = self._data_lines.groupBy("file_id").agg(
            F.expr("count(*) AS data_lines"),
            F.expr("count_if(accepted AND fault IS NULL) AS record_count"),
            F.expr("count_if(accepted AND fault IS NOT NULL) AS quarantined_lines"),
        )
        status_df = self.files.select("file_id", "accepted", "missing_columns")
        return status_df.join(counts_df, "file_id", "left").fillna(0)
