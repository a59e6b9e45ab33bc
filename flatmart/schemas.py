"""Explicit schemas for all data read from or written to storage. Schemas are never inferred."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
REAL = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampType()
FLAG = BooleanType()
BYTES = BinaryType()


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the target schema."""


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `df` in schema order; raise on missing, extra or mistyped columns."""
    actual = set(df.dtypes)
    expected = {(field.name, field.dataType.simpleString()) for field in schema}
    if actual != expected:
        raise SchemaMismatchError(
            f"missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df.select(*schema.names)


# Required columns of the publisher's CSV files, in storage order.
SOURCE_COLUMNS = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
)

# Geocoding status values.
OK, NOT_FOUND, ERROR = "OK", "NOT_FOUND", "ERROR"

POINT = build_schema(latitude=REAL, longitude=REAL)

# Inputs
DOWNLOAD_LINES = build_schema(
    file_id=LONG, line_no=LONG, line_text=TEXT, fetched_at=TIME
)
SEARCH_RESPONSES = build_schema(
    response_id=LONG, street_name=TEXT, requested_at=TIME, http_status=INT, body=TEXT
)
GAZETTEER = build_schema(
    point_id=LONG, street_name=TEXT, block=TEXT, latitude=REAL, longitude=REAL
)
AMENITIES = build_schema(
    amenity_id=LONG,
    kind=TEXT,
    amenity_name=TEXT,
    latitude=REAL,
    longitude=REAL,
    opened_on=DATE,
)

# Raw layer
RECORDS = build_schema(**dict.fromkeys(SOURCE_COLUMNS, TEXT))
RAW = build_schema(RECORDS, ingested_at=TIME)
ENRICHED = build_schema(RAW, POINT)
LOOKUP = build_schema(
    street_name=TEXT,
    latitude=REAL,
    longitude=REAL,
    geocode_status=TEXT,
    geocoded_at=TIME,
)
LOOKUP_HISTORY = build_schema(
    build_schema(street_name=TEXT, version_no=INT),
    POINT,
    geocode_status=TEXT,
    valid_from=TIME,
    valid_to=TIME,
)
BAD_LINES = build_schema(
    file_name=TEXT, line_no=LONG, line_text=TEXT, fault=TEXT, ingested_at=TIME
)
REJECTED_FILES = build_schema(file_name=TEXT, missing_columns=TEXT, ingested_at=TIME)

# Staging layer
STAGED = build_schema(
    month=DATE,
    town=TEXT,
    flat_type=TEXT,
    block=TEXT,
    street_name=TEXT,
    storey_range=TEXT,
    floor_area_sqm=REAL,
    flat_model=TEXT,
    lease_commence_date=LONG,
    remaining_lease=TEXT,
    resale_price=REAL,
    ingested_at=TIME,
)
MART_INPUT = build_schema(
    month=DATE,
    town=TEXT,
    flat_type=TEXT,
    street_name=TEXT,
    floor_area_sqm=REAL,
    resale_price=REAL,
)
CLEANED_ROWS = build_schema(
    MART_INPUT, has_month=FLAG, has_price=FLAG, record_hash=LONG, ingested_at=TIME
)
FAILING_SALES = build_schema(MART_INPUT, ingested_at=TIME, failed_tests=TEXT)
INVALID_ROWS = build_schema(RAW, faults=TEXT, dropped=FLAG)

# Marts
MART_BY_MONTH = build_schema(
    month=DATE,
    town=TEXT,
    flat_type=TEXT,
    transaction_count=LONG,
    avg_resale_price=REAL,
    median_resale_price=REAL,
    avg_price_per_sqm=REAL,
    avg_floor_area_sqm=REAL,
    latitude=REAL,
    longitude=REAL,
)
MART_AFFORDABILITY = build_schema(
    town=TEXT,
    flat_type=TEXT,
    transaction_count=LONG,
    avg_resale_price=REAL,
    median_resale_price=REAL,
    avg_floor_area_sqm=REAL,
    avg_price_per_sqm=REAL,
    affordability_index=REAL,
)
MART_PRICE_TRENDS = build_schema(
    quarter=DATE,
    town=TEXT,
    flat_type=TEXT,
    transaction_count=LONG,
    avg_resale_price=REAL,
    median_resale_price=REAL,
    prev_quarter_median=REAL,
    qoq_change_pct=REAL,
)
AFFORDABILITY_HISTORY = build_schema(build_schema(as_of_month=DATE), MART_AFFORDABILITY)
TEST_REPORT = build_schema(
    model=TEXT, column_name=TEXT, test=TEXT, failures=LONG, passed=FLAG
)
