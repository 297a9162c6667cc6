"""Column names and schemas of the warehouse layers."""

from pyspark.sql.types import (
    ArrayType,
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
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
BINARY = BinaryType()

NORMAL_PERIODS = 48
MAX_PERIODS = 50

# The 57 columns of a published file, in file order.
TEXT_COLUMNS = (
    "site_code",
    "poc_code",
    "nwk_code",
    "gen_code",
    "fuel_code",
    "tech_code",
    "trading_date",
)
PERIOD_COLUMNS = tuple(f"tp{period}" for period in range(1, MAX_PERIODS + 1))
WIDE_COLUMNS = TEXT_COLUMNS + PERIOD_COLUMNS

READING_KEY = ("trading_date", "trading_period", "gen_code")
UNIT_DAY = ("trading_date", "gen_code")
# Unit attribute columns, in tie-breaking order.
UNIT_ATTRIBUTES = ("fuel_type", "site_code", "tech_code")

# Descriptions of the main analyst-facing columns, stored as comments in the Spark catalog.
COLUMN_COMMENTS = {
    "generation_id": "MD5 of date|period|unit; the same in every run",
    "trading_date": "Local date of the reading",
    "trading_period": "Half hour of the date, from 1; a date has 46, 48 or 50",
    "trading_month": "Month of the date, as yyyyMM",
    "gen_code": "Generating unit",
    "site_code": "Site at which the unit stands",
    "poc_code": "Connection point that the unit feeds",
    "nwk_code": "Network of the connection point",
    "fuel_code": "Fuel as the publisher spelt it",
    "fuel_type": "One of the ten standard fuels",
    "tech_code": "Technology of the unit",
    "generation_kwh": "Energy of the half hour in kWh",
    "active_generators": "Units with at least one reading, zeros included",
    "renewable_pct": "Share of hydro, geothermal, wind and solar; null if nothing was generated",
    "monthly_rank": "Place by energy among the month's site and fuel pairs; ties share a place",
    "landed_at": "When the file that the row came in was published",
    "month": "Month of the date, as yyyyMM, or none; filter on it to skip other files",
    "day_mask": "Bit n is set if day n of the month has facts",
}


def struct(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `base_fields` followed by the named columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


CSV_FIELDS = struct(**dict.fromkeys(WIDE_COLUMNS, TEXT))
RAW = struct(
    file_name=TEXT,
    **dict.fromkeys(TEXT_COLUMNS, TEXT),
    **dict.fromkeys(PERIOD_COLUMNS, DOUBLE),
    landed_at=TIMESTAMP,
)
INGESTED_FILES = struct(file_name=TEXT, landed_at=TIMESTAMP)
BAD_LINES = struct(file_name=TEXT, line_text=TEXT, reason=TEXT, first_bad_period=INT)

STAGING = struct(
    site_code=TEXT,
    poc_code=TEXT,
    nwk_code=TEXT,
    gen_code=TEXT,
    tech_code=TEXT,
    trading_date=DATE,
    trading_period=INT,
    generation_kwh=DOUBLE,
    fuel_type=TEXT,
    trading_month=TEXT,
)
CORRECTIONS = struct(*struct(batch_id=BIGINT, received_at=TIMESTAMP), *STAGING)
REJECTED_CORRECTIONS = struct(*CORRECTIONS, failed_checks=TEXT)
DAY_VECTORS = struct(
    trading_date=DATE, gen_code=TEXT, fuel_type=TEXT, readings=ArrayType(DOUBLE)
)

FACTS = struct(
    generation_id=TEXT,
    trading_date=DATE,
    trading_period=INT,
    site_code=TEXT,
    gen_code=TEXT,
    fuel_type=TEXT,
    tech_code=TEXT,
    generation_kwh=DOUBLE,
    trading_month=TEXT,
)
FACT_CHANGES = struct(*FACTS, old_kwh=DOUBLE)
PLANTS = struct(
    gen_code=TEXT,
    site_code=TEXT,
    fuel_type=TEXT,
    tech_code=TEXT,
    first_date=DATE,
    latest_date=DATE,
    latest_period=INT,
)
PLANT_HISTORY = struct(
    gen_code=TEXT,
    version_no=INT,
    site_code=TEXT,
    fuel_type=TEXT,
    tech_code=TEXT,
    valid_from=DATE,
    valid_to=DATE,
)

UNIT_MONTHS = struct(
    trading_month=TEXT,
    fuel_type=TEXT,
    site_code=TEXT,
    gen_code=TEXT,
    total_kwh=DOUBLE,
    day_mask=BIGINT,
    first_date=DATE,
    last_date=DATE,
)
MONTHLY_MART = struct(
    trading_month=TEXT,
    fuel_type=TEXT,
    total_kwh=DOUBLE,
    total_gwh=DOUBLE,
    active_generators=BIGINT,
)
RENEWABLE_MART = struct(
    trading_month=TEXT, total_kwh=DOUBLE, renewable_kwh=DOUBLE, renewable_pct=DOUBLE
)
RANKING_MART = struct(
    trading_month=TEXT,
    site_code=TEXT,
    fuel_type=TEXT,
    total_kwh=DOUBLE,
    monthly_rank=INT,
)
SEASONAL_MART = struct(
    season=TEXT, fuel_type=TEXT, total_kwh=DOUBLE, total_gwh=DOUBLE, days=BIGINT
)

FORECASTS = struct(
    gen_code=TEXT,
    trading_date=DATE,
    trading_period=INT,
    previous_day_kwh=DOUBLE,
    actual_kwh=DOUBLE,
    forecast_kwh=DOUBLE,
)
EXPORT = struct(
    trading_month=TEXT,
    site_code=TEXT,
    gen_code=TEXT,
    fuel_type=TEXT,
    tech_code=TEXT,
    trading_date=DATE,
    **dict.fromkeys(PERIOD_COLUMNS, DOUBLE),
)

CHECK_RESULTS = struct(
    asset=TEXT, check_name=TEXT, column_name=TEXT, failures=BIGINT, passed=BOOLEAN
)
RUN_OUTCOMES = struct(asset=TEXT, status=TEXT, row_count=BIGINT, failed_checks=INT)
BACKFILL_YEARS = struct(trading_year=INT, status=TEXT, failed_checks=INT)
ARRIVAL_QUALITY = struct(
    received_date=DATE,
    row_count=BIGINT,
    failing_rows=BIGINT,
    unknown_rows=BIGINT,
    max_delay_days=INT,
    alert=BOOLEAN,
)
DISTINCT_SKETCHES = struct(
    trading_month=TEXT,
    fuel_type=TEXT,
    row_count=BIGINT,
    unit_sketch=BINARY,
    key_sketch=BINARY,
)
