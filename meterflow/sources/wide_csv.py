"""Read and write the publisher's wide CSV: seven text columns, then one column per period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.functions.text import parse_date, trimmed
from meterflow.functions.vectors import period_array
from meterflow.operators.reshape import pivot_periods
from meterflow.schema import TEXT_COLUMNS

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_VALID_FIELD_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}(?:{_NUMBER_PATTERN}|NaN)?+{_WHITESPACE_PATTERN}\z"
)
# Matches unpadded numbers joined by newlines, the only character that cannot occur in a field.
_ALL_NUMERIC_PATTERN = rf"\A(?:{_NUMBER_PATTERN}(?:\n|\z))*+\z"


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out headers and empty lines."""
    return lines.filter(~F.col("is_header") & (F.col("line_text") != ""))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into seven text fields and an array of readings.

    Fields are matched by position. Missing fields are null and extra ones are ignored. Numbers are
    read as strings and validated first, because a typed CSV scan would silently turn `abc` into
    null. `first_bad_period` is the first period that is not empty, NaN or a decimal number. Most
    lines contain only unpadded numbers and take a fast path: one regex match instead of one per
    field. `line_text` is retained only for lines with an invalid number or date.
    """
    # Use a generator so the CSV is parsed once, however many downstream filters use the fields.
    fields = F.inline(
        F.array(F.from_csv("line_text", schema.CSV_FIELDS.toDDL(), _CSV_OPTIONS))
    )
    fields_df = filter_data_lines(lines).select(
        "file_name", "landed_at", "line_text", fields
    )
    values = period_array()
    is_plain = F.col("is_plain")
    invalid_flags = F.transform(values, lambda text: ~text.rlike(_VALID_FIELD_PATTERN))
    first_bad_period = F.when(
        ~is_plain, F.nullifzero(F.array_position(invalid_flags, True))
    )
    trimmed_values = F.when(is_plain, values).otherwise(F.transform(values, trimmed))
    parsed_df = fields_df.withColumn(
        "is_plain", F.array_join(values, "\n").rlike(_ALL_NUMERIC_PATTERN)
    ).select(
        "file_name",
        "landed_at",
        "line_text",
        *TEXT_COLUMNS,
        first_bad_period.cast("int").alias("first_bad_period"),
        trimmed_values.try_cast("array<double>").alias("readings"),
    )
    is_invalid = has_bad_number() | parse_date("trading_date").isNull()
    return parsed_df.withColumn("line_text", F.when(is_invalid, F.col("line_text")))


def has_bad_number() -> Column:
    """Return whether a parsed line has an invalid number in any period field."""
    return F.col("first_bad_period").isNotNull()


def to_raw_rows(parsed_df: DataFrame) -> DataFrame:
    """Convert parsed lines to typed wide rows, excluding lines with invalid numbers."""
    return pivot_periods(parsed_df.filter(~has_bad_number())).selectExpr(
        *schema.RAW.names
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that cannot be staged, with a reason: bad_number, otherwise bad_date."""
    reason = F.when(has_bad_number(), "bad_number").otherwise("bad_date")
    return (
        parsed_df.filter(F.col("line_text").isNotNull())
        .withColumn("reason", reason)
        .select(*schema.BAD_LINES.names)
    )


def write_export(wide_df: DataFrame, path: str) -> None:
    """Write wide rows as CSV with a header, overwriting only the month partitions in `wide_df`."""
    (
        wide_df.selectExpr(*schema.EXPORT.names)
        .hint("rebalance", "trading_month")
        .write.mode("overwrite")
        .options(
            partitionOverwriteMode="dynamic", header=True, lineSep="\n", **_CSV_OPTIONS
        )
        .partitionBy("trading_month")
        .csv(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read back the rows written by `write_export`, preserving their values."""
    # A custom null marker lets the reader distinguish an empty field (null) from "" (empty string).
    options = {"header": True, "lineSep": "\n", "multiLine": True, "nullValue": "\0"}
    reader = spark.read.schema(schema.EXPORT).options(**options, **_CSV_OPTIONS)
    return reader.csv(path).selectExpr(*schema.EXPORT.names)
