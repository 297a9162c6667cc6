"""Source file audits: monthly coverage, schema drift and arrival lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.dates import DateWindow
from meterflow.functions.calendar import month_index, month_of, utc_date
from meterflow.functions.energy import percent
from meterflow.functions.text import BYTE_ORDER_MARK, trimmed
from meterflow.plans.staging import parse_dated_days
from meterflow.schema import WIDE_COLUMNS
from meterflow.sources.catalogue import (
    FILE_SUFFIX,
    get_first_versions,
    get_version_lines,
)
from meterflow.sources.wide_csv import filter_data_lines

_QUOTED_TEXT = '"[^"]*+"?'
# Matches a field and its trailing comma; commas inside double quotes are part of the field.
_FIELD = f'((?:[^,"]++|{_QUOTED_TEXT})*+),'
_IGNORED_HEADER_CHARS = '"' + BYTE_ORDER_MARK


def expected_months(spark: SparkSession, window: DateWindow) -> DataFrame:
    """Return one row per trading_month in the window, with its expected_file name."""
    start = F.lit(window.start.replace(day=1))
    end = F.lit(window.end)
    month_starts = spark.tvf.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    months = month_starts.select(month_of("col").alias("trading_month"))
    return months.withColumn(
        "expected_file", F.concat("trading_month", F.lit(FILE_SUFFIX))
    )


def compute_month_coverage(
    versions: DataFrame, lines: DataFrame, staged: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the load status of each month in the window: missing, empty_file, landed or staged."""
    landed = get_first_versions(versions)
    lines_by_file = filter_data_lines(get_version_lines(landed, lines)).groupBy(
        "file_name"
    )
    files = landed.select("file_name", "versions").join(
        lines_by_file.agg(F.count("*").alias("data_lines")), "file_name", "left"
    )
    staged_months = staged.groupBy("trading_month").agg(
        F.count("*").alias("staged_rows"),
        F.count_distinct("trading_date").cast("int").alias("staged_days"),
    )
    status = (
        F.when(F.col("staged_rows") > 0, "staged")
        .when(F.col("data_lines") > 0, "landed")
        .when(F.col("versions") > 0, "empty_file")
        .otherwise("missing")
    )
    return (
        expected_months(versions.sparkSession, window)
        .join(
            files.withColumnRenamed("file_name", "expected_file"),
            "expected_file",
            "left",
        )
        .join(staged_months, "trading_month", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def detect_schema_drift(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Report header and field count mismatches for each file_name in `files`.

    Loads map fields by position, so they would not detect dropped, added or reordered columns.
    """
    headers = _find_header_mismatches(files, lines)
    field_count = (
        F.regexp_count(F.regexp_replace("line_text", _QUOTED_TEXT, ""), F.lit(",")) + 1
    )
    line_counts = (
        filter_data_lines(lines)
        .groupBy("file_name", field_count.alias("width"))
        .count()
    )
    count = F.col("count")
    field_count_diff = F.col("width") - F.col("header_fields")
    return (
        headers.join(line_counts, "file_name", "left")
        .groupBy(headers.columns)
        .agg(
            F.sum(count).alias("data_lines"),
            F.sum(F.when(field_count_diff < 0, count)).alias("short_lines"),
            F.sum(F.when(field_count_diff > 0, count)).alias("long_lines"),
        )
        .fillna(0)
    )


def _find_header_mismatches(files: DataFrame, lines: DataFrame) -> DataFrame:
    fields = F.regexp_extract_all(F.concat("line_text", F.lit(",")), F.lit(_FIELD), 1)
    normalized = F.transform(
        fields, lambda f: F.lower(trimmed(F.translate(f, _IGNORED_HEADER_CHARS, "")))
    )
    headers = lines.filter("is_header AND line_text != ''").withColumn(
        "names", normalized
    )

    names = F.coalesce("names", F.array())
    expected = F.lit(list(WIDE_COLUMNS))
    positions = F.transform(names, lambda name: F.array_position(expected, name))
    misplaced = F.filter(
        positions, lambda position, i: (position > 0) & (position != i + 1)
    )
    return files.join(headers, "file_name", "left").select(
        "file_name",
        F.size(names).alias("header_fields"),
        F.size(F.array_except(expected, names)).alias("missing_columns"),
        F.size(F.filter(positions, lambda position: position == 0)).alias(
            "extra_columns"
        ),
        F.size(misplaced).alias("misplaced_columns"),
    )


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Compute each month's completeness by lag in months, to size the refresh lookback window."""
    lag = month_index(utc_date("landed_at")) - month_index("trading_date")
    lag_counts = (
        parse_dated_days(raw)
        .groupBy("trading_month", lag.alias("lag_months"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct("gen_code").alias("units"),
        )
    )
    month_window = Window.partitionBy("trading_month")
    row_count = F.sum("raw_rows")
    arrived_pct = percent(
        row_count.over(month_window.orderBy("lag_months")), row_count.over(month_window)
    )
    return lag_counts.withColumn("arrived_pct", arrived_pct)
