"""Completeness audits: missing trading periods and missing dates per unit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import periods_in_day
from meterflow.functions.vectors import non_null_periods


def incomplete_days(unit_days: DataFrame) -> DataFrame:
    """Return unit days with missing periods or periods beyond the length of the trading day."""
    expected = F.sequence(F.lit(1), "expected_periods")
    days = unit_days.withColumns(
        {"expected_periods": periods_in_day(), "present": non_null_periods("readings")}
    ).withColumn("missing", F.array_except(expected, "present"))
    return days.select(
        "gen_code",
        "trading_date",
        "expected_periods",
        F.size("missing").alias("missing_periods"),
        F.array_min("missing").alias("first_missing"),
        F.size(F.array_except("present", expected)).alias("surplus_periods"),
    ).filter("missing_periods > 0 OR surplus_periods > 0")


def silent_stretches(staged: DataFrame) -> DataFrame:
    """Find reporting gaps: consecutive loaded dates that a unit missed after its first report.

    A date with no rows for any unit was not loaded; it neither counts towards a gap nor ends one.
    """
    reported = staged.select("gen_code", "trading_date").distinct()
    date_window = Window.orderBy("trading_date")
    global_window = Window.partitionBy()
    # One row per calendar date, so this is small at any scale.
    loaded_dates = (
        staged.select("trading_date")
        .distinct()
        .withColumns(
            {
                "date_no": F.row_number().over(date_window),
                "date_before": F.lag("trading_date").over(date_window),
                "date_after": F.lead("trading_date").over(date_window),
                "last_date": F.max("trading_date").over(global_window),
                "date_count": F.count("*").over(global_window),
            }
        )
    )
    unit_window = Window.partitionBy("gen_code").orderBy("trading_date")
    next_report_index = F.lead("date_no").over(unit_window)
    last_missed_index = F.coalesce(next_report_index - 1, "date_count")
    return (
        reported.filter(F.col("gen_code").isNotNull())
        .join(F.broadcast(loaded_dates), "trading_date")
        .select(
            "gen_code",
            F.col("date_after").alias("gap_start"),
            F.coalesce(F.lead("date_before").over(unit_window), "last_date").alias(
                "gap_end"
            ),
            (last_missed_index - F.col("date_no")).cast("int").alias("missed_dates"),
            next_report_index.isNull().alias("still_silent"),
        )
        .filter("missed_dates > 0")
    )
