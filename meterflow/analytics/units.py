"""Per-unit time series analytics. Every function takes one row per unit and day.

A unit has at most one reading per half hour, so its window partition is bounded by the date range.
Shuffles by unit move vectors or spans, never individual readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import month_of
from meterflow.functions.energy import percent
from meterflow.functions.vectors import non_null_periods, slot_count, slot_diffs
from meterflow.operators.reshape import unpack_periods
from meterflow.operators.runs import merge_consecutive_spans
from meterflow.operators.selection import deduplicate_by_max
from meterflow.plans.unit_days import truncate_to_day_length
from meterflow.schema import UNIT_DAY

# Tolerance so that floating-point error does not clip a unit whose readings are all equal.
CLIP_MARGIN_KWH = 0.001


def flat_runs(unit_days: DataFrame, min_periods: int = 6) -> DataFrame:
    """Find long runs of identical readings, including across midnight: idle if 0, otherwise stuck.

    Only spans that already meet `min_periods` or touch midnight are shuffled.
    """
    kwh = F.col("generation_kwh")
    is_long = F.col("periods") >= min_periods
    spans = _find_constant_runs(truncate_to_day_length(unit_days)).filter(
        is_long | F.col("touches_midnight")
    )
    runs = merge_consecutive_spans(spans, ["generation_kwh", "gen_code"])
    return runs.filter(is_long).select(
        "gen_code",
        "start_date",
        "start_period",
        "end_date",
        "end_period",
        "periods",
        kwh,
        F.when(kwh == 0, "idle").otherwise("stuck").alias("kind"),
    )


def _find_constant_runs(unit_days: DataFrame) -> DataFrame:
    """Run-length encode each day's readings, dropping runs of nulls."""
    length = F.size("readings")
    boundaries = F.col("cuts")
    start = F.col("first")
    end = F.col("after")
    change_points = F.filter(
        F.sequence(F.lit(0), length),
        lambda i: ~F.get("readings", i).eqNullSafe(F.get("readings", i - 1)),
    )
    span_bounds = F.inline(
        F.arrays_zip(boundaries, F.slice(boundaries, 2, length))
    ).alias("first", "after")
    spans = unit_days.withColumn("cuts", change_points).select("*", span_bounds)
    return spans.select(
        *UNIT_DAY,
        (start + 1).alias("trading_period"),
        (end - start).alias("periods"),
        F.get("readings", start).alias("generation_kwh"),
        ((start == 0) | (end == length)).alias("touches_midnight"),
    ).dropna(subset=["generation_kwh"])


def ramp_rates(unit_days: DataFrame) -> DataFrame:
    """Compute the maximum ramp up and down between consecutive periods, per unit and month."""
    unit_window = Window.partitionBy("gen_code").orderBy("trading_date")
    has_prev_day = F.lag("trading_date").over(unit_window) == F.date_sub(
        "trading_date", 1
    )
    prev_day_last_kwh = F.when(
        has_prev_day, F.lag(F.element_at("readings", -1)).over(unit_window)
    )
    step, zero = F.col("step"), F.lit(0.0)
    return (
        truncate_to_day_length(unit_days)
        .withColumns(
            {"before": prev_day_last_kwh, "trading_month": month_of("trading_date")}
        )
        .withColumn("step", F.explode(slot_diffs("readings", F.col("before"))))
        .filter(step.isNotNull())
        .groupBy("gen_code", "trading_month")
        .agg(
            F.count("*").alias("step_count"),
            F.greatest(zero, F.max(step)).alias("max_rise_kwh"),
            F.greatest(zero, -F.min(step)).alias("max_fall_kwh"),
            F.avg(F.abs(step)).alias("mean_abs_step_kwh"),
        )
    )


def utilisation(unit_days: DataFrame, capacity_percentile: int = 99) -> DataFrame:
    """Compute yearly utilisation per unit; capacity is an exact percentile of all its readings."""
    kwh = F.col("generation_kwh")
    unit_window = Window.partitionBy("gen_code")
    days = unit_days.withColumns(
        {
            "trading_year": F.year("trading_date"),
            "all_readings": F.sum(slot_count("readings")).over(unit_window),
        }
    )
    capacity_rank = F.expr(f"({capacity_percentile:d} * all_readings + 99) div 100")
    is_capacity = F.row_number().over(unit_window.orderBy(kwh)) == capacity_rank
    yearly_stats = (
        unpack_periods(days)
        .withColumn("capacity_kwh", F.when(is_capacity, kwh))
        .groupBy("gen_code", "trading_year")
        .agg(
            F.count("*").alias("readings"),
            F.max("capacity_kwh").alias("capacity_kwh"),
            percent(F.count_if(kwh > 0), F.count("*")).alias("running_pct"),
            F.avg(kwh).alias("mean_kwh"),
        )
    )
    return (
        yearly_stats.withColumn("capacity_kwh", F.max("capacity_kwh").over(unit_window))
        .withColumn(
            "utilisation_pct", percent(F.col("mean_kwh"), F.col("capacity_kwh"))
        )
        .drop("mean_kwh")
    )


def clipped_baselines(
    unit_days: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute each unit's baseline running output using iterative sigma clipping.

    Each pass drops readings more than `sigmas` standard deviations above the mean of the remaining
    readings, so the result is always a prefix of the unit's sorted readings. A single sort yields
    the threshold of every prefix. Thresholds only decrease, so a pass can only end on a prefix
    whose next reading exceeds that prefix's threshold. Only those few candidates are evaluated.
    """
    if sigmas < 1:
        raise ValueError("readings within one deviation of the mean are not spikes")
    kwh = F.col("generation_kwh")
    size = F.col("size")
    unit_window = Window.partitionBy("gen_code")
    ordered_window = unit_window.orderBy(kwh)
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    positive_readings = unpack_periods(unit_days.repartition("gen_code")).filter(
        kwh > 0
    )
    prefix_stats = positive_readings.select(
        "gen_code",
        F.row_number().over(ordered_window).cast("long").alias("size"),
        F.avg(kwh).over(cumulative_window).alias("mean_kwh"),
        kwh.alias("max_kwh"),
        F.stddev_pop(kwh).over(cumulative_window).alias("deviation"),
        F.lead(kwh).over(ordered_window).alias("next_kwh"),
    ).withColumn("limit_kwh", F.col("mean_kwh") + sigmas * F.col("deviation"))

    candidates = prefix_stats.filter(
        "next_kwh IS NULL OR next_kwh > limit_kwh"
    ).withColumns({"readings": F.max(size).over(unit_window), "rounds": F.lit(0)})
    threshold = F.max_by("limit_kwh", size).over(unit_window) + CLIP_MARGIN_KWH
    has_outliers = (F.max("max_kwh").over(unit_window) > threshold).cast("int")
    clip_cols = {
        "stays": F.col("max_kwh") <= threshold,
        "rounds": F.col("rounds") + has_outliers,
    }
    for _ in range(max_passes):
        candidates = candidates.withColumns(clip_cols).filter("stays")
    return deduplicate_by_max(candidates, ["gen_code"], size).selectExpr(
        "gen_code",
        "readings",
        "readings - size AS removed",
        "rounds",
        "mean_kwh",
        "max_kwh",
    )


def gap_estimates(unit_days: DataFrame, max_periods: int = 4) -> DataFrame:
    """Linearly interpolate short gaps that have a same-day reading on both sides."""
    filled = F.col("filled")
    left = F.col("left")
    right = F.col("right")
    adjacent_pairs = F.arrays_zip(filled, F.slice(filled, 2, F.size(filled)))
    gaps = (
        truncate_to_day_length(unit_days)
        .filter(F.exists("readings", F.isnull))
        .withColumn("filled", non_null_periods("readings"))
        .select("*", F.inline(adjacent_pairs).alias("left", "right"))
        .withColumn("hole_periods", right - left - 1)
        .filter(F.col("hole_periods").between(1, max_periods))
    )
    left_kwh = F.element_at("readings", left)
    right_kwh = F.element_at("readings", right)
    estimate = left_kwh + (right_kwh - left_kwh) * (F.col("trading_period") - left) / (
        right - left
    )
    return (
        gaps.withColumn("trading_period", F.explode(F.sequence(left + 1, right - 1)))
        .withColumn("estimated_kwh", estimate)
        .select(
            "gen_code",
            "trading_date",
            "trading_period",
            "hole_periods",
            "estimated_kwh",
        )
    )
