"""System-wide and per-fuel half-hourly analytics.

Every analysis takes `aggregate_fuel_periods` output: about 17,500 rows per year and fuel,
regardless of fleet size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import (
    is_weekend,
    period_start,
    periods_in_day,
    season,
)
from meterflow.functions.energy import (
    round_for_comparison,
    kwh_to_mw,
    percent,
    sum_of_fuels,
)
from meterflow.functions.fuel import FOSSIL, RENEWABLE
from meterflow.operators.reshape import merge_vectors, unpack_periods
from meterflow.operators.runs import merge_consecutive_spans
from meterflow.schema import NORMAL_PERIODS


def aggregate_fuel_periods(fact_days: DataFrame) -> DataFrame:
    """Sum generation_kwh by fuel and trading period, omitting periods with no facts."""
    return unpack_periods(
        merge_vectors(fact_days, ["trading_date", "fuel_type"], combine="sum")
    )


def aggregate_fuel_periods_from_facts(facts: DataFrame) -> DataFrame:
    """Compute the same totals as `aggregate_fuel_periods` from fact table rows."""
    return facts.groupBy("trading_date", "trading_period", "fuel_type").agg(
        F.sum("generation_kwh").alias("generation_kwh")
    )


def aggregate_system_periods(fuels: DataFrame) -> DataFrame:
    """Sum total, renewable, fossil and wind energy per period; wind is null without wind facts."""
    kwh = F.col("generation_kwh")
    return fuels.groupBy("trading_date", "trading_period").agg(
        F.sum(kwh).alias("total_kwh"),
        sum_of_fuels(RENEWABLE, "generation_kwh").alias("renewable_kwh"),
        sum_of_fuels(FOSSIL, "generation_kwh").alias("fossil_kwh"),
        F.sum(F.when(F.col("fuel_type") == "Wind", kwh)).alias("wind_kwh"),
    )


def _filter_valid_periods(periods: DataFrame) -> DataFrame:
    """Drop periods beyond the length of their trading day."""
    return periods.filter(F.col("trading_period") <= periods_in_day())


def half_hourly_share(fuels: DataFrame) -> DataFrame:
    """Return the start timestamp, system output and renewable share of each trading period."""
    total = F.col("total_kwh")
    return _filter_valid_periods(aggregate_system_periods(fuels)).select(
        "trading_date",
        "trading_period",
        period_start().alias("period_start"),
        kwh_to_mw(total).alias("total_mw"),
        percent(F.col("renewable_kwh"), total).alias("renewable_pct"),
    )


def daily_peaks(fuels: DataFrame) -> DataFrame:
    """Return each day's peak period (earliest on ties), its renewable share and the load factor."""
    period = F.struct("trading_period", "total_kwh", "renewable_kwh")
    sort_key = F.struct(round_for_comparison("total_kwh"), -F.col("trading_period"))
    daily_stats = (
        aggregate_system_periods(fuels)
        .groupBy("trading_date")
        .agg(
            F.max_by(period, sort_key).alias("peak"),
            F.avg("total_kwh").alias("mean_kwh"),
        )
    )
    peak, mean = F.col("peak"), F.col("mean_kwh")
    return daily_stats.select(
        "trading_date",
        peak.trading_period.alias("peak_period"),
        kwh_to_mw(peak.total_kwh).alias("peak_mw"),
        kwh_to_mw(mean).alias("mean_mw"),
        F.try_divide(mean, peak.total_kwh).alias("load_factor"),
        percent(peak.renewable_kwh, peak.total_kwh).alias("peak_renewable_pct"),
    )


def low_wind_spells(
    fuels: DataFrame, low_share: float = 0.5, min_periods: int = 12
) -> DataFrame:
    """Find continuous spells of wind below `low_share` of its yearly mean, with energy totals."""
    wind_periods = _filter_valid_periods(aggregate_system_periods(fuels)).filter(
        F.col("wind_kwh").isNotNull()
    )
    yearly_mean = F.avg("wind_kwh").over(Window.partitionBy(F.year("trading_date")))
    low_wind = wind_periods.withColumn(
        "is_low", F.col("wind_kwh") < low_share * yearly_mean
    ).filter("is_low")
    sums = (F.sum(name).alias(name) for name in ("wind_kwh", "fossil_kwh", "total_kwh"))
    spells = merge_consecutive_spans(
        low_wind.withColumn("periods", F.lit(1)), [], *sums
    )
    return spells.filter(F.col("periods") >= min_periods).drop("end_date", "end_period")


def intraday_profile(fuels: DataFrame) -> DataFrame:
    """Average output by season, day type, fuel and period, excluding DST transition days."""
    normal_days = _filter_valid_periods(fuels).filter(
        periods_in_day() == NORMAL_PERIODS
    )
    day_type = F.when(is_weekend("trading_date"), "weekend").otherwise("weekday")
    return normal_days.groupBy(
        season("trading_date").alias("season"),
        day_type.alias("day_type"),
        "fuel_type",
        "trading_period",
    ).agg(
        F.count("*").cast("int").alias("days"),
        kwh_to_mw(F.avg("generation_kwh")).alias("mean_mw"),
    )


def duration_curves(fuels: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute the output met or exceeded for each percentage of time, per year and fuel."""
    curve_window = Window.partitionBy("trading_year", "fuel_type")
    outputs = fuels.withColumn("trading_year", F.year("trading_date"))
    ranked = outputs.withColumns(
        {
            "place": F.row_number().over(
                curve_window.orderBy(F.desc("generation_kwh"))
            ),
            "periods": F.count("*").over(curve_window),
        }
    )
    time_pcts = F.sequence(F.lit(0), F.lit(100), F.lit(step_pct))
    target_rank = F.greatest(F.expr("(time_pct * periods + 99) div 100"), F.lit(1))
    return (
        ranked.withColumn("time_pct", F.explode(time_pcts))
        .filter(F.col("place") == target_rank)
        .withColumn("output_mw", kwh_to_mw(F.col("generation_kwh")))
        .select("trading_year", "fuel_type", "time_pct", "periods", "output_mw")
    )
