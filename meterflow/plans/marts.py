"""The four marts and the fact summaries they are built from.

The facts are scanned once and aggregated to one row per month and unit. That summary is about 1,400
times smaller and gives exact values for every mart and dashboard metric, including distinct counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.functions.calendar import month_start, season
from meterflow.functions.energy import (
    round_for_comparison,
    kwh_to_gwh,
    percent,
    sum_of_fuels,
)
from meterflow.functions.fuel import RENEWABLE
from meterflow.operators.ranking import rank_within
from meterflow.plans.facts import FUEL_AND_SITE, compute_day_totals, build_fact_days


def unit_months(
    facts_df: DataFrame, attributes: Sequence[str] = FUEL_AND_SITE
) -> DataFrame:
    """Sum energy per month, unit and `attributes`. Bit n of day_mask is set if day n has facts."""
    return facts_df.groupBy("trading_month", *attributes, "gen_code").agg(
        F.sum("generation_kwh").alias("total_kwh"),
        F.expr("bit_or(shiftleft(1L, day(trading_date)))").alias("day_mask"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
    )


def summarise_staged(
    staged: DataFrame, attributes: Sequence[str] = FUEL_AND_SITE
) -> DataFrame:
    """Compute `unit_months` directly from staged readings, for use when no fact table is stored."""
    return unit_months(
        compute_day_totals(build_fact_days(staged, attributes)), attributes
    )


def compute_control_totals(readings_df: DataFrame, *keys: str) -> DataFrame:
    """Compute control totals of staged readings or facts per `keys`. Unselected ones are pruned."""
    return readings_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("gen_code").alias("units"),
        F.count_if(F.isnull("gen_code")).alias("null_unit_rows"),
        sum_of_fuels(RENEWABLE, "generation_kwh").alias("renewable_kwh"),
        F.sum("generation_kwh").alias("total_kwh"),
    )


def aggregate_fuel_days(facts_df: DataFrame) -> DataFrame:
    """Sum energy per date and fuel, producing at most ten rows per day."""
    return facts_df.groupBy("trading_month", "trading_date", "fuel_type").agg(
        F.sum("generation_kwh").alias("total_kwh")
    )


def with_year_and_season(summary: DataFrame, hemisphere: str = "south") -> DataFrame:
    """Add the trading_year and season of each row's trading_month."""
    first_day = month_start("trading_month")
    return summary.withColumns(
        {"trading_year": F.year(first_day), "season": season(first_day, hemisphere)}
    )


def aggregate_energy_and_days(summary: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a unit-month summary to total_kwh and the distinct day count per `keys`."""
    monthly_df = summary.groupBy(*keys, "trading_month").agg(
        F.sum("total_kwh").alias("total_kwh"),
        F.bit_count(F.bit_or("day_mask")).alias("days"),
    )
    return monthly_df.groupBy(*keys).agg(
        F.sum("total_kwh").alias("total_kwh"), F.sum("days").cast("int").alias("days")
    )


def _rounded_gwh(kwh: Column) -> Column:
    return F.round(kwh_to_gwh(kwh), 4).alias("total_gwh")


def generation_monthly(summary: DataFrame) -> DataFrame:
    """Return total energy and the number of reporting units per month and fuel."""
    total_kwh = F.sum("total_kwh")
    return summary.groupBy("trading_month", "fuel_type").agg(
        total_kwh.alias("total_kwh"),
        _rounded_gwh(total_kwh),
        F.count_distinct("gen_code").alias("active_generators"),
    )


def renewable_ratio(
    summary: DataFrame,
    renewable: Sequence[str] = RENEWABLE,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return monthly renewable energy, its share (null for an all-zero month) and `extra` totals."""
    total_kwh = F.sum("total_kwh")
    renewable_kwh = sum_of_fuels(renewable, "total_kwh")
    return summary.groupBy("trading_month").agg(
        total_kwh.alias("total_kwh"),
        renewable_kwh.alias("renewable_kwh"),
        F.round(percent(renewable_kwh, total_kwh), 2).alias("renewable_pct"),
        *extra,
    )


def plant_ranking(summary: DataFrame) -> DataFrame:
    """Rank site and fuel pairs by energy within each month; equal totals share a rank."""
    totals_df = summary.groupBy("trading_month", "site_code", "fuel_type").agg(
        F.sum("total_kwh").alias("total_kwh")
    )
    ranked_df = rank_within(
        totals_df, ["trading_month"], round_for_comparison("total_kwh"), "monthly_rank"
    )
    return ranked_df.to(schema.RANKING_MART)


def seasonal_pattern(summary: DataFrame, hemisphere: str = "south") -> DataFrame:
    """Return total energy and the number of days per season and fuel, across all years."""
    totals_df = aggregate_energy_and_days(
        with_year_and_season(summary, hemisphere), "season", "fuel_type"
    )
    return totals_df.select("*", _rounded_gwh(F.col("total_kwh"))).to(
        schema.SEASONAL_MART
    )
