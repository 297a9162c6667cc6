"""Dashboard metrics. Each takes the unit-month summary, either stored or computed on the fly.

Window functions here run only on aggregates whose size is bounded by the ten fuel types and the
date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.calendar import month_index, month_of, month_start
from meterflow.functions.energy import (
    round_for_comparison,
    kwh_to_gwh,
    percent,
    sum_of_fuels,
)
from meterflow.plans.marts import (
    aggregate_energy_and_days,
    plant_ranking,
    renewable_ratio,
    with_year_and_season,
)

ALL = "All"
# Drops in daily energy up to this threshold are treated as rounding noise, not a decline.
MIN_DECLINE_KWH = 0.001


def _total_kwh() -> Column:
    return F.sum("total_kwh").alias("total_kwh")


def overview(summary: DataFrame) -> DataFrame:
    """Return one row with the total energy, date range and renewable share.

    The share is reported both as a monthly average and weighted by energy.
    """
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    return renewable_ratio(summary, extra=date_bounds).agg(
        kwh_to_gwh(F.sum("total_kwh")).alias("total_gwh"),
        *date_bounds,
        F.count("*").cast("int").alias("months"),
        F.avg("renewable_pct").alias("avg_renewable_pct"),
        percent(F.sum("renewable_kwh"), F.sum("total_kwh")).alias(
            "weighted_renewable_pct"
        ),
    )


def fuel_shares(summary: DataFrame) -> DataFrame:
    """Return each fuel's energy and its share of the total."""
    kwh = F.col("total_kwh")
    fuel_totals = summary.groupBy("fuel_type").agg(_total_kwh())
    return fuel_totals.select(
        "fuel_type",
        kwh_to_gwh(kwh).alias("total_gwh"),
        percent(kwh, F.sum(kwh).over(Window.partitionBy())).alias("share_pct"),
    )


def monthly_trend(summary: DataFrame) -> DataFrame:
    """Return a zero-filled monthly series per fuel, with its share and month-over-month ratio."""
    month = month_start("trading_month")
    kwh = F.col("kwh")
    global_window = Window.partitionBy()
    fuel_series = (
        summary.groupBy("fuel_type", month.alias("month"))
        .agg(_total_kwh())
        .groupBy("fuel_type")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "total_kwh"))).alias(
                "by_month"
            ),
            F.min("month").alias("first"),
            F.max("month").alias("last"),
        )
    )
    month_range = F.sequence(
        F.min("first").over(global_window),
        F.max("last").over(global_window),
        F.expr("INTERVAL 1 MONTH"),
    )
    gap_filled = (
        fuel_series.withColumn("span", month_range)
        .withColumn("month", F.explode("span"))
        .withColumn(
            "kwh", F.coalesce(F.try_element_at("by_month", "month"), F.lit(0.0))
        )
    )
    previous_kwh = F.lag(kwh).over(Window.partitionBy("fuel_type").orderBy("month"))
    return gap_filled.select(
        month_of("month").alias("trading_month"),
        "fuel_type",
        kwh_to_gwh(kwh).alias("total_gwh"),
        percent(kwh, F.sum(kwh).over(Window.partitionBy("month"))).alias("share_pct"),
        percent(kwh, previous_kwh).alias("pct_of_previous"),
    )


def largest_sites(summary: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` sites by energy, with their share of the total.

    The total includes rows with a null site_code.
    """
    kwh = F.col("total_kwh")
    is_total = F.col("is_total")
    totals = (
        summary.rollup("site_code")
        .agg(_total_kwh(), (F.grouping("site_code") == 1).alias("is_total"))
        .filter(is_total | F.col("site_code").isNotNull())
    )
    # Keep the grand total as the first row of the top-k to avoid a second pass.
    sort_order = [is_total.desc(), round_for_comparison(kwh).desc(), F.col("site_code")]
    top_k = totals.orderBy(sort_order).limit(count + 1)
    rank_window = Window.orderBy(sort_order)
    return top_k.select(
        (F.row_number().over(rank_window) - 1).alias("place"),
        "site_code",
        kwh_to_gwh(kwh).alias("total_gwh"),
        percent(kwh, F.first(kwh).over(rank_window)).alias("share_pct"),
    ).filter("place > 0")


def rank_movement(summary: DataFrame) -> DataFrame:
    """Return monthly ranks per site and fuel, with the prior month's rank and best rank to date."""
    month = month_index(month_start("trading_month"))
    rank = F.col("monthly_rank")
    month_window = Window.partitionBy("site_code", "fuel_type").orderBy("month")
    ranked = plant_ranking(summary).withColumn("month", month)
    return ranked.withColumns(
        {
            "previous_rank": F.first(rank).over(month_window.rangeBetween(-1, -1)),
            "places_gained": F.first(rank).over(month_window.rangeBetween(-1, -1))
            - rank,
            "best_rank": F.min(rank).over(month_window),
        }
    ).drop("month")


def year_over_year(summary: DataFrame) -> DataFrame:
    """Compare each fuel's yearly energy with the previous calendar year."""
    yearly_totals = aggregate_energy_and_days(
        with_year_and_season(summary), "trading_year", "fuel_type"
    )
    prior_year_window = (
        Window.partitionBy("fuel_type").orderBy("trading_year").rangeBetween(-1, -1)
    )
    gwh = kwh_to_gwh(F.col("total_kwh"))
    return yearly_totals.select(
        "trading_year",
        "fuel_type",
        gwh.alias("total_gwh"),
        "days",
        F.first(gwh).over(prior_year_window).alias("previous_gwh"),
    ).withColumn("change_pct", 100 * (F.try_divide("total_gwh", "previous_gwh") - 1))


def peak_seasons(summary: DataFrame) -> DataFrame:
    """Return the season with the highest generation for each fuel, including ties."""
    season_totals = aggregate_energy_and_days(
        with_year_and_season(summary), "fuel_type", "season"
    )
    kwh = F.col("total_kwh")
    fuel_window = Window.partitionBy("fuel_type")
    ranked = season_totals.select(
        "fuel_type",
        "season",
        kwh_to_gwh(kwh).alias("total_gwh"),
        "days",
        percent(kwh, F.sum(kwh).over(fuel_window)).alias("share_pct"),
        F.rank()
        .over(fuel_window.orderBy(round_for_comparison(kwh).desc()))
        .alias("place"),
    )
    return ranked.filter("place = 1").drop("place")


def trailing_renewable_share(summary: DataFrame, months: int = 12) -> DataFrame:
    """Return rolling renewable and wind shares over the trailing `months` calendar months."""
    totals = renewable_ratio(
        summary, extra=[sum_of_fuels(["Wind"], "total_kwh").alias("wind_kwh")]
    )
    window = Window.orderBy(month_index(month_start("trading_month"))).rangeBetween(
        1 - months, 0
    )
    total_kwh, renewable_kwh, wind_kwh = (
        F.sum(name).over(window) for name in ("total_kwh", "renewable_kwh", "wind_kwh")
    )
    return totals.select(
        "trading_month",
        F.count("*").over(window).cast("int").alias("window_months"),
        kwh_to_gwh(total_kwh).alias("window_gwh"),
        percent(renewable_kwh, total_kwh).alias("renewable_pct"),
        percent(wind_kwh, total_kwh).alias("wind_pct"),
    )


def site_decline(summary: DataFrame) -> DataFrame:
    """Return average daily energy per site, fuel and year, with consecutive years of decline."""
    known_sites = with_year_and_season(summary).filter(F.col("site_code").isNotNull())
    yearly_totals = aggregate_energy_and_days(
        known_sites, "site_code", "fuel_type", "trading_year"
    )
    year_window = Window.partitionBy("site_code", "fuel_type").orderBy("trading_year")
    year = F.col("trading_year")
    daily_kwh = F.col("daily_kwh")
    decline_kwh = F.first(daily_kwh).over(year_window.rangeBetween(-1, -1)) - daily_kwh
    return (
        yearly_totals.withColumn("daily_kwh", F.col("total_kwh") / F.col("days"))
        .withColumn(
            "steady_year", F.when(decline_kwh > MIN_DECLINE_KWH, None).otherwise(year)
        )
        .withColumn("falling_years", year - F.max("steady_year").over(year_window))
        .drop("total_kwh", "steady_year")
    )


def subtotals(summary: DataFrame) -> DataFrame:
    """Return energy and exact distinct counts for all eight groupings of year, season and fuel."""
    dimensions = ["trading_year", "season", "fuel_type"]
    # A cube with three distinct counts expands each input row 32 times, so pre-aggregate its input
    # to one row per unit (without dates) and one row per date (without units or energy).
    unit_keys = [*dimensions, "gen_code", "site_code"]
    month_keys = [*dimensions, "trading_month"]
    pre_aggregated = (
        with_year_and_season(summary)
        .groupingSets([unit_keys, month_keys], *unit_keys, "trading_month")
        .agg(_total_kwh(), F.bit_or("day_mask").alias("day_mask"))
    )
    is_month_row = F.col("trading_month").isNotNull()
    days = F.filter(
        F.sequence(F.lit(1), F.lit(31)), lambda day: F.getbit("day_mask", day) == 1
    )
    cube_input = pre_aggregated.withColumn(
        "day", F.explode_outer(F.when(is_month_row, days))
    )
    cube = cube_input.cube(*dimensions).agg(
        F.sum(F.when(~is_month_row, F.col("total_kwh"))).alias("total_kwh"),
        F.count_distinct("gen_code").alias("generators"),
        F.count_distinct("site_code").alias("sites"),
        F.count_distinct("trading_month", "day").alias("days"),
    )
    return cube.withColumn("trading_year", F.col("trading_year").cast("string")).fillna(
        ALL
    )
