"""Day-ahead forecasting of each unit's half-hourly output.

The previous day's reading is a noisy predictor because it carries over every gust, outage and spike.
Instead, the model uses the unit's historical mean for the period as a baseline and learns how much
of each recent deviation persists into the next day. The weights are dimensionless, so one set fits
plants of any size, and a new unit can be forecast from its second day.
"""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.dates import ONE_DAY
from meterflow.functions.calendar import periods_in_day
from meterflow.functions.vectors import slot_mean
from meterflow.operators.regression import fit_least_squares
from meterflow.operators.reshape import unpack_periods
from meterflow.runtime import materialize
from meterflow.schema import MAX_PERIODS

RECENT_DAYS = 7
DEVIATION_FEATURES = ("last_reading", "recent_readings", "last_whole_day")
# This many unit days unpack to about a million readings, which a task can sort in memory.
DAYS_PER_TASK = 20_000


def build_next_day_features(unit_days: DataFrame) -> DataFrame:
    """Build features for the day after each reading, using only data from before that day.

    usual_kwh is the expanding mean for the unit and period. `DEVIATION_FEATURES` measure recent
    deviations from that mean in kWh. actual_kwh is the next day's reading, if available.
    """
    kwh = F.col("generation_kwh")
    days_with_level = _with_relative_level(_repartition_by_unit(unit_days))
    period_window = Window.partitionBy("trading_period", "gen_code").orderBy(
        "trading_date"
    )
    next_day = F.date_add("trading_date", 1)
    has_next_day = F.lead("trading_date").over(period_window) == next_day
    history = unpack_periods(days_with_level).withColumns(
        {
            "actual_kwh": F.when(has_next_day, F.lead(kwh).over(period_window)),
            "recent_kwh": F.avg(kwh).over(
                period_window.rowsBetween(1 - RECENT_DAYS, 0)
            ),
            "usual_kwh": F.avg(kwh).over(
                period_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    return history.select(
        "gen_code",
        next_day.alias("trading_date"),
        "trading_period",
        "actual_kwh",
        kwh.alias("previous_day_kwh"),
        "usual_kwh",
        *_deviation_columns(),
    )


def build_latest_features(unit_days: DataFrame) -> DataFrame:
    """Return the latest usual_kwh and `DEVIATION_FEATURES` for each unit and period.

    Values match the latest rows of `build_next_day_features`. Each unit's days are collected still
    packed, which avoids sorting individual readings. The date range bounds the array size.
    """
    sorted_days = F.sort_array(
        F.collect_list(F.struct("trading_date", "relative_level", "readings"))
    )
    units = (
        _with_relative_level(_repartition_by_unit(unit_days))
        .groupBy("gen_code")
        .agg(sorted_days.alias("days"))
    )

    def build_period_history(slot: Column) -> Column:
        def get_reading(day: Column) -> Column:
            return F.get(day["readings"], slot)

        reported_days = F.filter("days", lambda day: get_reading(day).isNotNull())
        latest_level = F.try_element_at(reported_days, F.lit(-1))["relative_level"]
        return F.struct(
            (slot + 1).alias("trading_period"),
            latest_level.alias("relative_level"),
            F.transform(reported_days, get_reading).alias("series"),
        )

    slots = F.sequence(F.lit(0), F.lit(MAX_PERIODS - 1))
    by_period = units.select(
        "gen_code", F.inline_outer(F.transform(slots, build_period_history))
    )
    recent_readings = F.slice(
        "series", -F.least(F.size("series"), F.lit(RECENT_DAYS)), RECENT_DAYS
    )
    history_columns = {
        "generation_kwh": F.element_at("series", -1),
        "recent_kwh": slot_mean(recent_readings),
        "usual_kwh": slot_mean("series"),
    }
    return (
        by_period.filter(F.size("series") > 0)
        .withColumns(history_columns)
        .select("gen_code", "trading_period", "usual_kwh", *_deviation_columns())
    )


def _repartition_by_unit(unit_days: DataFrame) -> DataFrame:
    """Repartition by unit, scaling the partition count with the number of unit days.

    Spark would size partitions by packed bytes, which greatly underestimates the unpacked size.
    """
    min_partitions = unit_days.sparkSession.sparkContext.defaultParallelism
    return unit_days.repartition(
        max(min_partitions, ceil(unit_days.count() / DAYS_PER_TASK)), "gen_code"
    )


def _with_relative_level(unit_days: DataFrame) -> DataFrame:
    """Add relative_level, the day's mean reading divided by the unit's expanding mean."""
    expanding_window = Window.partitionBy("gen_code").orderBy("trading_date")
    return unit_days.withColumn("level", slot_mean("readings")).withColumn(
        "relative_level", F.try_divide("level", F.avg("level").over(expanding_window))
    )


def _deviation_columns() -> list[Column]:
    baseline = F.col("usual_kwh")
    return [
        (F.col("generation_kwh") - baseline).alias("last_reading"),
        (F.col("recent_kwh") - baseline).alias("recent_readings"),
        (baseline * F.zeroifnull(F.col("relative_level") - 1)).alias("last_whole_day"),
    ]


def fit_weights(features: DataFrame) -> DataFrame:
    """Fit a one-row model of deviation coefficients, excluding periods with no prior output."""
    labelled = features.filter("actual_kwh IS NOT NULL AND usual_kwh > 0")
    training_data = labelled.withColumn(
        "next_reading", F.col("actual_kwh") - F.col("usual_kwh")
    )
    return fit_least_squares(training_data, "next_reading", DEVIATION_FEATURES).select(
        F.lit(list(DEVIATION_FEATURES)).alias("departures"),
        "coefficients",
        "observations",
    )


def forecast(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Predict forecast_kwh for each row, using usual_kwh if the model had no training data."""
    model = weights.first()
    weighted_deviations = (
        F.col(name) * weight
        for name, weight in zip(model.departures, model.coefficients)
    )
    prediction = sum(
        weighted_deviations if model.observations else (), F.col("usual_kwh")
    )
    return features.select(
        "gen_code",
        "trading_date",
        "trading_period",
        "actual_kwh",
        "previous_day_kwh",
        F.greatest(prediction, F.lit(0.0)).alias("forecast_kwh"),
    )


def error_report(forecasts: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of the naive previous-day baseline."""

    def rmse(name: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(name) - F.col("actual_kwh"), 2)))

    return forecasts.agg(
        F.count("actual_kwh").alias("held_out_readings"),
        rmse("forecast_kwh").alias("forecast_rmse"),
        rmse("previous_day_kwh").alias("previous_day_rmse"),
    )


def backtest(unit_days: DataFrame, hold_out_from: date, model_path: str) -> DataFrame:
    """Train on dates before `hold_out_from` and forecast the readings from that date onwards.

    The `weights` and their `evaluation` on the held-out dates are saved under `model_path`, which
    must not already contain a model.
    """
    # Features are many times larger than the source unit days, so they are never materialized.
    days = materialize(unit_days)
    is_held_out = F.col("trading_date") >= hold_out_from
    fit_weights(build_next_day_features(days.filter(~is_held_out))).write.parquet(
        f"{model_path}/weights"
    )
    weights = days.sparkSession.read.parquet(f"{model_path}/weights")
    features = build_next_day_features(days).filter(
        is_held_out & F.col("actual_kwh").isNotNull()
    )
    forecasts = materialize(forecast(features, weights))
    error_report(forecasts).write.parquet(f"{model_path}/evaluation")
    return forecasts


def predict_day(unit_days: DataFrame, model_path: str, day: date) -> DataFrame:
    """Forecast every period of `day` with saved weights, for units that reported the previous day.

    A period with no previous-day reading falls back to its historical mean or, if it has no history,
    to the unit's previous-day mean. actual_kwh is included where available, but readings on or
    after `day` are never used as features.
    """
    weights = unit_days.sparkSession.read.parquet(f"{model_path}/weights")
    join_keys = ["gen_code", "trading_period"]
    trading_date = F.col("trading_date")
    periods = (
        unit_days.filter(trading_date == day - ONE_DAY)
        .withColumn("trading_date", F.lit(day))
        .withColumn("trading_period", F.explode(F.sequence(F.lit(1), periods_in_day())))
    )
    features = build_latest_features(unit_days.filter(trading_date < day))
    actuals = unpack_periods(unit_days.filter(trading_date == day))
    previous_kwh = F.element_at("readings", F.col("trading_period"))
    imputed_columns = {
        "previous_day_kwh": previous_kwh,
        "usual_kwh": F.coalesce("usual_kwh", slot_mean("readings")),
        **{
            name: F.when(previous_kwh.isNull(), 0.0).otherwise(F.col(name))
            for name in DEVIATION_FEATURES
        },
    }
    return forecast(
        periods.join(features, join_keys, "left")
        .join(
            actuals.select(*join_keys, F.col("generation_kwh").alias("actual_kwh")),
            join_keys,
            "left",
        )
        .withColumns(imputed_columns),
        weights,
    )
