"""Queries that train models on a directory of input tables and save them to a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.models import anomalies, forecast, fuels, shapes, trends
from meterflow.plans.facts import FUEL, compute_day_totals, build_fact_days
from meterflow.plans.marts import aggregate_fuel_days
from meterflow.plans.unit_days import known_fuel, build_staged_unit_days
from meterflow.runtime import materialize
from meterflow.sources.inputs import read_staged
from meterflow.sources.warehouse import Warehouse

HOLD_OUT_FROM = date(2023, 7, 1)


def _read_fuel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_fuel_days(
        compute_day_totals(build_fact_days(read_staged(spark, data_dir), FUEL))
    )


def fuel_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fuel's long-term trend, adjusted for seasonality."""
    return trends.fuel_trends(_read_fuel_days(spark, data_dir))


def renewable_share_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the fuel mix and renewable share for 12 months past the data, with 95% intervals."""
    return trends.fuel_mix_outlook(_read_fuel_days(spark, data_dir))


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complete unit days into six operating patterns."""
    days = build_staged_unit_days(read_staged(spark, data_dir))
    with Warehouse.scratch(spark).new_model("day_shapes") as model_path:
        return shapes.cluster_days(days, model_path)


def infer_unknown_fuel(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Predict the fuel type from readings for held-out unit days and those with an unknown fuel."""
    days = build_staged_unit_days(read_staged(spark, data_dir), known_fuel())
    with Warehouse.scratch(spark).new_model("fuel") as model_path:
        return fuels.infer_fuels(days, hold_out_from, model_path)


def forecast_unit_output(
    spark: SparkSession, data_dir: str, hold_out_from: date = HOLD_OUT_FROM
) -> DataFrame:
    """Return the day-ahead forecast and the actual value for each held-out reading."""
    days = build_staged_unit_days(read_staged(spark, data_dir))
    with Warehouse.scratch(spark).new_model("day_ahead") as model_path:
        return forecast.backtest(days, hold_out_from, model_path)


def predict_from_saved_model(
    spark: SparkSession, data_dir: str, trial_date: date = date(2024, 3, 1)
) -> DataFrame:
    """Write and return a saved model's forecasts for `trial_date` and the day after the data ends."""
    warehouse = Warehouse.scratch(spark)
    days = materialize(build_staged_unit_days(read_staged(spark, data_dir)))
    with warehouse.new_model("day_ahead") as model_path:
        forecast.backtest(days, HOLD_OUT_FROM, model_path)
    next_day = days.agg(F.max("trading_date") + 1).first()[0]
    for day in {trial_date, next_day or trial_date}:
        warehouse.forecasts.write_partition(
            str(day), forecast.predict_day(days, model_path, day)
        )
    return warehouse.forecasts.read()


def anomalous_unit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unit day against the unit's history and its peers, and flag anomalies."""
    return anomalies.score_days(
        build_staged_unit_days(read_staged(spark, data_dir), known_fuel())
    )
