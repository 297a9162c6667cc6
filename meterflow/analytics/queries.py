"""Half-hourly analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import network, system, units
from meterflow.plans.facts import FUEL, build_fact_days
from meterflow.plans.unit_days import build_raw_unit_days, build_staged_unit_days
from meterflow.sources.inputs import read_raw, read_staged


def _read_fuel_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return system.aggregate_fuel_periods(
        build_fact_days(read_staged(spark, data_dir), FUEL)
    )


def half_hourly_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return half-hourly system output and renewable share, accounting for DST transitions."""
    return system.half_hourly_share(_read_fuel_periods(spark, data_dir))


def daily_system_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak period, renewable share at peak and load factor."""
    return system.daily_peaks(_read_fuel_periods(spark, data_dir))


def wind_lulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long low-wind spells and the fossil generation during each."""
    return system.low_wind_spells(_read_fuel_periods(spark, data_dir))


def intraday_fuel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's mean intraday profile by season, for weekdays and weekends."""
    return system.intraday_profile(_read_fuel_periods(spark, data_dir))


def fuel_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's yearly duration curve."""
    return system.duration_curves(_read_fuel_periods(spark, data_dir))


def flat_reading_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and stuck meters in the raw data."""
    return units.flat_runs(build_raw_unit_days(read_raw(spark, data_dir)))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short gaps in a unit day caused by empty or invalid raw cells."""
    return units.gap_estimates(build_raw_unit_days(read_raw(spark, data_dir)))


def unit_ramp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's maximum half-hourly ramp up and ramp down per month."""
    return units.ramp_rates(build_staged_unit_days(read_staged(spark, data_dir)))


def unit_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's yearly utilisation, with capacity inferred from its readings."""
    return units.utilisation(build_staged_unit_days(read_staged(spark, data_dir)))


def clipped_unit_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's baseline output, with spikes removed by sigma clipping."""
    return units.clipped_baselines(build_staged_unit_days(read_staged(spark, data_dir)))


def connection_point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly injected energy and network share per connection point."""
    return network.point_totals(read_staged(spark, data_dir))


def connected_plant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units that share sites or connection points, directly or transitively."""
    return network.plant_groups(read_raw(spark, data_dir))
