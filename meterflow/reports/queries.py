"""Dashboard metrics computed from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.reshape import unpack_periods
from meterflow.plans.facts import FUEL, FUEL_AND_SITE, build_fact_days
from meterflow.plans.marts import summarise_staged
from meterflow.reports import dashboard
from meterflow.schema import READING_KEY
from meterflow.sources.inputs import read_staged


def _read_summary(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = FUEL
) -> DataFrame:
    return summarise_staged(read_staged(spark, data_dir), attributes)


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics: total energy and the average renewable share."""
    return dashboard.overview(_read_summary(spark, data_dir))


def fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's share of total generation."""
    return dashboard.fuel_shares(_read_summary(spark, data_dir))


def fuel_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled monthly series per fuel."""
    return dashboard.monthly_trend(_read_summary(spark, data_dir))


def top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by generation."""
    return dashboard.largest_sites(_read_summary(spark, data_dir, FUEL_AND_SITE))


def plant_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month rank changes for each site and fuel pair."""
    return dashboard.rank_movement(_read_summary(spark, data_dir, FUEL_AND_SITE))


def fuel_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fuel's yearly energy with the previous year."""
    return dashboard.year_over_year(_read_summary(spark, data_dir))


def peak_season_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season with the highest generation for each fuel."""
    return dashboard.peak_seasons(_read_summary(spark, data_dir))


def renewable_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing twelve-month renewable and wind shares."""
    return dashboard.trailing_renewable_share(_read_summary(spark, data_dir))


def site_fuel_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive years of declining output for each site and fuel pair."""
    return dashboard.site_decline(_read_summary(spark, data_dir, FUEL_AND_SITE))


def dashboard_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for every combination of the year, season and fuel filters."""
    return dashboard.subtotals(_read_summary(spark, data_dir, FUEL_AND_SITE))
