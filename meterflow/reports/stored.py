"""Registry of the metrics, audits and analyses that can be run by name on a loaded warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterflow.analytics import network, system, units
from meterflow.audits import cells, files, gaps, revisions, sketches
from meterflow.models import anomalies, trends
from meterflow.plans.marts import aggregate_fuel_days
from meterflow.plans.unit_days import known_fuel, build_staged_unit_days
from meterflow.quality.suites import staging_health_by_month
from meterflow.reports import dashboard
from meterflow.sources.warehouse import Warehouse


def _summary(warehouse: Warehouse) -> DataFrame:
    return warehouse.unit_months.read()


def _fuel_days(warehouse: Warehouse) -> DataFrame:
    return aggregate_fuel_days(warehouse.facts.read())


def _fuel_periods(warehouse: Warehouse) -> DataFrame:
    return system.aggregate_fuel_periods_from_facts(warehouse.facts.read())


def stored_unit_days(warehouse: Warehouse) -> DataFrame:
    """Build unit-day rows from the fact table, each with its known_fuel."""
    return build_staged_unit_days(warehouse.facts.read(), known_fuel())


def _staged(warehouse: Warehouse) -> DataFrame:
    return warehouse.staging.read()


def _raw(warehouse: Warehouse) -> DataFrame:
    return warehouse.raw.read()


# Each report is registered under the smallest stored input it can be computed from.
_REPORTS_BY_READER: dict[
    Callable[[Warehouse], DataFrame], tuple[Callable[[DataFrame], DataFrame], ...]
] = {
    _summary: (
        dashboard.overview,
        dashboard.fuel_shares,
        dashboard.monthly_trend,
        dashboard.largest_sites,
        dashboard.rank_movement,
        dashboard.year_over_year,
        dashboard.peak_seasons,
        dashboard.trailing_renewable_share,
        dashboard.site_decline,
        dashboard.subtotals,
    ),
    _fuel_days: (trends.fuel_trends, trends.fuel_mix_outlook),
    _fuel_periods: (
        system.half_hourly_share,
        system.daily_peaks,
        system.low_wind_spells,
        system.intraday_profile,
        system.duration_curves,
    ),
    stored_unit_days: (
        units.flat_runs,
        units.ramp_rates,
        units.utilisation,
        units.clipped_baselines,
        units.gap_estimates,
        gaps.incomplete_days,
        anomalies.score_days,
    ),
    _staged: (
        staging_health_by_month,
        gaps.silent_stretches,
        revisions.repeated_keys,
        sketches.reading_quantiles,
        network.point_totals,
    ),
    _raw: (
        cells.cell_balance,
        cells.unmapped_codes,
        cells.column_profile,
        files.arrival_lags,
        revisions.facts_by_file,
        revisions.overstated_energy,
        network.plant_groups,
    ),
}
REPORTS = {
    report.__name__: (reader, report)
    for reader, reports in _REPORTS_BY_READER.items()
    for report in reports
}


def run_stored_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report on the current warehouse contents."""
    reader, report = REPORTS[name]
    return report(reader(warehouse))
