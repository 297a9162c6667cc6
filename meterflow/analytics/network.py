"""Connection point analytics. Reads raw and staged data, as the facts omit connection points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.calendar import month_of
from meterflow.functions.energy import kwh_to_mw, percent
from meterflow.functions.vectors import slot_sum
from meterflow.operators.components import connected_components
from meterflow.operators.joins import join_null_safe
from meterflow.operators.reshape import merge_vectors
from meterflow.operators.selection import select_max_readings
from meterflow.runtime import materialize
from meterflow.schema import UNIT_DAY


def point_totals(staged: DataFrame) -> DataFrame:
    """Compute monthly energy, unit count, peak output and network share per connection point.

    A unit counts at each of its connection points, using only the maximum reading at each.
    """
    network_keys = ["trading_month", "nwk_code"]
    point_keys = [*network_keys, "poc_code"]
    max_readings = select_max_readings(
        staged, [*UNIT_DAY, "poc_code"], ["nwk_code"]
    ).withColumn("trading_month", month_of("trading_date"))
    unit_counts = max_readings.groupBy(*point_keys).agg(
        F.count_distinct("gen_code").alias("units")
    )
    points = (
        merge_vectors(max_readings, [*point_keys, "trading_date"], combine="sum")
        .groupBy(*point_keys)
        .agg(
            F.sum(slot_sum("readings")).alias("total_kwh"),
            kwh_to_mw(F.max(F.array_max("readings"))).alias("peak_mw"),
        )
    )
    # One network can hold most points, so join its total back to avoid a skewed window partition.
    networks = points.groupBy(*network_keys).agg(
        F.sum("total_kwh").alias("network_kwh")
    )
    joined = join_null_safe(
        join_null_safe(points, unit_counts, point_keys), networks, network_keys
    )
    share = percent(F.col("total_kwh"), F.col("network_kwh"))
    return joined.select(
        *point_keys, "total_kwh", "units", "peak_mw", share.alias("network_share_pct")
    )


def plant_groups(raw: DataFrame) -> DataFrame:
    """Group units into connected components linked by shared sites or connection points."""
    unit_rows = raw.filter(F.col("gen_code").isNotNull())
    locations = materialize(
        unit_rows.select("gen_code", "site_code", "poc_code").distinct()
    )
    unpivoted = locations.unpivot(
        "gen_code", ["site_code", "poc_code"], "kind", "place"
    ).dropna()
    # Link each location's units to its minimum gen_code to avoid generating all pairs.
    representatives = unpivoted.groupBy("kind", "place").agg(
        F.min("gen_code").alias("first_user")
    )
    edges = unpivoted.join(representatives, ["kind", "place"]).select(
        "gen_code", "first_user"
    )

    members = locations.join(
        connected_components(edges).toDF("gen_code", "component"), "gen_code", "left"
    ).select(
        "gen_code", "site_code", F.coalesce("component", "gen_code").alias("group_code")
    )
    groups = members.groupBy("group_code").agg(
        F.count_distinct("gen_code").alias("group_units"),
        F.count_distinct("site_code").alias("group_sites"),
    )
    units = members.select("gen_code", "group_code").distinct()
    return units.join(groups, "group_code").select(
        *units.columns, "group_units", "group_sites"
    )
