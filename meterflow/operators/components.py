"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size, not with its diameter.
Each step is a minimum per node and a join, so no node's neighbours are ever collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.runtime import iterate


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) rows for a two-column edge list.

    A component is identified by its smallest node. That node has no row of its own, and isolated
    nodes are also omitted.
    """
    endpoint_cols = edges_df.columns
    links = edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    links = links.filter("high != low").distinct()
    star_forest_df = iterate(
        links, lambda df: _small_star(_large_star(df)), _is_star_forest
    )
    return star_forest_df.toDF("node", "component")


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = links.join(
        _find_min_neighbours(links), F.col("low") == F.col("node"), "left"
    )
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = links.join(_find_min_neighbours(links), F.col("high") == F.col("node"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = links.unpivot([], ["high", "low"], "side", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("side") == "high").alias("has_smaller"),
    )
    return degrees_df.filter("has_smaller AND degree > 1").isEmpty()
