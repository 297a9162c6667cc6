"""Cluster unit days by shape into operating patterns such as base load, solar and peaking.

Most days are flat, so k-means with a small k tends to place its centroids among them. To avoid this,
the data is over-clustered first and the most similar clusters are then merged (Ward, 1963).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from meterflow.functions.vectors import euclidean_norm, slot_count, slot_sum
from meterflow.operators.reshape import merge_vectors
from meterflow.runtime import create_local_df, materialize
from meterflow.schema import BIGINT, DOUBLE, INT, NORMAL_PERIODS, struct

_FINE_CLUSTERS_PER_PATTERN = 4
# K-means iterates until no centroid moves by more than `tol`, a fraction of a shape's unit norm.
_KMEANS_PARAMS = {
    "tol": 0.01,
    "maxIter": 2**31 - 1,
    "seed": 7,
    "predictionCol": "fine_no",
}
_PATTERNS_SCHEMA = struct(
    cluster_no=INT, days=BIGINT, shape=ArrayType(DOUBLE), fine_nos=ArrayType(INT)
)


@dataclass(frozen=True, eq=False)
class _Pattern:
    """A group of fine clusters, with its day count and the element-wise sum of its day shapes."""

    fine_nos: list[int]
    days: int
    total: np.ndarray

    @property
    def shape(self) -> np.ndarray:
        return self.total / self.days


def normalize_day_shapes(unit_days: DataFrame) -> DataFrame:
    """Filter to complete, normal-length days with positive output and L2-normalize the readings."""
    readings = F.slice("readings", 1, NORMAL_PERIODS)
    valid_days = unit_days.filter(
        (slot_count(readings) == NORMAL_PERIODS)
        & (slot_count("readings") == NORMAL_PERIODS)
        & (F.array_max("readings") > 0)
    )
    norms = F.array_repeat(euclidean_norm(readings), NORMAL_PERIODS)
    return valid_days.select(
        "gen_code",
        "trading_date",
        slot_sum(readings).alias("total_kwh"),
        F.zip_with(readings, norms, lambda kwh, norm: kwh / norm).alias("readings"),
    )


def cluster_days(
    unit_days: DataFrame, model_path: str, n_clusters: int = 6
) -> DataFrame:
    """Assign each `normalize_day_shapes` row a cluster_no and its distance from the centroid.

    Cluster 0 is the largest. Centroids are saved as `mean_shapes` under `model_path`, which must
    not already contain a model.
    """
    days = _assign_fine_clusters(
        materialize(normalize_day_shapes(unit_days)),
        n_clusters * _FINE_CLUSTERS_PER_PATTERN,
    )
    cluster_sums = merge_vectors(
        days, ["fine_no"], F.count("*").alias("days"), combine="sum"
    )
    # One row per fine cluster, so the collect and the broadcast are both bounded in size.
    fine_clusters = [
        _Pattern([row.fine_no], row.days, np.array(row.readings[:NORMAL_PERIODS]))
        for row in cluster_sums.collect()
    ]
    rows = [
        (n, p.days, p.shape, p.fine_nos)
        for n, p in enumerate(_merge_closest_patterns(fine_clusters, n_clusters))
    ]
    patterns = create_local_df(unit_days.sparkSession, rows, _PATTERNS_SCHEMA)
    patterns.drop("fine_nos").coalesce(1).write.parquet(f"{model_path}/mean_shapes")

    pattern_lookup = F.broadcast(patterns.withColumn("fine_no", F.explode("fine_nos")))
    residual = F.zip_with("readings", "shape", lambda value, mean: value - mean)
    return days.join(pattern_lookup, "fine_no").select(
        "gen_code",
        "trading_date",
        "total_kwh",
        "cluster_no",
        euclidean_norm(residual).alias("distance"),
    )


def _assign_fine_clusters(shapes: DataFrame, n_clusters: int) -> DataFrame:
    if shapes.isEmpty():
        return shapes.withColumn("fine_no", F.lit(0))
    # Cast to float to suppress rounding noise between identical shapes at different output levels.
    features = shapes.withColumn(
        "features", array_to_vector(shapes.readings.cast("array<float>"))
    )
    return KMeans(k=n_clusters, **_KMEANS_PARAMS).fit(features).transform(features)


def _merge_closest_patterns(
    patterns: list[_Pattern], n_clusters: int
) -> list[_Pattern]:
    """Merge the pair that adds the least squared error (Ward linkage) until `n_clusters` remain."""

    def compute_merge_cost(pair: tuple[_Pattern, _Pattern]) -> float:
        a, b = pair
        return np.square(a.shape - b.shape).sum() / (1 / a.days + 1 / b.days)

    while len(patterns) > n_clusters:
        a, b = min(combinations(patterns, 2), key=compute_merge_cost)
        merged = _Pattern(a.fine_nos + b.fine_nos, a.days + b.days, a.total + b.total)
        patterns = [merged, *(pattern for pattern in patterns if pattern not in (a, b))]
    return sorted(patterns, key=lambda pattern: (-pattern.days, min(pattern.fine_nos)))
