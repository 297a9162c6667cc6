"""Per-group least squares regression in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.vectors import slot_sum

# A feature is dropped when the preceding features explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
    ridge: float = 0.0,
) -> DataFrame:
    """Regress `target` on `features` with an intercept, returning one row per `by` group.

    The target and features must be non-null. Rows are reduced to their covariance matrix before
    the shuffle, so groups can be any size. A constant or collinear feature gets a coefficient of 0.
    Output columns: observations, target_mean, feature_means, coefficients, intercept, mse (the mean
    squared residual), precision (the inverse covariance of the features) and `extra` aggregates.

    The L2 penalty, `ridge` times the squared coefficients, is added to the squared residuals and is
    therefore included in mse. It shrinks poorly determined coefficients towards 0.
    """
    columns = [*features, target]
    num_features = len(features)

    def covariance_entry(a: str, b: str) -> Column:
        cov = F.covar_pop(*sorted((a, b)))
        return (
            cov + F.try_divide(F.lit(ridge), F.count("*")) if a == b != target else cov
        )

    covariance = F.array(
        *(F.array(*(covariance_entry(a, b) for b in columns)) for a in columns)
    )
    moments_df = df.groupBy(*by).agg(
        F.count("*").alias("observations"),
        F.avg(target).alias("target_mean"),
        F.array(*map(F.avg, features)).alias("feature_means"),
        covariance.alias("covariance"),
        *extra,
    )
    pivots = F.sequence(F.lit(0), F.lit(num_features - 1))
    swept_df = moments_df.withColumn(
        "swept", F.aggregate(pivots, F.col("covariance"), _sweep)
    )
    target_row = F.col("swept")[num_features]
    coefficients = F.slice(target_row, 1, num_features)
    return swept_df.withColumns(
        {
            "coefficients": coefficients,
            "intercept": F.col("target_mean")
            - _dot(coefficients, F.col("feature_means")),
            "mse": F.greatest(target_row[num_features], F.lit(0.0)),
            "precision": F.transform(
                F.slice("swept", 1, num_features),
                lambda row: F.slice(row, 1, num_features),
            ),
        }
    ).drop("covariance", "swept")


def predict(features: Sequence[str]) -> Column:
    """Return the fitted value from a row's features, coefficients and intercept."""
    terms = (F.col(name) * F.col("coefficients")[i] for i, name in enumerate(features))
    return sum(terms, F.col("intercept"))


def error_factor(features: Sequence[str]) -> Column:
    """Return the standard error of `predict` on a new observation, in noise standard deviations."""
    offset = F.zip_with(
        F.array(*features), "feature_means", lambda value, mean: value - mean
    )
    mahalanobis_sq = _dot(
        offset, F.transform("precision", lambda row: _dot(row, offset))
    )
    return F.sqrt(1 + (1 + mahalanobis_sq) / F.col("observations"))


def _dot(left: Column, right: Column) -> Column:
    return slot_sum(F.zip_with(left, right, lambda a, b: a * b))


def _sweep(matrix: Column, k: Column) -> Column:
    """Regress all other variables on variable `k` (Goodnight's sweep operator, 1979)."""
    pivot = matrix[k][k]
    inverse = F.when(
        pivot > _COLLINEARITY_TOLERANCE * F.col("covariance")[k][k], 1 / pivot
    ).otherwise(0.0)

    def sweep_entry(value: Column, i: Column, j: Column) -> Column:
        return (
            F.when((i == k) & (j == k), inverse)
            .when(i == k, -value * inverse)
            .when(j == k, value * inverse)
            .otherwise(value - matrix[i][k] * matrix[k][j] * inverse)
        )

    return F.transform(
        matrix,
        lambda row, i: F.transform(row, lambda value, j: sweep_entry(value, i, j)),
    )
