"""Per-group linear regression for groups that share a design matrix."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11


def fit_per_group(
    observations_df: DataFrame,
    design_df: DataFrame,
    group_col: str,
    target_col: str,
    *penalty_settings: Sequence[float],
) -> DataFrame:
    """Fit one linear model per group and penalty `setting`.

    Returns the number of `rows` used, the target mean (`level`), the `intercept` and the `slopes`.

    `design_df` has one `features` array per `hour`, and each group must have one observation for
    each of those hours. All groups then share the feature covariance matrix, so that small matrix
    is inverted once per setting and each fit is a single aggregation. A setting gives each feature
    a ridge penalty as a multiple of its variance; 0 means no penalty. The coefficients are null if
    the solution is not unique.
    """
    num_features = len(penalty_settings[0])
    covariance = _covariance_matrix(design_df, num_features)
    moments_df = (
        observations_df.join(design_df, "hour", "left")
        .groupBy(group_col)
        .agg(
            count("features").alias("rows"),
            expr(f"avg({target_col}) FILTER (WHERE features IS NOT NULL) AS level"),
            expr(
                f"{_array_sql(f'avg(features[{i}])' for i in range(num_features))} AS means"
            ),
            *(
                expr(f"covar_pop(features[{i}], {target_col}) AS c{i}")
                for i in range(num_features)
            ),
        )
    )

    def build_slopes_sql(penalties: Sequence[float]) -> str:
        inverse = _penalised_inverse(covariance, np.asarray(penalties, float))
        if inverse is None:
            return "CAST(NULL AS array<double>)"
        return _array_sql(
            " + ".join(f"{weight!r}D * c{i}" for i, weight in enumerate(row))
            for row in inverse.tolist()
        )

    fits_sql = f"posexplode({_array_sql(map(build_slopes_sql, penalty_settings))}) AS (setting, slopes)"
    intercept = (col("level") - dot("slopes", "means")).alias("intercept")
    fitted_df = moments_df.selectExpr("*", fits_sql)
    return fitted_df.select(group_col, "setting", "rows", "level", intercept, "slopes")


def dot(left: str, right: str) -> Column:
    """Return the dot product of two array columns, given by name."""
    products = f"zip_with({left}, {right}, (a, b) -> a * b)"
    return expr(f"aggregate({products}, 0D, (total, term) -> total + term)")


def _array_sql(expressions) -> str:
    return f"array({', '.join(expressions)})"


def _covariance_matrix(design_df: DataFrame, num_features: int) -> np.ndarray:
    entries_df = (
        design_df.selectExpr("features", "posexplode(features) AS (i, x)")
        .selectExpr("i", "x", "posexplode(features) AS (j, y)")
        .groupBy("i", "j")
        .agg(expr("if(min(x) < max(x) AND min(y) < max(y), covar_pop(x, y), 0D)"))
    )
    covariance = np.zeros((num_features, num_features))
    for i, j, value in entries_df.collect():
        covariance[i, j] = value
    return covariance


def _penalised_inverse(
    covariance: np.ndarray, penalties: np.ndarray
) -> np.ndarray | None:
    """Invert the penalised covariance matrix. A penalised constant feature gets slope 0."""
    has_variance = covariance.diagonal() > 0
    std_devs = np.sqrt(np.where(has_variance, covariance.diagonal(), 1.0))
    scale = np.outer(std_devs, std_devs)
    correlation = covariance / scale + np.diag(penalties)
    if np.linalg.eigvalsh(correlation).min() < _RANK_TOLERANCE:
        return None
    return np.linalg.inv(correlation) / scale * np.outer(has_variance, has_variance)
