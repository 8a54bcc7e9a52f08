"""Per-series L2-regularised linear regression from moments that Spark sums.

The small linear solve runs over the table of moments, one row per series, in
Arrow batches.

The penalty follows the standardised form: with population covariance matrix
C, covariance vector c and label deviation s, the coefficients solve
(C + (reg / s) * diag(C)) b = c; a feature with zero variance gets 0 and the
intercept is mean(y) - mean(x).b.  With s = 0 every coefficient is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.models.moments import moment_arrays, moments
from gridcast.session import ship_package


def solve_ridge(means: np.ndarray, cov: np.ndarray, reg: float) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and coefficients of all series at once; the label is the last column of the moments."""
    deviation = np.sqrt(cov[:, -1, -1])[:, None]
    right, cov = cov[:, :-1, -1], cov[:, :-1, :-1]
    spread = np.einsum("rii->ri", cov)
    active = (spread > 0) & (deviation > 0)
    # An inactive feature gets the equation b = 0.
    cov = np.where(active[:, :, None] & active[:, None, :], cov, 0.0)
    added = np.where(active, spread * reg / np.where(deviation > 0, deviation, 1.0), 1.0)
    right = np.where(active, right, 0.0)
    coefs = np.linalg.solve(cov + added[:, :, None] * np.eye(cov.shape[1]), right[:, :, None])[:, :, 0]
    return means[:, -1] - (means[:, :-1] * coefs).sum(axis=1), coefs


def ridge_from_moments(table: DataFrame, keys: Sequence[str], features: Sequence[str], reg: float = 0.1,
                       min_rows: int = 2) -> DataFrame:
    """Model table: keys, n_train, intercept and `coef_<feature>` per series with at least `min_rows` rows.

    `table` holds the moments of the features and then the label.
    """
    ship_package(table.sparkSession)
    schema = T.StructType([*[table.schema[k] for k in keys], T.StructField("n_train", T.LongType()),
                           T.StructField("intercept", T.DoubleType()),
                           *[T.StructField(f"coef_{f}", T.DoubleType()) for f in features]])

    def solve(batches):
        for batch in batches:
            intercept, coefs = solve_ridge(*moment_arrays(batch, len(features) + 1), reg)
            out = batch[list(keys)].assign(n_train=batch["n"], intercept=intercept)
            yield out.assign(**{f"coef_{f}": coefs[:, i] for i, f in enumerate(features)})

    return table.where(F.col("n") >= min_rows).mapInPandas(solve, schema)


def fit_ridge(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
              reg: float = 0.1, min_rows: int = 2) -> DataFrame:
    """The same from training rows without nulls."""
    return ridge_from_moments(moments(df, keys, [*features, label]), keys, features, reg, min_rows)


def predict_linear(df: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str],
                   inputs: Sequence[str] | None = None, out: str = "prediction") -> DataFrame:
    """Join each row with its series' model and add intercept + coefficients . inputs."""
    inputs = list(inputs or features)
    joined = df.join(models.select(*keys, "intercept", *[f"coef_{f}" for f in features]), list(keys))
    pred = F.col("intercept")
    for f, x in zip(features, inputs):
        pred = pred + F.col(f"coef_{f}") * F.col(x)
    return joined.withColumn(out, pred)
