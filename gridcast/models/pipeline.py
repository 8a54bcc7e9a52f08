"""One pooled linear model over all rows with an MLlib pipeline.

This is the single-model shape: features are packed into a vector and an
L2-penalised `LinearRegression` is fitted over every row at once, with MLlib's
distributed optimiser.  The fitted `PipelineModel` is saved (replacing an
earlier save) and can be reloaded for scoring.  Rows with a NULL feature or
label are left out, since the vector assembler rejects NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble_features(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out)


def fit_pooled_ridge(df: DataFrame, features: Sequence[str], label: str, reg: float = 0.1,
                     max_iter: int = 100) -> PipelineModel:
    rows = df.where(F.col(label).isNotNull())
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=reg, elasticNetParam=0.0, maxIter=max_iter, standardization=True)
    return Pipeline(stages=[assemble_features(features), lr]).fit(rows)


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save, replacing any earlier model at `path`, and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def coefficients(model: PipelineModel, features: Sequence[str]) -> dict[str, float]:
    lr = model.stages[-1]
    out = {"intercept": float(lr.intercept)}
    out.update({f"coef_{f}": float(c) for f, c in zip(features, lr.coefficients.toArray())})
    return out
