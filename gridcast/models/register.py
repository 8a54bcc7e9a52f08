"""A register of trained models: each is stored under its kind and the state of the data it was trained on.

A job asks for the models of its data.  They are trained if the register lacks them and read if it has
them, so evaluating and predicting need no training, and a change of the data, of a parameter or of
the source leads to other models instead of overwriting those that a result still reads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import work_path
from gridcast.sources.catalog import file_exists


def data_state(data: DataFrame) -> str:
    """A digest of a table's rows and columns, whatever order the rows are in."""
    row = F.xxhash64(*[F.col(c) for c in data.columns])
    again = F.xxhash64(F.lit(1), *[F.col(c) for c in data.columns])
    found = data.agg(F.count("*"), F.bit_xor(row), F.sum(row.cast("decimal(20,0)")), F.sum(again.cast("decimal(20,0)"))).first()
    return hashlib.sha256(repr((data.columns, *found)).encode()).hexdigest()[:20]


def models_of(data: DataFrame, kind: str, parameters: object, train: Callable[[], DataFrame]) -> DataFrame:
    """The models of a kind for these training data, trained by `train` unless they are stored.

    `parameters` is anything whose text tells settings apart.  Training that was stopped leaves
    nothing behind that counts as a model.
    """
    spark = data.sparkSession
    settings = hashlib.sha256(repr(parameters).encode()).hexdigest()[:12]
    path = work_path(spark, "models", kind, f"{data_state(data)}-{settings}")
    if not file_exists(spark, f"{path}/_SUCCESS"):
        train().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
