"""Model jobs on the odd tables (NULLs, repeated rows, repeated keys) run and keep their invariants."""

from __future__ import annotations

import dataclasses

import numpy as np
import pytest
from gridcast.plans import intraday

from .conftest import table_dir


@pytest.fixture(scope="module")
def odd():
    return table_dir("odd")


def test_ridge_on_odd_rows(spark, odd):
    models = intraday.intraday_ridge_fit(spark, odd).toPandas()
    assert models["feeder_id"].is_unique
    assert (models["n_train"] >= 2).all()
    assert np.isfinite(models[["intercept", "coef_pro_lag1", "coef_pre_lag1", "coef_hour"]].to_numpy()).all()
