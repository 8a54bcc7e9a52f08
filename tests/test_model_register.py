"""Stored models, the network pooled over all feeders, and the comparison of all models."""

from __future__ import annotations

import dataclasses

import numpy as np
import pytest

from gridcast.models import register


def test_models_are_trained_once_for_each_state_of_the_data(spark):
    trained = []

    def train():
        trained.append(1)
        return spark.range(len(trained))

    data = spark.createDataFrame([(k, k % 3, None if k % 5 else 1.5) for k in range(40)], "a long, b long, c double")
    ask = lambda df, parameters: register.models_of(df, "test_kind", parameters, train)
    first = ask(data, 1)
    assert ask(data.repartition(7), 1).count() == 1 and len(trained) == 1
    for df, parameters in ((data, 2), (data.where("a > 0"), 1), (data.unionByName(data.limit(2)), 1)):
        ask(df, parameters)
    assert len(trained) == 4 and first.count() == 1
