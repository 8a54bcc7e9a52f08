"""Generic series operators on a hand-computed eight-day series and its odd variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions.timeparse import day_of_week
from gridcast.operators import windows as W
from gridcast.operators.series import ceil_fraction, with_position

DAYS = [dt.date(2021, 6, 1) + dt.timedelta(days=i) for i in range(8)]
VALUES = [10.0, 12.0, 14.0, 20.0, 18.0, 16.0, 22.0, 24.0]
KEYS, TS = ["k"], "ts"


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, ts date, y double")


@pytest.fixture
def series(spark):
    rows = list(zip(["a"] * 8, DAYS, VALUES))
    return frame(spark, rows[::-1]).repartition(3)


def by_time(df, *cols):
    return [tuple(r) for r in df.orderBy(TS).select(*cols).collect()]


def test_day_of_week(series):
    assert [r[0] for r in by_time(series.withColumn("d", day_of_week(TS)), "d")] == [3, 4, 5, 6, 7, 1, 2, 3]


def test_windows_to_one(series):
    out = by_time(W.windows_to_one(series, KEYS, TS, "y", 3), "x", "label")
    assert len(out) == 5
    assert out[0] == ([10.0, 12.0, 14.0], 20.0) and out[-1] == ([18.0, 16.0, 22.0], 24.0)


def test_windows_to_sequence(series):
    out = by_time(W.windows_to_sequence(series, KEYS, TS, "y", 3), "x", "labels")
    assert len(out) == 5 and out[0] == ([10.0, 12.0, 14.0], [12.0, 14.0, 20.0])


def test_inference_windows(series):
    out = by_time(W.inference_windows(series, KEYS, TS, "y", 3), "x")
    assert len(out) == 6 and out[-1] == ([16.0, 22.0, 24.0],)


def test_splits(series):
    p = with_position(series, KEYS, TS)
    assert p.where("pos < 5").count() == 5 and p.where("pos >= 5").count() == 3
    tail = p.select("ts", F.when(F.col("pos") >= F.col("n") - 2, "validate")
                    .when(F.col("pos") >= F.col("n") - 3, "gap").otherwise("train").alias("s"))
    got = dict(tail.groupBy("s").count().collect())
    assert got == {"train": 5, "gap": 1, "validate": 2}
    assert tail.where("s = 'gap'").first()["ts"] == dt.date(2021, 6, 6)
    frac = p.select(F.when(F.col("pos") >= F.col("n") - ceil_fraction(F.col("n"), 3, 10), "eval")
                    .otherwise("train").alias("s"))
    assert dict(frac.groupBy("s").count().collect()) == {"train": 5, "eval": 3}


def test_blocked_mean_equals_plain(spark):
    rows = [("a", dt.datetime(2021, 1, 1) + dt.timedelta(hours=h), float(h % 17)) for h in range(500)]
    rows += [("b", dt.datetime(2021, 1, 1) + dt.timedelta(hours=h), float(h)) for h in range(0, 40, 3)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    plain = df.withColumn("m", W.trailing_mean(KEYS, "t", "v", 6)) \
        .withColumn("m", F.when(W.trailing_count(KEYS, "t", "v", 6) == 6, F.col("m")))
    for block in (6, 11, 64, 1000):
        blocked = W.blocked_trailing_mean(df, KEYS, "t", "v", 6, F.to_date("t"), "m", block)
        a = sorted(tuple(r) for r in plain.collect())
        b = sorted(tuple(r) for r in blocked.select("k", "t", "v", "m").collect())
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x[:3] == y[:3]
            assert (x[3] is None and y[3] is None) or x[3] == pytest.approx(y[3])
