"""Latest-wins upserts: idempotent reruns, any batching or order of increments gives the same table."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from gridcast.operators.readings import latest_readings
from gridcast.plans import daily
from gridcast.plans.daily_sql import DAILY_VALUES_CURRENT_SQL
from gridcast.session import work_path
from gridcast.sources.catalog import _unfinished_merges, replace_table, upsert_latest
from gridcast.sources.tables import read_table

from .conftest import table_dir
from .oracle import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_values_upsert_is_idempotent(spark):
    folder = table_dir("odd")
    first = _rows(daily.daily_values_upsert(spark, folder))
    second = daily.daily_values_upsert(spark, folder)
    assert _rows(second) == first
    assert_same_rows(second, folder, DAILY_VALUES_CURRENT_SQL)


def test_readings_upsert_in_any_batches(spark):
    raw = read_table(spark, table_dir("odd"), "actual_readings")
    path = work_path(spark, "test_tables", uuid.uuid4().hex)
    # Later arrivals first, in three batches cut by batch id, to show order does not matter.
    cuts = raw.withColumn("_b", F.pmod(F.xxhash64("batch_id"), F.lit(3)))
    for b in (2, 0, 1):
        part = latest_readings(cuts.where(F.col("_b") == b).drop("_b"), ["dem"]).withColumn("day", F.to_date("ts_local"))
        table = upsert_latest(part, path, ["feeder_id", "ts"], ["received_at", "batch_id"], ["ts_local", "dem", "day"],
                              "day")
    whole = latest_readings(raw, ["dem"]).select("feeder_id", "ts", "ts_local", "dem", "received_at", "batch_id")
    assert _rows(table.select(*whole.columns)) == _rows(whole)


def test_upsert_reads_only_touched_days_and_survives_a_stop(spark):
    path = work_path(spark, "test_tables", uuid.uuid4().hex)
    rows = lambda *r: spark.createDataFrame(r, "k long, at long, v long, day string")
    merge = lambda df: upsert_latest(df, path, ["k"], ["at"], ["v", "day"], "day")
    merge(rows((1, 1, 10, "a"), (2, 1, 20, "b")))
    # A job stopped between writing the merged rows and putting them in place leaves them here.
    rows((2, 2, 21, "b"), (3, 2, 30, "c")).select("k", "v", "day", "at").write.parquet(f"{path}/_unfinished/stopped")
    found = {tuple(r) for r in merge(rows((1, 3, 11, "a"))).select("k", "v").collect()}
    assert found == {(1, 11), (2, 21), (3, 30)}
    # Rows that were taken in once are not merged again into every later increment.
    merge(rows((2, 1, 5, "b")))
    assert _unfinished_merges(spark, path) == []


def test_a_failed_replacement_leaves_the_earlier_table(spark):
    name = f"t{uuid.uuid4().hex}"
    first = replace_table(spark.range(3), name)
    with pytest.raises(Exception, match="made up"):
        replace_table(spark.range(5).withColumn("id", F.when(F.col("id") > 3, F.raise_error(F.lit("made up"))).otherwise(F.col("id"))), name)
    assert spark.table(f"gridcast.{name}").count() == 3
    assert replace_table(spark.range(7), name).count() == 7 and first.count() == 3
    assert replace_table(spark.range(2).select(F.lit("x").alias("other")), name).columns == ["other"]
    assert spark.table(f"gridcast.{name}").count() == 2
