"""Streams end equal to the batch results after a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.plans import ingest_sql, intraday_sql
from gridcast.sources.tables import read_table
from gridcast.streaming import jobs, landed

from .conftest import table_dir
from .oracle import assert_same_rows


def test_readings_stream_equals_batch(spark):
    assert_same_rows(landed.readings_stream_latest(spark, table_dir("sf0.001")), table_dir("sf0.001"),
                     intraday_sql.READINGS_LATEST_REVISION_SQL)


def test_payload_stream_equals_batch(spark):
    assert_same_rows(landed.daily_payload_stream_upsert(spark, table_dir("sf0.001")), table_dir("sf0.001"),
                     ingest_sql.DAILY_SERIES_UPSERT_SQL)


def test_zone_hourly_stream_equals_batch(spark):
    assert_same_rows(landed.zone_hourly_demand_stream(spark, table_dir("sf0.001")), table_dir("sf0.001"), intraday_sql.ZONE_HOURLY_DEMAND_SQL)


def test_rows_that_arrived_in_one_week_stream(spark, tmp_path):
    readings = read_table(spark, table_dir("sf0.001"), "actual_readings")
    week = readings.where("received_at < timestamp '2021-09-06'")
    week.write.parquet(str(tmp_path / "actual_readings.parquet"))
    found = landed.readings_stream_latest(spark, str(tmp_path))
    assert found.count() == week.where(F.length("ts") == 16).select("feeder_id", "ts").distinct().count() > 0


def test_totals_of_withdrawn_readings_go(spark, tmp_path):
    readings = read_table(spark, table_dir("sf0.001"), "actual_readings")
    row = readings.join(read_table(spark, table_dir("sf0.001"), "feeders").select("feeder_id"), "feeder_id").where(
        "dem > 0 and length(ts) = 16").select(*readings.columns).limit(1).collect()[0].asDict()
    later = row | {"dem": None, "received_at": row["received_at"].replace(year=2022)}
    paths = [str(tmp_path / p) for p in ("landing", "latest", "totals", "quarantine", "checkpoint")]
    counts = []
    for landed_row in (row, later):
        spark.createDataFrame([landed_row], readings.schema).write.mode("append").parquet(paths[0])
        jobs.zone_hourly_stream(spark, paths[0], f"{table_dir('sf0.001')}/feeders.parquet", *paths[1:])
        counts.append(jobs.read_zone_totals(spark, paths[2]).count())
    assert counts == [1, 0]


def test_every_trigger_has_a_file_for_each_core(spark, tmp_path):
    rows = spark.range(4000).select(F.timestamp_seconds("id").alias("at"))
    landing, files = tmp_path / "landing", []
    landed._two_runs(spark, rows, "at", str(landing), 2, files.append)
    cores = spark.sparkContext.defaultParallelism
    assert files == [cores, cores]
    assert len(list(landing.glob("*.parquet"))) == 2 * 2 * cores
