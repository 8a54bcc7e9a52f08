"""Streams over landed tables, which are whole snapshots.

A table's rows are landed again in order of arrival, in two parts.  The stream takes in the first
part, stops, and is restarted from its checkpoint for the second.  The final tables are returned.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import work_path
from gridcast.sources.tables import read_table, table_path
from gridcast.streaming import jobs


def _fresh(spark: SparkSession, name: str) -> str:
    return work_path(spark, "stream_runs", f"{name}-{uuid.uuid4().hex[:12]}")


def _two_runs(spark: SparkSession, rows: DataFrame, instant: str, landing: str, triggers: int,
              start_stream: Callable[[int], object]) -> None:
    """Land the rows that arrived first, stream them, land the rest and restart the stream.

    Files hold stretches of arrival time.  Each part is taken in by so many triggers, and each trigger has a file
    for every core, however large the table is; `start_stream` gets that number.  A part without rows lands as
    one empty file.
    """
    files = max(spark.sparkContext.defaultParallelism, 1)
    middle = rows.agg(F.percentile_approx(F.unix_micros(instant), 0.5)).first()[0] or 0
    early = F.coalesce(F.unix_micros(instant) <= middle, F.lit(True))
    for part in (rows.where(early), rows.where(~early)):
        part.repartitionByRange(triggers * files, instant).write.mode("append").parquet(landing)
        start_stream(files)


def readings_stream_latest(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh(spark, "readings")
    landing, table, quarantine, ckpt = (f"{run}/landing", f"{run}/latest", f"{run}/quarantine", f"{run}/_checkpoint")
    rows = read_table(spark, folder, "actual_readings")
    _two_runs(spark, rows, "received_at", landing, 2,
              lambda files: jobs.latest_readings_stream(spark, landing, table, quarantine, ckpt, files_per_trigger=files))
    return jobs.read_latest_table(spark, table)


def daily_payload_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh(spark, "payloads")
    landing, table, quarantine, ckpt = (f"{run}/landing", f"{run}/daily", f"{run}/quarantine", f"{run}/_checkpoint")
    rows = read_table(spark, folder, "daily_payloads")
    _two_runs(spark, rows, "fetched_at", landing, 4,
              lambda files: jobs.daily_payload_stream(spark, landing, table, quarantine, ckpt, files_per_trigger=files))
    return spark.read.parquet(table).select("feeder_id", "times", "value", "payload_id")


def zone_hourly_demand_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = _fresh(spark, "zone_hourly")
    landing, readings, totals, quarantine, ckpt = (f"{run}/landing", f"{run}/latest", f"{run}/totals",
                                                    f"{run}/quarantine", f"{run}/_checkpoint")
    rows = read_table(spark, folder, "actual_readings")
    feeders = table_path(folder, "feeders")
    _two_runs(spark, rows, "received_at", landing, 2,
              lambda files: jobs.zone_hourly_stream(spark, landing, feeders, readings, totals, quarantine, ckpt,
                                                    files_per_trigger=files))
    return jobs.read_zone_totals(spark, totals)
