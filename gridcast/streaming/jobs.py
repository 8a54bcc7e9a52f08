"""Streaming upkeep of the current readings, the daily series and zone-hour totals.

Each job reads newly landed files with Structured Streaming and merges every
micro-batch into partitioned tables with `foreachBatch`:

* The merge is latest-wins per key, so it is idempotent: a micro-batch
  replayed after a failure or restart changes nothing, and the checkpointed
  offsets make every landed file count exactly once.
* Only the partitions (days or months) a micro-batch touches are read and
  rewritten, so the cost of a trigger follows the size of the increment, not
  of the table.
* Nothing is dropped for lateness: the tables themselves are the state, so a
  reading days late still replaces its earlier revision.

Rows that cannot be placed (invalid local time, failed responses) go to a
quarantine folder partitioned by micro-batch id, overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.timeparse import normalized_zone, parse_local_ts
from gridcast.operators import readings as R
from gridcast.plans.ingest import merge_daily_points
from gridcast.sources import payloads as P
from gridcast.sources.catalog import read_if_exists, upsert_latest
from gridcast.sources.tables import ACTUAL_READINGS, DAILY_PAYLOADS, FEEDERS

LATEST_COLUMNS = ["feeder_id", "ts", "ts_local", "dem", "received_at", "batch_id"]


def _run(query_builder, available_now: bool, timeout_s: float | None):
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    if available_now:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise q.exception()
    return q


def _quarantine(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/micro_batch={batch_id}")


def merge_latest_readings(batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert one batch of landed actual readings into the current readings table (by local day)."""
    latest = R.latest_readings(batch, ["dem"]).withColumn("day", F.to_date("ts_local"))
    return upsert_latest(latest, table_path, R.READING_KEYS, R.ARRIVAL_ORDER, ["ts_local", "dem", "day"], "day")


def latest_readings_stream(spark: SparkSession, landing: str, table_path: str, quarantine_path: str,
                           checkpoint: str, files_per_trigger: int = 1, available_now: bool = True,
                           timeout_s: float | None = None):
    """Keep the current revision of every actual reading as landed files arrive."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = batch.where(parse_local_ts("ts").isNull())
        _quarantine(bad.withColumn("reason", F.lit("bad_ts")), quarantine_path, batch_id)
        merge_latest_readings(batch, table_path)
        batch.unpersist()

    src = (spark.readStream.schema(ACTUAL_READINGS).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(landing))
    builder = src.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(builder, available_now, timeout_s)


def daily_payload_stream(spark: SparkSession, landing: str, table_path: str, quarantine_path: str,
                         checkpoint: str, files_per_trigger: int = 1, available_now: bool = True,
                         timeout_s: float | None = None):
    """Keep the daily series table current as raw daily responses arrive."""

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = P.classify_daily_payloads(batch).persist()
        _quarantine(P.daily_quarantine(classified), quarantine_path, batch_id)
        merge_daily_points(P.daily_points(classified), table_path)
        classified.unpersist()

    src = (spark.readStream.schema(DAILY_PAYLOADS).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(landing))
    builder = src.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(builder, available_now, timeout_s)


def zone_hour_totals(latest: DataFrame, feeders: DataFrame) -> DataFrame:
    """MWh and reading counts per (zone, local hour) from current readings with a value."""
    rows = (latest.where(F.col("dem").isNotNull())
            .join(feeders.select("feeder_id", "unit"), "feeder_id"))
    return (rows.groupBy(normalized_zone("zone_code").alias("zone"),
                         F.date_trunc("hour", "ts_local").cast("timestamp_ntz").alias("hour_local"))
            .agg(F.sum(R.energy_mwh()).alias("mwh"), F.count(F.lit(1)).alias("n_readings"))
            .withColumn("day", F.to_date("hour_local")))


def zone_hourly_stream(spark: SparkSession, landing: str, feeders_path: str, readings_path: str, totals_path: str,
                       quarantine_path: str, checkpoint: str, files_per_trigger: int = 1,
                       available_now: bool = True, timeout_s: float | None = None):
    """Hourly zone totals kept equal to the totals of the current readings as readings arrive.

    Each trigger merges its readings into the current readings table (which
    keeps the zone code of the reading), then recomputes the totals of only the
    local days it touched and overwrites those day partitions, so revisions
    replace earlier values instead of adding to them.
    """
    feeders = spark.read.schema(FEEDERS).parquet(feeders_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _quarantine(batch.where(parse_local_ts("ts").isNull()).withColumn("reason", F.lit("bad_ts")),
                    quarantine_path, batch_id)
        latest = R.latest_readings(batch, ["dem", "zone_code"]).withColumn("day", F.to_date("ts_local"))
        table = upsert_latest(latest, readings_path, R.READING_KEYS, R.ARRIVAL_ORDER,
                              ["ts_local", "dem", "zone_code", "day"], "day")
        # One value for each day of the batch, so that the scan reads these days alone.
        touched = [r.day for r in latest.select("day").distinct().collect() if r.day]
        totals = zone_hour_totals(table.where(F.col("day").isin(touched)), feeders)
        # A day whose readings were all withdrawn has no totals; a row without an hour replaces its old ones.
        days = spark.createDataFrame([(day,) for day in touched], "day date")
        totals = days.join(totals, "day", "left").select(*totals.columns).checkpoint(eager=True)
        (totals.repartitionByRange("day", "zone").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(totals_path))
        batch.unpersist()

    src = (spark.readStream.schema(ACTUAL_READINGS).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(landing))
    builder = src.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _run(builder, available_now, timeout_s)


def read_zone_totals(spark: SparkSession, path: str) -> DataFrame:
    """Hourly totals that `zone_hourly_stream` keeps."""
    return spark.read.parquet(path).where("hour_local is not null").select("zone", "hour_local", "mwh", "n_readings")


def read_latest_table(spark: SparkSession, path: str) -> DataFrame | None:
    schema = T.StructType([*ACTUAL_READINGS.fields, T.StructField("ts_local", T.TimestampNTZType()),
                           T.StructField("day", T.DateType())])
    df = read_if_exists(spark, path, schema)
    return None if df is None else df.select(*LATEST_COLUMNS)
