"""Explicit schemas and readers for the landed tables.

Every landed table is read with a declared schema instead of inference, so a
scan never runs a sampling job and column pruning and filter pushdown reach the
Parquet reader.  Tables live as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRID_ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_code", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("parent_zone_id", T.LongType()),
    T.StructField("tz_name", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("active", T.BooleanType()),
])

FEEDERS = T.StructType([
    T.StructField("feeder_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("feeder_code", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("resolution_min", T.IntegerType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
    T.StructField("label", T.StringType()),
])

ACTUAL_READINGS = T.StructType([
    T.StructField("feeder_id", T.LongType()),
    T.StructField("zone_code", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("dem", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

PLANNED_READINGS = T.StructType([
    T.StructField("feeder_id", T.LongType()),
    T.StructField("zone_code", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("pro", T.DoubleType()),
    T.StructField("pre", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

DAILY_VALUES = T.StructType([
    T.StructField("feeder_id", T.LongType()),
    T.StructField("times", T.DateType()),
    T.StructField("values", T.DoubleType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

DAILY_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feeder_id", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FEED_BODIES = T.StructType([
    T.StructField("body_id", T.LongType()),
    T.StructField("feeder_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SERVICE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("answered_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "grid_zones": GRID_ZONES,
    "feeders": FEEDERS,
    "actual_readings": ACTUAL_READINGS,
    "planned_readings": PLANNED_READINGS,
    "daily_values": DAILY_VALUES,
    "daily_payloads": DAILY_PAYLOADS,
    "feed_bodies": FEED_BODIES,
    "service_responses": SERVICE_RESPONSES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
