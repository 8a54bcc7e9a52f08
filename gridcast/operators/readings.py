"""Landed interval readings: validity, current revisions and rollups.

Readings arrive out of order, repeated and revised.  The current revision of a
reading is the row with the latest `received_at`, then the largest `batch_id`,
among rows with a valid local time.  That reduction is a partial aggregate per
(feeder, ts): repeats and revisions of a hot feeder are combined before the
shuffle, and every later step works on at most one row per feeder and interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.timeparse import normalized_zone, parse_local_ts
from gridcast.operators.series import latest_per_key

READING_KEYS = ["feeder_id", "ts"]
ARRIVAL_ORDER = ["received_at", "batch_id"]


def with_local_time(readings: DataFrame) -> DataFrame:
    return readings.withColumn("ts_local", parse_local_ts("ts"))


def latest_readings(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Current revision per (feeder_id, ts) among rows with a valid local time.

    Returns feeder_id, ts, ts_local, the measures, received_at and batch_id.
    The doubled autumn hour shares its `ts` text and so reduces like any other
    revision.  A NULL measure in the latest revision stands.
    """
    valid = with_local_time(readings).where(F.col("ts_local").isNotNull())
    kept = latest_per_key(valid, READING_KEYS, ARRIVAL_ORDER, [*measures, "ts_local"])
    return kept.select("feeder_id", "ts", "ts_local", *measures, "received_at", "batch_id")


def energy_mwh(dem: str = "dem", unit: str = "unit"):
    """Energy in MWh from a reading in the feeder's own unit (kWh or MWh)."""
    return F.when(F.col(unit) == "kWh", F.col(dem) / 1000.0).otherwise(F.col(dem))


def feeder_zones(feeders: DataFrame, grid_zones: DataFrame) -> DataFrame:
    """feeder_id -> zone_code and unit, taking the zone from the zone table."""
    return (feeders.select("feeder_id", "zone_id", "unit")
            .join(grid_zones.select("zone_id", "zone_code"), "zone_id")
            .select("feeder_id", "zone_code", "unit"))


def quarantine_reasons(readings: DataFrame, feeders: DataFrame, source: str) -> DataFrame:
    """Rows that cannot be placed in a series: unknown feeder first, else a bad local time."""
    known = feeders.select("feeder_id", F.lit(True).alias("_known")).distinct()
    tagged = readings.join(known, "feeder_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_feeder")
              .when(parse_local_ts("ts").isNull(), "bad_ts"))
    return (tagged.select(F.lit(source).alias("source"), "feeder_id", "ts", "received_at", "batch_id",
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def delivery_counts(readings: DataFrame, feed: str) -> DataFrame:
    """Per normalised zone: raw rows, distinct whole rows, distinct valid keys and feeders.

    Whole rows are first reduced to distinct rows with their multiplicity, so the
    later counts work on the reduced rows.
    """
    cols = readings.columns
    distinct_rows = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    z = distinct_rows.select("*", normalized_zone("zone_code").alias("zone"),
                             parse_local_ts("ts").isNotNull().alias("_valid"))
    return z.groupBy("zone").agg(
        F.sum("_c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct(F.when(F.col("_valid"), F.col("feeder_id")), F.col("ts")).alias("n_keys"),
        F.count_distinct("feeder_id").alias("n_feeders"),
    ).select(F.lit(feed).alias("feed"), "zone", "n_rows", "n_distinct", "n_keys", "n_feeders")


def quality_report(readings: DataFrame) -> DataFrame:
    """Per feeder: repeats, revisions, bad local times, NULL measures and the valid span."""
    cols = readings.columns
    distinct_rows = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_key = distinct_rows.groupBy("feeder_id", "ts").agg(
        F.sum("_c").alias("_c"),
        F.count(F.lit(1)).alias("_rows"),
        (F.count_distinct("dem") + F.max(F.col("dem").isNull().cast("int"))).alias("_dems"),
        F.sum(F.when(F.col("dem").isNull(), F.col("_c")).otherwise(0)).alias("_null_dem"),
    ).withColumn("ts_local", parse_local_ts("ts"))
    valid = F.col("ts_local").isNotNull()
    return per_key.groupBy("feeder_id").agg(
        F.sum("_c").alias("n_rows"),
        F.sum("_rows").alias("n_distinct"),
        F.sum(F.when(~valid, F.col("_c")).otherwise(0)).alias("n_invalid_ts"),
        F.sum("_null_dem").alias("n_null_dem"),
        F.count(F.when(valid, F.lit(1))).alias("n_keys"),
        F.count(F.when(valid & (F.col("_dems") > 1), F.lit(1))).alias("n_revised_keys"),
        F.min("ts_local").alias("first_local"),
        F.max("ts_local").alias("last_local"),
    )
