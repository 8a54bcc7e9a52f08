"""Ingest jobs: raw daily responses, intraday feed bodies, manifests, fetch, archive and CSV.

Each job takes the folder holding the landed tables.  Durable outputs go below
the job root of the session (see `gridcast.session`); reruns replace them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.timeparse import parse_local_ts
from gridcast.operators.series import daily_series
from gridcast.sources import payloads as P
from gridcast.sources import service
from gridcast.sources.catalog import replace_table, source_key, upsert_latest
from gridcast.sources.csv_files import export_series_csv, read_series_csv
from gridcast.sources.tables import read_table
from gridcast.session import work_path

# Calendar years requested from the daily service.
DAILY_FIRST_YEAR, DAILY_LAST_YEAR = 2019, 2021
# Half-open period of days requested from the intraday feeds.
FEED_START, FEED_END = dt.date(2021, 11, 24), dt.date(2021, 12, 1)


# --- daily service responses ------------------------------------------------------

def parse_daily_payloads(payloads: DataFrame, points_path: str, quarantine_path: str) -> DataFrame:
    """Parse responses, write points and quarantined responses (replacing), return the points."""
    spark = payloads.sparkSession
    classified = P.classify_daily_payloads(payloads).checkpoint()
    P.daily_points(classified).write.mode("overwrite").parquet(points_path)
    P.daily_quarantine(classified).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(points_path)


def daily_payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Dated demand points of the first series of every good response; failures quarantined."""
    return parse_daily_payloads(read_table(spark, folder, "daily_payloads"),
                                work_path(spark, "tables", "daily_points"),
                                work_path(spark, "tables", "daily_payload_quarantine"))


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every response that yields no point, with the first failed check as reason."""
    return P.daily_quarantine(P.classify_daily_payloads(read_table(spark, folder, "daily_payloads")))


def merge_daily_points(points: DataFrame, path: str) -> DataFrame:
    """Upsert points into the persistent daily series table: the latest fetch of each date wins.

    NULL values never erase a value and dates absent from a later fetch keep
    their earlier value.  The table is partitioned by month.
    """
    rows = (points.where(F.col("value").isNotNull() & F.col("times").isNotNull())
            .withColumn("month", F.date_format("times", "yyyy-MM")))
    table = upsert_latest(rows, path, ["feeder_id", "times"], ["fetched_at", "payload_id"], ["value", "month"],
                          "month")
    return table.select("feeder_id", "times", "value", "payload_id")


def daily_series_upsert(spark: SparkSession, folder: str) -> DataFrame:
    points = P.daily_points(P.classify_daily_payloads(read_table(spark, folder, "daily_payloads")))
    return merge_daily_points(points, work_path(spark, "tables", "daily_series_from_payloads", source_key(folder)))


def archive_raw_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Archive every non-null body unchanged, partitioned by UTC fetch date; a rerun replaces the archive."""
    fetched_on = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    rows = payloads.where(F.col("body").isNotNull()).select(
        "payload_id", "feeder_id", fetched_on.alias("fetched_on"), "http_status", "body")
    (rows.repartitionByRange("fetched_on", "payload_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("fetched_on").parquet(path))
    return payloads.sparkSession.read.parquet(path).select(
        "payload_id", "feeder_id", "fetched_on", "http_status", "body")


def raw_payload_archive(spark: SparkSession, folder: str) -> DataFrame:
    return archive_raw_payloads(read_table(spark, folder, "daily_payloads"),
                                work_path(spark, "archive", "daily_payloads", source_key(folder)))


# --- manifests and fetch ------------------------------------------------------------

def daily_request_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return service.daily_request_manifest(read_table(spark, folder, "feeders"), DAILY_FIRST_YEAR, DAILY_LAST_YEAR)


def feed_request_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return service.feed_request_manifest(read_table(spark, folder, "feeders"), FEED_START, FEED_END)


def fetch_daily_payloads(spark: SparkSession, folder: str, timeout: float = 5.0) -> DataFrame:
    """Fetch all daily and intraday requests in parallel and land each response once."""
    feeders = read_table(spark, folder, "feeders")
    daily = service.daily_request_manifest(feeders, DAILY_FIRST_YEAR, DAILY_LAST_YEAR) \
        .select("feeder_id", F.lit("daily").alias("service"), "request_url")
    feeds = service.feed_request_manifest(feeders, FEED_START, FEED_END) \
        .select("feeder_id", F.concat(F.lit("feed_"), F.col("feed")).alias("service"), "request_url")
    requests = daily.unionByName(feeds)
    n_tasks = max(spark.sparkContext.defaultParallelism, 1)
    responses = service.fetch(requests, n_tasks, timeout=timeout)
    return service.land_responses(responses, work_path(spark, "landing", "fetched_responses"))


# --- intraday feed bodies -------------------------------------------------------------

def feed_body_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Records of usable JSONP bodies, header records dropped; written as a table."""
    records = P.feed_records(read_table(spark, folder, "feed_bodies"))
    path = work_path(spark, "tables", "feed_records")
    records.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_body_ingest_skip_first(spark: SparkSession, folder: str) -> DataFrame:
    """Records under the legacy parsing rule: each body's first record is always dropped."""
    return P.feed_records(read_table(spark, folder, "feed_bodies"), skip_first=True)


def deduped_feed_records(spark: SparkSession, folder: str) -> DataFrame:
    records = P.feed_records(read_table(spark, folder, "feed_bodies"))
    return records.select("feeder_id", "feed", "ts", "pro", "pre", "dem").distinct()


def feed_records_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """All days' records per feed appended, whole-record duplicates removed."""
    return deduped_feed_records(spark, folder)


def feed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Planned and actual records paired on feeder and valid local time text."""
    rec = deduped_feed_records(spark, folder).where(parse_local_ts("ts").isNotNull())
    planned = rec.where(F.col("feed") == "planned").select("feeder_id", "ts", "pro", "pre")
    actual = rec.where(F.col("feed") == "actual").select("feeder_id", "ts", "dem")
    return planned.join(actual, ["feeder_id", "ts"]).select(
        "feeder_id", "ts", parse_local_ts("ts").alias("ts_local"), "pro", "pre", "dem")


# --- CSV and named tables ---------------------------------------------------------------

def csv_series_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export D as `times,values` CSV per feeder (replacing) and read it back under a schema."""
    path = work_path(spark, "exports", "daily_series_csv")
    export_series_csv(daily_series(spark, folder), path)
    return read_series_csv(spark, path)


def csv_series_import(spark: SparkSession, folder: str) -> DataFrame:
    """Write D as CSV files per feeder, then read them with the explicit schema."""
    path = work_path(spark, "exports", "daily_series_csv_import")
    export_series_csv(daily_series(spark, folder), path)
    return read_series_csv(spark, path)


SERIES_TABLE = "daily_series"


def series_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load D into a named table (namespace created when absent), replacing it, and scan it."""
    d = daily_series(spark, folder).select("feeder_id", "times", "values")
    return replace_table(d, SERIES_TABLE)
