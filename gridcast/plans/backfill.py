"""Backfill of daily series and intraday readings: from a period, or from gaps, to requests and points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timeparse import local_date_of_offset_text, parse_local_ts
from gridcast.operators.readings import latest_readings
from gridcast.plans.ingest import DAILY_FIRST_YEAR, DAILY_LAST_YEAR, FEED_END, FEED_START, merge_daily_points
from gridcast.session import work_path
from gridcast.sources import payloads as P
from gridcast.sources import service
from gridcast.sources.catalog import read_if_exists, source_key
from gridcast.sources.tables import read_table

ANSWERS = ("response_id long, request_url string, answered_at timestamp, http_status int, body string, "
           "usable boolean")


def land_answers(requests: DataFrame, ask: Callable[[DataFrame], DataFrame], path: str,
                 usable: Callable[[], Column] = P.is_usable_daily_answer) -> DataFrame:
    """Ask what has no usable answer yet, append every answer to those landed before, and return all.

    `ask` turns requests into answers, failed ones included.  Answers that were landed before are
    not landed again, so a job that is run twice leaves the same table.
    """
    spark = requests.sparkSession
    landed = read_if_exists(spark, path, ANSWERS)
    if landed is not None:
        requests = requests.join(landed.where("usable").select("request_url"), "request_url", "left_anti")
    answers = ask(requests)
    if landed is not None:
        answers = answers.join(landed.select("response_id"), "response_id", "left_anti")
    answers.withColumn("usable", usable()).write.mode("append").parquet(path)
    return spark.read.schema(ANSWERS).parquet(path)


def answered_points(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Points of the usable answers within the days asked for; of a repeated date, the last one."""
    good = requests.join(answers.where("usable"), "request_url")
    points = (P.classify_daily_payloads(good).where("reason is null")
              .select("feeder_id", "response_id", "answered_at", "start_date", "end_date", F.posexplode("_points"))
              .withColumn("times", local_date_of_offset_text("col.datetime"))
              .where("col.value is not null and times between start_date and end_date"))
    return (points.groupBy("feeder_id", "times", "response_id", "answered_at")
            .agg(F.max_by("col.value", "pos").alias("value")))


def failed_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests without a usable answer, with the status of their last one (null if none came)."""
    last = answers.groupBy("request_url").agg(
        F.max("usable").alias("usable"),
        F.max_by("http_status", F.struct("answered_at", "response_id")).alias("last_status"))
    return (requests.join(last, "request_url", "left").where(~F.coalesce("usable", F.lit(False)))
            .select(*requests.columns, "last_status"))


def backfill_daily_series(requests: DataFrame, ask: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Fetch, land, parse and merge; returns the whole persistent series.

    `requests` needs feeder_id, start_date, end_date and request_url.  Below `root` lie the answers,
    the failed requests (replaced by each run) and the series.
    """
    answers = land_answers(requests, ask, f"{root}/answers")
    failed_requests(requests, answers).write.mode("overwrite").parquet(f"{root}/failed_requests")
    points = answered_points(requests, answers).withColumnsRenamed(
        {"response_id": "payload_id", "answered_at": "fetched_at"})
    return merge_daily_points(points, f"{root}/series").withColumnRenamed("payload_id", "response_id")


def daily_series_backfill_job(spark: SparkSession, folder: str, first_year: int = DAILY_FIRST_YEAR,
                              last_year: int = DAILY_LAST_YEAR) -> DataFrame:
    """Each feeder's daily demand in a period of years, from the recorded answers of the service."""
    requests = service.daily_request_manifest(read_table(spark, folder, "feeders"), first_year, last_year)
    responses = read_table(spark, folder, "service_responses")
    series = backfill_daily_series(requests, lambda asked: service.recorded_answers(asked, responses),
                                   work_path(spark, "backfill", source_key(folder)))
    return series.where(F.year("times").between(first_year, last_year))


def answered_readings(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Demand per (feeder_id, ts) on the days asked for; of a repeated `ts`, the last record."""
    bodies = requests.join(answers.where("usable"), "request_url").withColumnRenamed("response_id", "body_id")
    on_day = parse_local_ts("ts").isNotNull() & (F.substring("ts", 1, 10) == F.col("day"))
    return (P.feed_records(bodies).where(F.col("dem").isNotNull() & on_day)
            .groupBy("feeder_id", "ts").agg(F.max_by("dem", F.struct("body_id", "rec_no")).alias("dem")))


def fill_reading_gaps(readings: DataFrame, requests: DataFrame, ask: Callable[[DataFrame], DataFrame],
                      root: str) -> DataFrame:
    """Current readings, and fetched ones where none arrived: feeder_id, ts, dem and source.

    `requests` needs feeder_id, feed, day and request_url.  Below `root` lie the answers and the
    failed requests (replaced by each run).  A landed reading is never changed.
    """
    answers = land_answers(requests, ask, f"{root}/answers", P.is_usable_feed_answer)
    failed_requests(requests, answers).write.mode("overwrite").parquet(f"{root}/failed_requests")
    landed = (latest_readings(readings, ["dem"]).where("dem is not null")
              .select("feeder_id", "ts", F.col("dem").alias("landed")))
    source = F.when(F.col("landed").isNotNull(), "landed").otherwise("fetched")
    return (landed.join(answered_readings(requests, answers), ["feeder_id", "ts"], "full")
            .select("feeder_id", "ts", F.coalesce("landed", "dem").alias("dem"), source.alias("source")))


def readings_gap_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """A week's measured demand, as complete as the landed readings and the service can make it."""
    requests = service.feed_request_manifest(read_table(spark, folder, "feeders"), FEED_START, FEED_END).where("feed = 'actual'")
    responses = read_table(spark, folder, "service_responses")
    week = (F.col("ts") >= FEED_START.isoformat()) & (F.col("ts") < FEED_END.isoformat())
    return fill_reading_gaps(read_table(spark, folder, "actual_readings").where(week), requests,
                             lambda asked: service.recorded_answers(asked, responses, P.is_usable_feed_answer),
                             work_path(spark, "reading_backfill", source_key(folder)))


def missing_day_requests(payloads: DataFrame) -> DataFrame:
    """One request for each run of days that were asked for before and have no value yet."""
    day = lambda name: F.try_to_date(F.regexp_extract("request_url", name + r"=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")
    periods = (payloads.select("feeder_id", day("start_date").alias("first"), day("end_date").alias("last"))
               .where("first <= last").distinct())
    asked = periods.select("feeder_id", F.explode(F.sequence("first", "last")).alias("times")).distinct()
    known = P.daily_points(P.classify_daily_payloads(payloads)).where("value is not null").select("feeder_id", "times")
    place = F.row_number().over(Window.partitionBy("feeder_id").orderBy("times"))
    runs = (asked.join(known, ["feeder_id", "times"], "left_anti")
            .withColumn("run", F.date_sub("times", place)).groupBy("feeder_id", "run")
            .agg(F.min("times").alias("start_date"), F.max("times").alias("end_date"), F.count("*").alias("n_days")))
    return runs.select("feeder_id", "start_date", "end_date", "n_days", service.daily_request_url().alias("request_url"))


def missing_days_refetch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The requests that fill the gaps of the series parsed from the landed responses."""
    return missing_day_requests(read_table(spark, folder, "daily_payloads"))
