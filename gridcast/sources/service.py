"""Request manifests for the demand services and a distributed fetcher.

Manifests are generated with `sequence` + `explode` per feeder, so they grow
with the feeder table on the executors.  The fetcher spreads requests over
tasks with `mapInPandas`; each task opens its own connections and returns one
row per request with status, body and error text.  The result should be
landed once (see `land_responses`) so later actions never refetch.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.session import ship_package
from gridcast.sources.payloads import is_usable_daily_answer

# URL of the daily demand service; area, start and end date are filled in.
DAILY_URL_PREFIX = "https://energy-data.example.invalid/api/v2/demand/daily?area="
# URL of the intraday feeds; feed, feeder code and day are filled in.
FEED_URL_PREFIX = "https://grid-live.example.invalid/rest/"
FEEDS = ("planned", "actual")


def daily_request_url() -> Column:
    """URL that asks for a feeder's days from start_date to end_date, both included."""
    return F.concat(F.lit(DAILY_URL_PREFIX), F.col("feeder_id").cast("string"),
                    F.lit("&start_date="), F.date_format("start_date", "yyyy-MM-dd"), F.lit("T00:00&end_date="),
                    F.date_format("end_date", "yyyy-MM-dd"), F.lit("T22:00&time_trunc=day"))


def daily_request_manifest(feeders: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """One request per feeder and calendar year its service life touches (end date included)."""
    if last_year < first_year:
        years = F.array().cast("array<int>")
    else:
        years = F.sequence(F.lit(first_year), F.lit(last_year))
    rows = feeders.select("feeder_id", "commissioned_on", "retired_on", F.explode(years).alias("year"))
    rows = rows.select("*", F.make_date("year", F.lit(1), F.lit(1)).alias("start_date"),
                       F.make_date("year", F.lit(12), F.lit(31)).alias("end_date"))
    rows = rows.where((F.col("end_date") >= F.col("commissioned_on"))
                      & (F.col("retired_on").isNull() | (F.col("start_date") <= F.col("retired_on"))))
    return rows.select("feeder_id", F.col("year").cast("int"), "start_date", "end_date",
                       daily_request_url().alias("request_url"))


def feed_request_manifest(feeders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One request per feeder, day in [start, end) and feed; empty when end is not after start."""
    if end <= start:
        days = F.array().cast("array<date>")
    else:
        days = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    rows = (feeders.select("feeder_id", "feeder_code", F.explode(days).alias("d"))
            .select("*", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed")))
    day = F.date_format("d", "yyyy-MM-dd")
    url = F.concat(F.lit(FEED_URL_PREFIX), F.col("feed"), F.lit("?feeder="), F.col("feeder_code"),
                   F.lit("&day="), day)
    return rows.select("feeder_id", "feed", day.alias("day"), url.alias("request_url"))


RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])


def urllib_transport(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """GET one URL: (status, body text, error text)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
        return int(e.code), body, str(e)
    except Exception as e:  # network, DNS or protocol failure: keep the request with its error
        return None, None, f"{type(e).__name__}: {e}"


def fetch(requests: DataFrame, n_tasks: int, timeout: float = 10.0,
          transport: Callable[[str, float], tuple] = urllib_transport, attempts: int = 1,
          usable: Callable[[int | None, str | None], bool] = lambda status, body: status == 200,
          pause: float = 1.0) -> DataFrame:
    """Fetch every `request_url`, spread over `n_tasks` tasks; one response row per attempt.

    A request is repeated up to `attempts` times until its response is usable, after a pause that
    doubles each time.  Each response leaves the worker before the next request.
    """

    def run(batches):
        for pdf in batches:
            for url in pdf["request_url"]:
                for attempt in range(attempts):
                    if attempt:
                        time.sleep(pause * 2 ** (attempt - 1))
                    status, body, err = transport(url, timeout)
                    frame = pd.DataFrame([(url, status, body, err, pd.Timestamp.now(tz="UTC"))],
                                         columns=RESPONSE_SCHEMA.fieldNames())
                    frame["http_status"] = frame["http_status"].astype("Int32")
                    yield frame
                    if usable(status, body):
                        break

    ship_package(requests.sparkSession)
    urls = requests.select("request_url").distinct()
    responses = urls.repartition(n_tasks, "request_url").mapInPandas(run, RESPONSE_SCHEMA)
    return requests.join(responses, "request_url")


def land_responses(responses: DataFrame, path: str) -> DataFrame:
    """Write fetched responses once and return them as read back, so nothing refetches."""
    responses.write.mode("overwrite").parquet(path)
    return responses.sparkSession.read.parquet(path)


def parse_document(text: str | None) -> object:
    """The value of a whole JSON document; a ValueError for anything else, `NaN` and `Infinity` included."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is no JSON")

    return json.loads(text or "", parse_constant=refuse)


def _is_document(status: int | None, body: str | None) -> bool:
    try:
        return status == 200 and parse_document(body) is not None
    except ValueError:
        return False


def fetched_answers(requests: DataFrame, n_tasks: int, attempts: int = 4,
                    usable: Callable[[int | None, str | None], bool] = _is_document, **options) -> DataFrame:
    """Answers of a service over the network: response_id, request_url, answered_at, http_status, body."""
    responses = fetch(requests.select("request_url").distinct(), n_tasks, attempts=attempts, usable=usable, **options)
    return responses.select(F.xxhash64("request_url", "fetched_at").alias("response_id"), "request_url",
                            F.col("fetched_at").alias("answered_at"), "http_status", "body")


def recorded_answers(requests: DataFrame, responses: DataFrame,
                     usable: Callable[[], Column] = is_usable_daily_answer) -> DataFrame:
    """The same from recorded responses: a request's rows in time order, up to the first usable one."""
    before = (Window.partitionBy("request_url").orderBy("answered_at", "response_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    asked = responses.join(requests.select("request_url").distinct(), "request_url", "left_semi")
    return (asked.withColumn("_done", F.coalesce(F.max(usable()).over(before), F.lit(False)))
            .where(~F.col("_done")).select("response_id", "request_url", "answered_at", "http_status", "body"))
