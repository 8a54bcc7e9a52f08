"""The daily demand service as a table: `spark.read.format("daily_demand")`.

    register_daily_demand(spark)
    (spark.read.format("daily_demand").option("feeders", "17,23")
     .option("first_day", "2019-01-01").option("last_day", "2021-12-31").load()
     .where("times >= '2021-06-01' and feeder_id = 17"))

The service is asked for one feeder and calendar year at a time.  Conditions on `times` and
`feeder_id` decide what is asked for, so the read above sends one request, for seven months, and not
six.  Every action asks again; write the result if it is needed twice.  The source is for looking up
named feeders; `gridcast.plans.backfill` fetches all feeders and keeps each answer.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from gridcast.session import ship_package
from gridcast.sources.service import DAILY_URL_PREFIX, parse_document, urllib_transport

URL = DAILY_URL_PREFIX + "{feeder_id}&start_date={start_date}T00:00&end_date={end_date}T22:00&time_trunc=day"
# Requests that one task sends, one after the other.
REQUESTS_PER_TASK = 20
DAY = dt.timedelta(days=1)


@dataclass
class Requests(InputPartition):
    """Feeders with the first and last day to ask for."""

    periods: list[tuple[int, dt.date, dt.date]]


def points_of(body: str, first: dt.date, last: dt.date) -> dict[dt.date, float]:
    """Values of the answer's first series in a period; of a repeated day, the last one that is not null."""
    found = {}
    for series in (parse_document(body).get("included") or [])[:1]:
        for point in series["attributes"]["values"]:
            day = dt.date.fromisoformat(point["datetime"][:10])
            if point["value"] is not None and first <= day <= last:
                found[day] = float(point["value"])
    return found


class DailyDemandReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.feeders = sorted({int(f) for f in options["feeders"].split(",") if f.strip()})
        self.first, self.last = (dt.date.fromisoformat(options[k]) for k in ("first_day", "last_day"))
        self.url = options.get("url", URL)
        self.attempts, self.pause = int(options.get("attempts", 4)), float(options.get("pause", 1.0))

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the feeders and days to ask for; the rest is left to Spark."""
        for f in filters:
            column = getattr(f, "attribute", None)
            if column == ("feeder_id",) and isinstance(f, (EqualTo, In)):
                wanted = f.value if isinstance(f, In) else [f.value]
                self.feeders = [k for k in self.feeders if k in wanted]
            elif column == ("times",) and isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual, LessThan, LessThanOrEqual)):
                if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                    self.first = max(self.first, f.value + DAY * isinstance(f, GreaterThan))
                if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                    self.last = min(self.last, f.value - DAY * isinstance(f, LessThan))
            else:
                yield f

    def partitions(self) -> list[Requests]:
        years = range(self.first.year, self.last.year + 1) if self.first <= self.last else ()
        asked = [(f, max(self.first, dt.date(y, 1, 1)), min(self.last, dt.date(y, 12, 31)))
                 for f in self.feeders for y in years]
        # Spark reads an empty list as a source without partitions, which it reads once, with none.
        return [Requests(asked[k:k + REQUESTS_PER_TASK]) for k in range(0, len(asked), REQUESTS_PER_TASK)] or [Requests([])]

    def read(self, partition: Requests) -> Iterator[tuple[int, dt.date, float]]:
        for feeder, first, last in partition.periods:
            for day, value in self.ask(feeder, first, last).items():
                yield feeder, day, value

    def ask(self, feeder: int, first: dt.date, last: dt.date) -> dict[dt.date, float]:
        """A request that stays without a whole answer fails the task: a gap would look like missing demand."""
        url = self.url.format(feeder_id=feeder, start_date=first, end_date=last)
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause * 2 ** (attempt - 1))
            status, body, problem = urllib_transport(url, 10.0)
            try:
                if status == 200:
                    return points_of(body, first, last)
            except (ValueError, LookupError, TypeError, AttributeError) as cut:
                problem = f"{type(cut).__name__}: {cut}"
        raise RuntimeError(f"no usable answer from {url}: {problem or status}")


class DailyDemand(DataSource):
    """Options: feeders, first_day and last_day; url, attempts and pause (seconds) may be set."""

    @classmethod
    def name(cls) -> str:
        return "daily_demand"

    def schema(self) -> str:
        return "feeder_id long, times date, value double"

    def reader(self, schema) -> DailyDemandReader:
        return DailyDemandReader(dict(self.options))


def register_daily_demand(spark: SparkSession) -> None:
    """Make the source known to a session, and let its conditions reach it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(DailyDemand)
