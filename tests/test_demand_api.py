"""The demand service read as a table, from made-up answers that lie in files."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException

from gridcast.sources import demand_api as api

D = dt.date


@pytest.fixture
def demand(spark, tmp_path):
    """A reader of feeders 1 and 2 from 2019 to 2021, and a function that puts up one answer."""
    api.register_daily_demand(spark)

    def answer(feeder, first, last, *points):
        # Made-up answer: only requests that have a file can be answered.
        values = [{"value": v, "datetime": f"{d}T00:00:00.000+01:00"} for d, v in points]
        (tmp_path / f"{feeder}_{first}_{last}").write_text(json.dumps({"included": [{"attributes": {"values": values}}]}))

    url = tmp_path.as_uri() + "/{feeder_id}_{start_date}_{end_date}"
    table = (spark.read.format("daily_demand").options(feeders="1, 2", first_day="2019-01-01", last_day="2021-12-31",
                                                       url=url, attempts="2", pause="0.01").load())
    return table, answer


def test_conditions_decide_what_is_asked_for(demand):
    table, answer = demand
    answer(2, "2020-12-30", "2020-12-31", ("2020-12-29", 9.0), ("2020-12-30", 1.0), ("2020-12-30", 2.0), ("2020-12-31", None))
    answer(2, "2021-01-01", "2021-01-02", ("2021-01-02", 3.0))
    found = table.where("feeder_id = 2 and times > '2020-12-29' and times <= '2021-01-02' and value > 2.5")
    assert [tuple(r) for r in found.collect()] == [(2, D(2021, 1, 2), 3.0)]
    found = table.where("feeder_id in (2, 7) and times >= '2020-12-30' and times < '2021-01-03'")
    assert sorted(map(tuple, found.collect())) == [(2, D(2020, 12, 30), 2.0), (2, D(2021, 1, 2), 3.0)]
    assert table.where("times < '2019-01-01'").count() == 0


def test_a_request_without_an_answer_fails_the_read(demand):
    table, answer = demand
    answer(1, "2020-05-01", "2020-05-01", ("2020-05-01", 1.0))
    assert table.where("feeder_id = 1 and times = '2020-05-01'").count() == 1
    with pytest.raises(PySparkException, match="no usable answer"):
        table.where("times = '2020-05-01'").collect()


@pytest.mark.parametrize("body", ['{"included": [', '{"included": [{"a": NaN}]}', "[]", '{"included": [{}]}', ""])
def test_only_whole_documents_are_answers(tmp_path, body):
    (tmp_path / "answer").write_text(body)
    reader = api.DailyDemandReader({"feeders": "1", "first_day": "2020-01-01", "last_day": "2020-01-02",
                                    "url": (tmp_path / "answer").as_uri(), "attempts": "1"})
    with pytest.raises(RuntimeError, match="no usable answer"):
        list(reader.read(reader.partitions()[0]))


def test_number_of_requests():
    options = {"feeders": "3,1,2", "first_day": "2015-03-01", "last_day": "2024-12-31"}
    asked = lambda *filters: [p for part in _narrowed(options, filters).partitions() for p in part.periods]
    assert len(asked()) == 30 and len(_narrowed(options, ()).partitions()) == 2
    assert asked(api.EqualTo(("times",), D(2016, 2, 29)), api.In(("feeder_id",), (2, 9))) == [(2, D(2016, 2, 29), D(2016, 2, 29))]
    assert asked(api.LessThan(("times",), D(2015, 3, 1))) == []


def _narrowed(options, filters):
    reader = api.DailyDemandReader(options)
    assert list(reader.pushFilters(list(filters))) == []
    return reader
