"""Backfill of daily series from made-up answers, from files, and over the landed tables."""

from __future__ import annotations

import datetime as dt
import json

from gridcast.plans import backfill
from gridcast.sources import service

from .conftest import table_dir

REQUESTS = "feeder_id long, start_date date, end_date date, request_url string"
YEAR = dt.date(2020, 1, 1), dt.date(2020, 12, 31)


def _body(*points):
    """A made-up answer of the daily service."""
    values = [{"value": v, "datetime": f"{d}T00:00:00.000+01:00"} for d, v in points]
    return json.dumps({"included": [{"attributes": {"values": values}}]})


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_answers_are_used_up_to_the_first_usable_one_and_never_landed_twice(spark, tmp_path):
    good = _body(("2020-01-01", 1.0), ("2020-01-01", 2.0), ("2020-01-01", None), ("2021-01-01", 9.0), ("2020-01-03", 3.0))
    at = [dt.datetime(2022, 1, k) for k in range(1, 6)]
    responses = [(5, "a", at[0], 503, None), (4, "a", at[1], 200, good[:-3]), (3, "a", at[2], 200, good),
                 (2, "a", at[3], 200, _body(("2020-01-03", 7.0))), (1, "b", at[0], 200, "<html>"), (9, "b", at[1], 502, None)]
    schema = "response_id long, request_url string, answered_at timestamp, http_status int, body string"
    recorded = spark.createDataFrame(responses, schema)
    requests = spark.createDataFrame([(1, *YEAR, "a"), (2, *YEAR, "b"), (3, *YEAR, "c")], REQUESTS)
    root = str(tmp_path)
    expected = [(1, dt.date(2020, 1, 1), 2.0, 3), (1, dt.date(2020, 1, 3), 3.0, 3)]
    for _ in range(2):
        found = backfill.backfill_daily_series(requests, lambda r: service.recorded_answers(r, recorded), root)
        assert _rows(found) == expected
        landed = spark.read.parquet(f"{root}/answers")
        assert sorted(r.response_id for r in landed.collect()) == [1, 3, 4, 5, 9]
        failed = spark.read.parquet(f"{root}/failed_requests").select("feeder_id", "last_status")
        assert sorted(map(tuple, failed.collect())) == [(2, 502), (3, None)]
    late = spark.createDataFrame([(7, "b", at[4], 200, _body(("2020-02-01", 4.0)))], schema)
    found = backfill.backfill_daily_series(
        requests, lambda r: service.recorded_answers(r, recorded.unionByName(late)), root)
    assert _rows(found) == [*expected, (2, dt.date(2020, 2, 1), 4.0, 7)]


def test_fetched_files_become_points(spark, tmp_path):
    (tmp_path / "good.json").write_text(_body(("2020-05-01", 5.0)))
    (tmp_path / "cut.json").write_text(_body(("2020-05-01", 5.0))[:-4])
    requests = spark.createDataFrame(
        [(1, *YEAR, (tmp_path / "good.json").as_uri()), (2, *YEAR, (tmp_path / "cut.json").as_uri())], REQUESTS)
    ask = lambda r: service.fetched_answers(r, 2, attempts=3, pause=0.01)
    found = backfill.backfill_daily_series(requests, ask, str(tmp_path / "job"))
    assert [r[:3] for r in _rows(found)] == [(1, dt.date(2020, 5, 1), 5.0)]
    assert spark.read.parquet(str(tmp_path / "job" / "answers")).count() == 4


def test_missing_days_are_asked_for_in_whole_runs(spark):
    url = "https://example.invalid/?start_date={}T00:00&end_date={}T22:00"
    rows = [(1, 1, url.format("2020-01-01", "2020-01-06"), 200, _body(("2020-01-03", 1.0), ("2020-01-05", None))),
            (2, 1, url.format("2020-01-05", "2020-01-08"), 503, None), (3, 1, "no dates", 200, None),
            (4, 2, url.format("2020-01-08", "2020-01-01"), 503, None), (5, 2, url.format("2020-02-31", "2020-03-01"), 503, None)]
    payloads = spark.createDataFrame(
        [(i, f, u, dt.datetime(2022, 1, 1), s, b) for i, f, u, s, b in rows],
        "payload_id long, feeder_id long, request_url string, fetched_at timestamp, http_status int, body string")
    found = _rows(backfill.missing_day_requests(payloads).drop("request_url"))
    assert found == [(1, dt.date(2020, 1, 1), dt.date(2020, 1, 2), 2), (1, dt.date(2020, 1, 4), dt.date(2020, 1, 8), 5)]


def test_recorded_service_fills_series(spark):
    folder = table_dir("sf0.001")
    found = backfill.daily_series_backfill_job(spark, folder)
    rows = found.collect()
    assert rows and len({(r.feeder_id, r.times) for r in rows}) == len(rows)
    # Reference, computed plainly on the driver: first whole document of each request.
    answers = {}
    for r in sorted(spark.read.parquet(f"{folder}/service_responses.parquet").collect(), key=lambda r: (r.answered_at, r.response_id)):
        try:
            if r.http_status == 200 and r.request_url not in answers:
                answers[r.request_url] = r.response_id, json.loads(r.body)
        except (TypeError, ValueError):
            pass
    expected = {}
    requests = service.daily_request_manifest(spark.read.parquet(f"{folder}/feeders.parquet"), 2019, 2021)
    for q in requests.collect():
        number, body = answers.get(q.request_url, (None, {}))
        for series in (body.get("included") or [])[:1]:
            for p in series["attributes"]["values"]:
                if p["value"] is not None and p["datetime"][:4] == str(q.year):
                    expected[q.feeder_id, dt.date.fromisoformat(p["datetime"][:10])] = p["value"], number
    assert {(r.feeder_id, r.times): (r.value, r.response_id) for r in rows} == expected


def _feed(*records):
    """A made-up answer of the intraday service."""
    return "cb(" + json.dumps({"rows": list(records)}) + ");"


def test_readings_that_never_arrived_are_fetched(spark, tmp_path):
    at = [dt.datetime(2021, 12, k) for k in range(1, 5)]
    readings = spark.createDataFrame(
        [(1, "2021-11-24 00:00", 1.0, at[0], 1), (1, "2021-11-24 00:00", 2.0, at[1], 1),
         (1, "2021-11-24 01:00", 3.0, at[0], 1), (1, "2021-11-24 01:00", None, at[1], 1), (1, "2021-11-24 1:00", 9.0, at[0], 1)],
        "feeder_id long, ts string, dem double, received_at timestamp, batch_id long")
    body = _feed({"ts": "x", "note": "header"}, {"ts": "2021-11-24 00:00", "dem": 7.0}, {"ts": "2021-11-24 01:00", "dem": 5.0},
                 {"ts": "2021-11-24 01:00", "dem": 4.0}, {"ts": "2021-11-24 02:00", "dem": None}, {"ts": "2021-11-25 00:00", "dem": 8.0})
    recorded = spark.createDataFrame(
        [(1, "a", at[0], 200, body[:-5]), (2, "a", at[1], 200, body), (3, "a", at[2], 200, _feed()), (4, "b", at[0], 500, None)],
        "response_id long, request_url string, answered_at timestamp, http_status int, body string")
    requests = spark.createDataFrame([(1, "actual", "2021-11-24", "a"), (2, "actual", "2021-11-24", "b")],
                                     "feeder_id long, feed string, day string, request_url string")
    ask = lambda r: service.recorded_answers(r, recorded, backfill.P.is_usable_feed_answer)
    for _ in range(2):
        found = backfill.fill_reading_gaps(readings, requests, ask, str(tmp_path))
        assert _rows(found) == [(1, "2021-11-24 00:00", 2.0, "landed"), (1, "2021-11-24 01:00", 4.0, "fetched")]
        assert sorted(r.response_id for r in spark.read.parquet(f"{tmp_path}/answers").collect()) == [1, 2, 4]
        failed = spark.read.parquet(f"{tmp_path}/failed_requests").collect()
        assert [(r.feeder_id, r.last_status) for r in failed] == [(2, 500)]


def test_gap_backfill_keeps_landed_readings_and_adds_new_ones(spark):
    rows = backfill.readings_gap_backfill(spark, table_dir("sf0.001")).collect()
    assert len({(r.feeder_id, r.ts) for r in rows}) == len(rows)
    assert {r.source for r in rows} == {"landed", "fetched"}
    assert all(r.dem is not None and "2021-11-24" <= r.ts < "2021-12-01" for r in rows)
