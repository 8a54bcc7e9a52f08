"""Ingest jobs against reference SQL, plus hand-made bodies for the parsing rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.plans import daily_sql, ingest
from gridcast.plans import ingest_sql as S
from gridcast.sources import payloads as P
from gridcast.sources.tables import DAILY_PAYLOADS, FEED_BODIES

from .conftest import table_dir
from .oracle import assert_same_rows

CASES = [
    (ingest.daily_payload_ingest, S.DAILY_PAYLOAD_INGEST_SQL),
    (ingest.payload_quarantine, S.PAYLOAD_QUARANTINE_SQL),
    (ingest.daily_series_upsert, S.DAILY_SERIES_UPSERT_SQL),
    (ingest.raw_payload_archive, S.RAW_PAYLOAD_ARCHIVE_SQL),
    (ingest.daily_request_manifest, S.DAILY_REQUEST_MANIFEST_SQL),
    (ingest.feed_request_manifest, S.FEED_REQUEST_MANIFEST_SQL),
    (ingest.feed_body_ingest, S.FEED_BODY_INGEST_SQL),
    (ingest.feed_body_ingest_skip_first, S.FEED_BODY_INGEST_SKIP_FIRST_SQL),
    (ingest.feed_records_dedupe, S.FEED_RECORDS_DEDUPE_SQL),
    (ingest.feed_join, S.FEED_JOIN_SQL),
    (ingest.csv_series_export, daily_sql.DAILY_SERIES_SQL),
    (ingest.csv_series_import, daily_sql.DAILY_SERIES_SQL),
    (ingest.series_table_load, daily_sql.DAILY_SERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_job_matches_sql(spark, folder, job, sql):
    path = table_dir(folder)
    assert_same_rows(job(spark, path), path, sql)


def _payloads(spark, bodies):
    ts = dt.datetime(2021, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(i, 7, "u", ts, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, DAILY_PAYLOADS)


def test_daily_payload_rules(spark):
    # Made-up service responses covering each quarantine reason.
    good = ('{"included": [{"type": "Load", "id": "1", "attributes": {"values": ['
            '{"value": 700000, "percentage": 1, "datetime": "2021-06-01T00:00:00.000+02:00"},'
            '{"value": null, "percentage": 1, "datetime": "2021-10-31T00:00:00.000+01:00"},'
            '{"value": 5, "percentage": 1, "datetime": null}]}},'
            '{"attributes": {"values": [{"value": 1, "datetime": "2021-06-02T00:00:00.000+02:00"}]}}]}')
    bodies = [(200, good), (503, good), (200, None), (200, good[:-3]), (200, good + " trailing"),
              (200, "<html>oops</html>"), (200, '{"included": []}'), (200, '{"data": {}}'),
              (200, '{"included": [{"attributes": {"values": [{"value": 1, "datetime": null}]}}]}')]
    classified = P.classify_daily_payloads(_payloads(spark, bodies))
    reasons = dict(classified.select("payload_id", "reason").collect())
    assert reasons == {0: None, 1: "http_error", 2: "null_body", 3: "malformed", 4: "malformed",
                       5: "malformed", 6: "no_series", 7: "no_series", 8: "no_values"}
    pts = sorted(P.daily_points(classified).select("times", "value").collect())
    assert pts == [(dt.date(2021, 6, 1), 700000.0), (dt.date(2021, 10, 31), None)]


def test_feed_body_rules(spark):
    # Made-up JSONP bodies: header record, null measure, truncation and a missing wrapper.
    ts = dt.datetime(2021, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    good = 'cb._1({"rows":[{"ts":"2021-06-01 00:00","note":"header"},{"ts":"2021-06-01 00:00","pro":1,"pre":null},' \
           '{"ts":"2021-06-01 00:10","pro":3,"pre":4,"dem":9}]});'
    rows = [(1, 7, "planned", "2021-06-01", ts, 200, good),
            (2, 7, "planned", "2021-06-01", ts, 200, good[:-10]),
            (3, 7, "actual", "2021-06-01", ts, 200, '{"rows":[]}'),
            (4, 7, "actual", "2021-06-01", ts, 500, good),
            (5, 7, "actual", "2021-06-01", ts, 200, 'cb({"rows":[{"ts":"x","dem":null}]});')]
    bodies = spark.createDataFrame(rows, FEED_BODIES)
    rec = sorted(tuple(r) for r in P.feed_records(bodies).drop("feeder_id", "day").collect())
    assert rec == [(1, "planned", 1, "2021-06-01 00:00", 1.0, None, None),
                   (1, "planned", 2, "2021-06-01 00:10", 3.0, 4.0, None),
                   (5, "actual", 0, "x", None, None, None)]
    skip = sorted(tuple(r) for r in P.feed_records(bodies, skip_first=True).drop("feeder_id", "day").collect())
    assert skip == [(1, "planned", 1, "2021-06-01 00:00", 1.0, None, None),
                    (1, "planned", 2, "2021-06-01 00:10", 3.0, 4.0, 9.0)]


def test_empty_feed_manifest(spark):
    from gridcast.sources import service
    feeders = spark.read.schema(ingest.read_table.__globals__["FEEDERS"]) \
        .parquet(table_dir("sf0.001") + "/feeders.parquet")
    assert service.feed_request_manifest(feeders, dt.date(2021, 12, 1), dt.date(2021, 11, 24)).count() == 0
    assert service.daily_request_manifest(feeders, 2022, 2021).count() == 0


def test_fetch_lands_file_urls(spark, tmp_path):
    from gridcast.sources import service
    page = tmp_path / "a.json"
    page.write_text('{"included": []}')
    reqs = spark.createDataFrame([(1, f"file://{page}"), (2, f"file://{tmp_path}/missing.json")],
                                 "feeder_id long, request_url string")
    out = service.land_responses(service.fetch(reqs, 2), str(tmp_path / "landed"))
    got = {r.feeder_id: (r.body, r.error is None) for r in out.collect()}
    assert got[1] == ('{"included": []}', True)
    assert got[2][0] is None and got[2][1] is False
    assert out.where(F.col("fetched_at").isNull()).count() == 0


def test_only_whole_documents_and_exact_times_are_read(spark):
    from gridcast.functions.timeparse import normalized_zone, parse_local_ts
    from gridcast.sources.payloads import is_single_json_document

    # Made-up bodies: one good, the others with text after the document, single quotes or a missing end.
    bodies = ['{"a": [1]} ', '{"a": 1}]', '{"a": 1}] junk', '{"a": 1} {"b": 2}', "{'a': 1}", '{"a": 1', "", "<html>", '{"a": 1}, 2']
    good = spark.createDataFrame([(b,) for b in bodies], "b string").select(is_single_json_document(F.col("b"))).collect()
    assert [r[0] for r in good] == [True] + [False] * 8
    row = spark.createDataFrame([("2021-10-01 10:00\n", "\tz1 \n")], "t string, z string").select(
        parse_local_ts("t"), normalized_zone("z")).first()
    assert tuple(row) == (None, "Z1")


def test_numbers_that_json_lacks_are_malformed(spark):
    texts = ['{"a": NaN}', '{"a": Infinity}', '{"a": -INF}', '{"a": 1.5e3}', '["NaN"]']
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, body string")
    found = {r.k for r in rows.where(P.is_single_json_document(F.col("body"))).collect()}
    assert found == {3, 4}
