"""Physical plans of the DataFrame jobs: no row-at-a-time Python, no unpartitioned window, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from gridcast.plans import daily, ingest, intraday

from .conftest import table_dir

JOBS = [
    daily.moving_average_backtest, daily.baseline_report, daily.forecast_cross_holdout, daily.impute_lags,
    daily.classical_decomposition, intraday.zone_daily_demand, intraday.zone_intraday_moving_average,
    intraday.intraday_feature_table, intraday.series_quality_report, intraday.infer_frequency,
    ingest.payload_quarantine, ingest.feed_join,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, job):
    text = plan_text(job(spark, table_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", text):
        assert spec.strip(), "window without a partition key"
    for schema in re.findall(r"ReadSchema: struct<(.*?)>\n", text):
        assert "body" not in schema or job in (ingest.payload_quarantine, ingest.feed_join)


def test_zone_scan_reads_only_needed_columns(spark):
    text = plan_text(intraday.zone_daily_demand(spark, table_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>\n", text)
    feeders = [s for s in schemas if "unit" in s]
    assert feeders and all("label" not in s and "feeder_code" not in s for s in feeders)
    readings = [s for s in schemas if "received_at" in s]
    assert readings and all("zone_code" not in s for s in readings)
