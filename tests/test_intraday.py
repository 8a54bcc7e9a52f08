"""Intraday reading jobs against their reference SQL, and the ridge fit against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.plans import intraday
from gridcast.plans import intraday_sql as S

from .conftest import table_dir
from .oracle import assert_same_rows

CASES = [
    (intraday.readings_exact_dedupe, S.READINGS_EXACT_DEDUPE_SQL),
    (intraday.readings_latest_revision, S.READINGS_LATEST_REVISION_SQL),
    (intraday.readings_quarantine, S.READINGS_QUARANTINE_SQL),
    (intraday.feed_record_counts, S.FEED_RECORD_COUNTS_SQL),
    (intraday.series_quality_report, S.SERIES_QUALITY_REPORT_SQL),
    (intraday.intraday_calendar_features, S.INTRADAY_CALENDAR_FEATURES_SQL),
    (intraday.intraday_to_daily_rollup, S.INTRADAY_TO_DAILY_ROLLUP_SQL),
    (intraday.zone_daily_demand, S.ZONE_DAILY_DEMAND_SQL),
    (intraday.zone_intraday_moving_average, S.ZONE_INTRADAY_MOVING_AVERAGE_SQL),
    (intraday.infer_frequency, S.INFER_FREQUENCY_SQL),
    (intraday.intraday_feature_table, S.INTRADAY_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_intraday_job_matches_sql(spark, folder, job, sql):
    path = table_dir(folder)
    assert_same_rows(job(spark, path), path, sql)


def _numpy_ridge(x, y, reg=0.1):
    mx, my = x.mean(0), y.mean()
    C = np.cov(x.T, bias=True)
    c = ((x - mx) * (y - my)[:, None]).mean(0)
    s = y.std()
    b = np.zeros(x.shape[1])
    if s > 0:
        act = np.diag(C) > 0
        Ca = C[np.ix_(act, act)]
        b[act] = np.linalg.solve(Ca + (reg / s) * np.diag(np.diag(Ca)), c[act])
    return my - mx @ b, b


def test_ridge_matches_closed_form(spark):
    folder = table_dir("sf0.001")
    feats = intraday.training_rows(intraday.intraday_feature_table(spark, folder)).toPandas()
    models = intraday.intraday_ridge_fit(spark, folder).toPandas().set_index("feeder_id")
    assert len(models) > 0
    for fid, g in feats.groupby("feeder_id"):
        if len(g) < 2:
            assert fid not in models.index
            continue
        x = g[["pro_lag1", "pre_lag1", "hour"]].to_numpy(float)
        b0, b = _numpy_ridge(x, g["label"].to_numpy(float))
        m = models.loc[fid]
        assert m["n_train"] == len(g)
        np.testing.assert_allclose([m["intercept"], m["coef_pro_lag1"], m["coef_pre_lag1"], m["coef_hour"]],
                                   [b0, *b], rtol=1e-6, atol=1e-9)


def test_drift_report_scores_later_days_with_models_of_the_earlier_ones(spark):
    folder = table_dir("sf0.001")
    feats = intraday.training_rows(intraday.intraday_feature_table(spark, folder)).toPandas()
    found = {(r.feeder_id, str(r.day)): r for r in intraday.stored_model_drift_report(spark, folder).collect()}
    expected = 0
    for fid, g in feats.groupby("feeder_id"):
        early = g["ts"] < "2021-11-01"
        if early.sum() < 2:
            continue
        x, y = g[["pro_lag1", "pre_lag1", "hour"]].to_numpy(float), g["label"].to_numpy(float)
        b0, b = _numpy_ridge(x[early], y[early])
        error = abs(y - b0 - x @ b)
        for day in sorted({t[:10] for t in g["ts"][~early]}):
            on_day, row = (g["ts"].str[:10] == day).to_numpy(), found[fid, day]
            assert row.n_rows == on_day.sum()
            assert [row.mae, row.train_mae] == pytest.approx([error[on_day].mean(), error[early].mean()])
            expected += 1
    assert len(found) == expected > 0


def test_new_days_update_the_models_without_the_old_readings(spark, tmp_path):
    folder, root = table_dir("sf0.001"), str(tmp_path)
    actual, planned = (spark.read.parquet(f"{folder}/{t}_readings.parquet") for t in ("actual", "planned"))
    cuts = ["", "2021-11-03", "2021-11-04", "2021-11-20", None]
    for since, until in [*zip(cuts, cuts[1:]), ("2021-11-04", "2021-11-20")]:
        # Only the new days are handed over; one step is taken twice.
        new = (F.col("ts") >= since) & (F.col("ts") < (until or "9"))
        intraday.take_in_days(actual.where(new), planned.where(new), root, since, until)
    found = intraday.refreshed_models(spark, root).toPandas().set_index("feeder_id").sort_index()
    whole = intraday.intraday_ridge_fit(spark, folder).toPandas().set_index("feeder_id").sort_index()
    assert len(whole) and (found.index == whole.index).all() and (found["n_train"] == whole["n_train"]).all()
    np.testing.assert_allclose(found[whole.columns], whole, rtol=1e-6, atol=1e-9)


def test_in_sample_scores_follow_the_stored_models(spark):
    folder = table_dir("sf0.001")
    scores = intraday.intraday_ridge_score_in_sample(spark, folder).toPandas()
    models = intraday.intraday_regression_job(spark, folder).toPandas().set_index("feeder_id")
    rows = intraday.training_rows(intraday.intraday_feature_table(spark, folder)).toPandas()
    both = rows[rows["feeder_id"].isin(models.index)].merge(scores, on=["feeder_id", "ts"])
    assert len(both) == len(scores) > 0 and (both["label_x"] == both["label_y"]).all()
    for feeder, g in both.groupby("feeder_id"):
        b0, b = _numpy_ridge(g[["pro_lag1", "pre_lag1", "hour"]].to_numpy(float), g["label_x"].to_numpy(float))
        np.testing.assert_allclose(g["prediction"], b0 + g[["pro_lag1", "pre_lag1", "hour"]].to_numpy(float) @ b, rtol=1e-6)
        np.testing.assert_allclose(models.loc[feeder, "intercept"], b0, rtol=1e-6, atol=1e-6)


def test_model_store_reload_is_exact(spark):
    out = intraday.model_store_reload(spark, table_dir("sf0.001")).toPandas()
    assert len(out) > 0
    assert (out["prediction"] == out["prediction_reloaded"]).all()


def test_next_step_uses_current_inputs(spark):
    folder = table_dir("sf0.001")
    feats = intraday.intraday_feature_table(spark, folder).toPandas()
    models = intraday.intraday_ridge_fit(spark, folder).toPandas().set_index("feeder_id")
    preds = intraday.intraday_ridge_next_step(spark, folder).toPandas()
    merged = preds.merge(feats, on=["feeder_id", "ts", "hour"])
    assert len(merged) == len(preds) > 0
    m = models.loc[merged["feeder_id"]].reset_index(drop=True)
    expect = m["intercept"] + m["coef_pro_lag1"] * merged["pro"] + m["coef_pre_lag1"] * merged["pre"] \
        + m["coef_hour"] * merged["hour"]
    np.testing.assert_allclose(merged["prediction"], expect, rtol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_planned_vs_actual_error_matches_sql(spark, folder):
    path = table_dir(folder)
    assert_same_rows(intraday.planned_vs_actual_error(spark, path), path, S.PLANNED_VS_ACTUAL_ERROR_SQL)


@pytest.mark.parametrize("block_rows", [6, 7, 50, 100000])
def test_zone_moving_average_blocks_equal_plain_window(spark, block_rows):
    folder = table_dir("odd")
    out = intraday.zone_intraday_moving_average(spark, folder, block_rows=block_rows)
    assert_same_rows(out, folder, S.ZONE_INTRADAY_MOVING_AVERAGE_SQL)


def test_pooled_pipeline_matches_closed_form(spark):
    from gridcast.models.pipeline import coefficients, fit_pooled_ridge
    from gridcast.models.ridge import fit_ridge

    train = intraday.training_rows(intraday.intraday_feature_table(spark, table_dir("sf0.001")))
    train = train.withColumn("all", F.lit(1)).cache()
    model = fit_pooled_ridge(train, intraday.RIDGE_FEATURES, "label")
    got = coefficients(model, intraday.RIDGE_FEATURES)
    closed = fit_ridge(train, ["all"], intraday.RIDGE_FEATURES, "label").first()
    for k in ("intercept", "coef_pro_lag1", "coef_pre_lag1", "coef_hour"):
        assert got[k] == pytest.approx(closed[k], rel=1e-4, abs=1e-6)
    out = intraday.intraday_pooled_ridge(spark, table_dir("sf0.001")).first()
    assert out["n_train"] == train.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_daily_forecast_matches_sql(spark, folder):
    path = table_dir(folder)
    assert_same_rows(intraday.zone_daily_forecast(spark, path), path, S.ZONE_DAILY_FORECAST_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_forecast_accuracy_matches_sql(spark, folder):
    path = table_dir(folder)
    assert_same_rows(intraday.zone_forecast_accuracy(spark, path), path, S.ZONE_FORECAST_ACCURACY_SQL)
