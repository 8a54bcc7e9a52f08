"""Daily-series jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from gridcast.plans import daily
from gridcast.plans import daily_sql as S

from .conftest import table_dir
from .oracle import assert_same_rows

CASES = [
    (daily.scaled_daily_series, S.SCALED_DAILY_SERIES_SQL),
    (daily.split_at_count, S.SPLIT_AT_COUNT_SQL),
    (daily.split_tail, S.SPLIT_TAIL_SQL),
    (daily.split_fraction, S.SPLIT_FRACTION_SQL),
    (daily.date_range_select, S.DATE_RANGE_SELECT_SQL),
    (daily.drop_warmup_rows, S.DROP_WARMUP_ROWS_SQL),
    (daily.moving_average_forecast, S.MOVING_AVERAGE_FORECAST_SQL),
    (daily.naive_forecast, S.NAIVE_FORECAST_SQL),
    (daily.forecast_error_metrics, S.FORECAST_ERROR_METRICS_SQL),
    (daily.moving_average_backtest, S.MOVING_AVERAGE_BACKTEST_SQL),
    (daily.baseline_report, S.BASELINE_REPORT_SQL),
    (daily.baseline_model_selection, S.BASELINE_MODEL_SELECTION_SQL),
    (daily.holdout_first_predictions, S.HOLDOUT_FIRST_PREDICTIONS_SQL),
    (daily.forecast_cross_holdout, S.FORECAST_CROSS_HOLDOUT_SQL),
    (daily.windows_to_one, S.WINDOWS_TO_ONE_SQL),
    (daily.windows_to_sequence, S.WINDOWS_TO_SEQUENCE_SQL),
    (daily.inference_windows, S.INFERENCE_WINDOWS_SQL),
    (daily.daily_lag_table, S.DAILY_LAG_TABLE_SQL),
    (daily.impute_lags, S.IMPUTE_LAGS_SQL),
    (daily.holdout_lag_features, S.HOLDOUT_LAG_FEATURES_SQL),
    (daily.holdout_lag_features_with_history, S.HOLDOUT_LAG_FEATURES_WITH_HISTORY_SQL),
    (daily.regular_grid_fill, S.REGULAR_GRID_FILL_SQL),
    (daily.classical_decomposition, S.CLASSICAL_DECOMPOSITION_SQL),
    (daily.daily_values_upsert, S.DAILY_VALUES_CURRENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_daily_job_matches_sql(spark, folder, job, sql):
    path = table_dir(folder)
    assert_same_rows(job(spark, path), path, sql)
