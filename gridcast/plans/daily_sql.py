"""Reference SQL (DuckDB dialect) stating what the daily-series jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names.  The tests run them in DuckDB and compare the rows with
the Spark jobs of `gridcast.plans.daily`.
"""

# The daily series D with pos and n.
DAILY_SERIES_CTE = """
WITH d AS (
  SELECT feeder_id, times, "values", load_id FROM (
    SELECT feeder_id, times, "values", load_id,
           row_number() OVER (PARTITION BY feeder_id, times
                              ORDER BY loaded_at DESC, load_id DESC, "values" DESC) AS rn
    FROM daily_values WHERE "values" IS NOT NULL)
  WHERE rn = 1),
dp AS (
  SELECT *, row_number() OVER (PARTITION BY feeder_id ORDER BY times) - 1 AS pos,
         count(*) OVER (PARTITION BY feeder_id) AS n
  FROM d)
"""

DAILY_VALUES_CURRENT_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times, "values", load_id FROM d
"""

DAILY_SERIES_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times, "values" FROM d
"""

SCALED_DAILY_SERIES_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times, "values" / 1000000.0 AS y FROM d
"""

SPLIT_AT_COUNT_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times, CASE WHEN pos < 300 THEN 'train' ELSE 'validate' END AS split FROM dp
"""

SPLIT_TAIL_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times,
       CASE WHEN pos >= n - 30 THEN 'validate' WHEN pos = n - 31 THEN 'gap' ELSE 'train' END AS split
FROM dp
"""

SPLIT_FRACTION_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times,
       CASE WHEN pos >= n - (3 * n + 9) // 10 THEN 'eval' ELSE 'train' END AS split
FROM dp
"""

DATE_RANGE_SELECT_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times,
       CASE WHEN times BETWEEN DATE '2019-01-01' AND DATE '2021-06-30' THEN 'train' ELSE 'holdout' END AS split
FROM d
WHERE times BETWEEN DATE '2019-01-01' AND DATE '2021-06-30'
   OR times BETWEEN DATE '2021-07-01' AND DATE '2021-09-30'
"""

DROP_WARMUP_ROWS_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times, "values" FROM dp WHERE pos >= 307
"""

MOVING_AVERAGE_FORECAST_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times, y, yhat FROM (
  SELECT feeder_id, times, pos, "values" AS y,
         avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS yhat
  FROM dp)
WHERE pos >= 7
"""

NAIVE_FORECAST_SQL = DAILY_SERIES_CTE + """
, s AS (SELECT * FROM dp WHERE pos >= n - 30)
SELECT feeder_id, times, y, yhat FROM (
  SELECT feeder_id, times, "values" AS y,
         lag("values") OVER (PARTITION BY feeder_id ORDER BY times) AS yhat,
         row_number() OVER (PARTITION BY feeder_id ORDER BY times) AS k
  FROM s)
WHERE k > 1
"""

FORECAST_ERROR_METRICS_SQL = DAILY_SERIES_CTE + """
, s AS (SELECT * FROM dp WHERE pos >= n - 30),
nf AS (
  SELECT feeder_id, y, yhat FROM (
    SELECT feeder_id, "values" AS y,
           lag("values") OVER (PARTITION BY feeder_id ORDER BY times) AS yhat,
           row_number() OVER (PARTITION BY feeder_id ORDER BY times) AS k
    FROM s)
  WHERE k > 1 AND y IS NOT NULL AND yhat IS NOT NULL)
SELECT feeder_id, count(*) AS n_rows, avg(abs(y - yhat)) AS mae, avg((y - yhat) * (y - yhat)) AS mse,
       avg(abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
       avg(CASE WHEN abs(y - yhat) <= 1 THEN (y - yhat) * (y - yhat) / 2 ELSE abs(y - yhat) - 0.5 END) AS huber
FROM nf GROUP BY feeder_id
"""

MOVING_AVERAGE_BACKTEST_SQL = DAILY_SERIES_CTE + """
, f AS (
  SELECT feeder_id, pos, n, "values" AS y,
         avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS yhat
  FROM dp)
SELECT feeder_id, count(*) AS n_rows, avg(abs(y - yhat)) AS mae, avg((y - yhat) * (y - yhat)) AS mse
FROM f WHERE pos >= 7 AND pos >= n - 30 GROUP BY feeder_id
"""

BASELINE_REPORT_SQL = DAILY_SERIES_CTE + """
, f AS (
  SELECT feeder_id, pos, n, "values" AS y,
         CASE WHEN pos >= 1 THEN avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) END AS naive,
         CASE WHEN pos >= 7 THEN avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS ma7,
         CASE WHEN pos >= 30 THEN avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS ma30
  FROM dp),
l AS (
  SELECT feeder_id, pos, n, y, 'naive' AS model, naive AS yhat FROM f
  UNION ALL SELECT feeder_id, pos, n, y, 'ma7', ma7 FROM f
  UNION ALL SELECT feeder_id, pos, n, y, 'ma30', ma30 FROM f),
e AS (SELECT feeder_id, model, y, y - yhat AS e FROM l WHERE pos >= n - 91 AND yhat IS NOT NULL)
SELECT feeder_id, model, count(*) AS n_rows, avg(abs(e)) AS mae, avg(e * e) AS mse,
       median(abs(e)) AS median_ae,
       CASE WHEN sum((y - m) * (y - m)) = 0 THEN NULL ELSE 1 - sum(e * e) / sum((y - m) * (y - m)) END AS r2
FROM (SELECT *, avg(y) OVER (PARTITION BY feeder_id, model) AS m FROM e)
GROUP BY feeder_id, model
"""

BASELINE_MODEL_SELECTION_SQL = DAILY_SERIES_CTE + """
, f AS (
  SELECT feeder_id, pos, n, "values" AS y,
         avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS m1,
         avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m7,
         avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS m14,
         avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m28,
         avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) AS m91
  FROM dp),
ev AS (SELECT * FROM f WHERE pos >= greatest(n - 91, 91)),
c AS (
  SELECT feeder_id, 1 AS w, avg(abs(y - m1)) AS mae, count(*) AS n_eval FROM ev GROUP BY feeder_id
  UNION ALL SELECT feeder_id, 7, avg(abs(y - m7)), count(*) FROM ev GROUP BY feeder_id
  UNION ALL SELECT feeder_id, 14, avg(abs(y - m14)), count(*) FROM ev GROUP BY feeder_id
  UNION ALL SELECT feeder_id, 28, avg(abs(y - m28)), count(*) FROM ev GROUP BY feeder_id
  UNION ALL SELECT feeder_id, 91, avg(abs(y - m91)), count(*) FROM ev GROUP BY feeder_id)
SELECT feeder_id, w AS best_window, mae, n_eval FROM (
  SELECT *, row_number() OVER (PARTITION BY feeder_id ORDER BY mae, w) AS r FROM c)
WHERE r = 1
"""

HOLDOUT_FIRST_PREDICTIONS_SQL = DAILY_SERIES_CTE + """
, f AS (
  SELECT feeder_id, times, pos,
         avg("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS yhat
  FROM dp),
h AS (
  SELECT feeder_id, times, yhat, row_number() OVER (PARTITION BY feeder_id ORDER BY times) AS rank
  FROM f WHERE pos >= 7 AND times BETWEEN DATE '2021-07-01' AND DATE '2021-09-30')
SELECT feeder_id, CAST(rank AS INTEGER) AS rank, times, yhat FROM h WHERE rank <= 3
"""

FORECAST_CROSS_HOLDOUT_SQL = DAILY_SERIES_CTE + """
, t AS (SELECT *, row_number() OVER (PARTITION BY feeder_id ORDER BY times DESC) AS back
        FROM d WHERE times <= DATE '2021-06-30'),
fc AS (SELECT feeder_id, max(times) AS origin, avg(CASE WHEN back <= 7 THEN "values" END) AS yhat
       FROM t GROUP BY feeder_id)
SELECT fc.feeder_id, fc.origin, fc.yhat, d.times, d."values"
FROM fc, d
WHERE fc.feeder_id = d.feeder_id AND d.times BETWEEN DATE '2021-07-01' AND DATE '2021-09-30'
"""

WINDOWS_TO_ONE_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times, x, label FROM (
  SELECT feeder_id, times, pos, "values" AS label,
         list("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x
  FROM dp)
WHERE pos >= 30
"""

WINDOWS_TO_SEQUENCE_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, times, x, labels FROM (
  SELECT feeder_id, times, pos,
         list("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS x,
         list("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS labels
  FROM dp)
WHERE pos >= 30
"""

INFERENCE_WINDOWS_SQL = DAILY_SERIES_CTE + """
SELECT feeder_id, origin, x FROM (
  SELECT feeder_id, times AS origin, pos,
         list("values") OVER (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS x
  FROM dp)
WHERE pos >= 29
"""

_LAGS = ",\n".join(
    f'  lag("values", {k}) OVER (PARTITION BY feeder_id ORDER BY times) AS values_{k}' for k in range(1, 21)
)
_LAG_NAMES = ", ".join(f"values_{k}" for k in range(1, 21))

DAILY_LAG_TABLE_SQL = DAILY_SERIES_CTE + f"""
SELECT feeder_id, times, "values", CAST(dayofweek(times) + 1 AS INTEGER) AS dow,
{_LAGS}
FROM d
"""

HOLDOUT_LAG_FEATURES_SQL = DAILY_SERIES_CTE + f"""
, h AS (SELECT * FROM d WHERE times BETWEEN DATE '2021-07-01' AND DATE '2021-09-30')
SELECT feeder_id, times, "values", CAST(dayofweek(times) + 1 AS INTEGER) AS dow,
{_LAGS}
FROM h
"""

HOLDOUT_LAG_FEATURES_WITH_HISTORY_SQL = f"""
SELECT * FROM ({DAILY_LAG_TABLE_SQL}) WHERE times BETWEEN DATE '2021-07-01' AND DATE '2021-09-30'
"""

_FILLED = ",\n".join(
    f"  coalesce(values_{k}, avg(CASE WHEN pos < n - (3 * n + 9) // 10 THEN values_{k} END) "
    f"OVER (PARTITION BY feeder_id)) AS values_{k}"
    for k in range(1, 21)
)

IMPUTE_LAGS_SQL = DAILY_SERIES_CTE + f"""
, l AS (
  SELECT feeder_id, times, "values", pos, n, CAST(dayofweek(times) + 1 AS INTEGER) AS dow,
{_LAGS}
  FROM dp)
SELECT feeder_id, times, "values", dow,
{_FILLED}
FROM l
"""

REGULAR_GRID_FILL_SQL = DAILY_SERIES_CTE + """
, b AS (SELECT feeder_id, min(times) AS lo, max(times) AS hi FROM d GROUP BY feeder_id),
g AS (SELECT feeder_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS times FROM b),
j AS (
  SELECT g.feeder_id, g.times, d."values",
         (SELECT max(p.times) FROM d p WHERE p.feeder_id = g.feeder_id AND p.times <= g.times) AS a,
         (SELECT min(q.times) FROM d q WHERE q.feeder_id = g.feeder_id AND q.times >= g.times) AS bb
  FROM g LEFT JOIN d ON d.feeder_id = g.feeder_id AND d.times = g.times)
SELECT j.feeder_id, j.times,
       CASE WHEN j."values" IS NOT NULL THEN j."values"
            ELSE va."values" + (vb."values" - va."values") * (j.times - j.a) / (j.bb - j.a) END AS "values",
       j."values" IS NULL AS filled
FROM j
JOIN d va ON va.feeder_id = j.feeder_id AND va.times = j.a
JOIN d vb ON vb.feeder_id = j.feeder_id AND vb.times = j.bb
"""

CLASSICAL_DECOMPOSITION_SQL = f"""
WITH grid AS ({REGULAR_GRID_FILL_SQL}),
t AS (
  SELECT feeder_id, times, "values",
         times - min(times) OVER (PARTITION BY feeder_id) AS g,
         CASE WHEN count("values") OVER w = 7 THEN avg("values") OVER w END AS trend
  FROM grid
  WINDOW w AS (PARTITION BY feeder_id ORDER BY times ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
r AS (SELECT feeder_id, g % 7 AS phase, avg("values" - trend) AS raw FROM t GROUP BY feeder_id, g % 7),
rm AS (SELECT feeder_id, avg(raw) AS raw_mean, count(raw) AS raw_n FROM r GROUP BY feeder_id)
SELECT t.feeder_id, t.times, t."values", t.trend,
       CASE WHEN rm.raw_n = 7 THEN r.raw - rm.raw_mean END AS seasonal,
       t."values" - t.trend - CASE WHEN rm.raw_n = 7 THEN r.raw - rm.raw_mean END AS residual
FROM t JOIN r ON r.feeder_id = t.feeder_id AND r.phase = t.g % 7
JOIN rm ON rm.feeder_id = t.feeder_id
"""
