"""Reference SQL (DuckDB dialect) stating what the intraday reading jobs return."""

# Current revision of every actual reading with a valid local time.
LATEST_ACTUAL_CTE = """
WITH va AS (
  SELECT *, try_strptime(ts, '%Y-%m-%d %H:%M') AS ts_local FROM actual_readings
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')),
la AS (
  SELECT feeder_id, ts, ts_local, dem, received_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY feeder_id, ts
                                 ORDER BY received_at DESC, batch_id DESC, dem DESC NULLS LAST) AS rn
    FROM va WHERE ts_local IS NOT NULL)
  WHERE rn = 1),
vp AS (
  SELECT *, try_strptime(ts, '%Y-%m-%d %H:%M') AS ts_local FROM planned_readings
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')),
lp AS (
  SELECT feeder_id, ts, ts_local, pro, pre, received_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY feeder_id, ts
                                 ORDER BY received_at DESC, batch_id DESC, pro DESC NULLS LAST,
                                          pre DESC NULLS LAST) AS rn
    FROM vp WHERE ts_local IS NOT NULL)
  WHERE rn = 1),
zm AS (SELECT f.feeder_id, z.zone_code, f.unit FROM feeders f JOIN grid_zones z ON z.zone_id = f.zone_id)
"""

_VALID = "(regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') " \
         "AND try_strptime(ts, '%Y-%m-%d %H:%M') IS NOT NULL)"

READINGS_EXACT_DEDUPE_SQL = """
SELECT DISTINCT feeder_id, zone_code, ts, dem, received_at, batch_id FROM actual_readings
"""

READINGS_LATEST_REVISION_SQL = LATEST_ACTUAL_CTE + """
SELECT feeder_id, ts, ts_local, dem, received_at, batch_id FROM la
"""

READINGS_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT 'actual' AS source, feeder_id, ts, received_at, batch_id FROM actual_readings
  UNION ALL
  SELECT 'planned', feeder_id, ts, received_at, batch_id FROM planned_readings)
SELECT source, feeder_id, ts, received_at, batch_id,
       CASE WHEN feeder_id NOT IN (SELECT feeder_id FROM feeders) THEN 'unknown_feeder' ELSE 'bad_ts' END AS reason
FROM r
WHERE feeder_id NOT IN (SELECT feeder_id FROM feeders) OR NOT coalesce({_VALID}, false)
"""

FEED_RECORD_COUNTS_SQL = f"""
WITH r AS (
  SELECT 'actual' AS feed, upper(trim(zone_code)) AS zone, feeder_id, ts,
         coalesce({_VALID}, false) AS valid,
         md5(concat_ws('|', feeder_id, zone_code, coalesce(ts, '<null>'), coalesce(CAST(dem AS VARCHAR), '<null>'),
             received_at, batch_id)) AS whole_row
  FROM actual_readings
  UNION ALL
  SELECT 'planned', upper(trim(zone_code)), feeder_id, ts, coalesce({_VALID}, false),
         md5(concat_ws('|', feeder_id, zone_code, coalesce(ts, '<null>'), coalesce(CAST(pro AS VARCHAR), '<null>'),
             coalesce(CAST(pre AS VARCHAR), '<null>'), received_at, batch_id))
  FROM planned_readings)
SELECT feed, zone, count(*) AS n_rows, count(DISTINCT whole_row) AS n_distinct,
       count(DISTINCT CASE WHEN valid THEN feeder_id || '|' || ts END) AS n_keys,
       count(DISTINCT feeder_id) AS n_feeders
FROM r GROUP BY feed, zone
"""

SERIES_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT *, coalesce({_VALID}, false) AS valid, try_strptime(ts, '%Y-%m-%d %H:%M') AS ts_local,
         md5(concat_ws('|', feeder_id, zone_code, coalesce(ts, '<null>'), coalesce(CAST(dem AS VARCHAR), '<null>'),
             received_at, batch_id)) AS whole_row
  FROM actual_readings),
k AS (
  SELECT feeder_id, ts, count(DISTINCT coalesce(CAST(dem AS VARCHAR), '<null>')) AS n_dem
  FROM r WHERE valid GROUP BY feeder_id, ts)
SELECT r.feeder_id, count(*) AS n_rows, count(DISTINCT whole_row) AS n_distinct,
       sum(CASE WHEN NOT valid THEN 1 ELSE 0 END) AS n_invalid_ts,
       sum(CASE WHEN dem IS NULL THEN 1 ELSE 0 END) AS n_null_dem,
       count(DISTINCT CASE WHEN valid THEN ts END) AS n_keys,
       (SELECT count(*) FROM k WHERE k.feeder_id = r.feeder_id AND k.n_dem > 1) AS n_revised_keys,
       min(CASE WHEN valid THEN ts_local END) AS first_local,
       max(CASE WHEN valid THEN ts_local END) AS last_local
FROM r GROUP BY r.feeder_id
"""

INTRADAY_CALENDAR_FEATURES_SQL = LATEST_ACTUAL_CTE + """
SELECT feeder_id, ts, ts_local, CAST(epoch(ts_local) AS BIGINT) AS id, CAST(hour(ts_local) AS INTEGER) AS hour,
       dayname(ts_local) AS weekday, CAST(dayofweek(ts_local) + 1 AS INTEGER) AS dow
FROM la
"""

INTRADAY_TO_DAILY_ROLLUP_SQL = LATEST_ACTUAL_CTE + """
SELECT feeder_id, CAST(ts_local AS DATE) AS day, sum(dem) AS dem_sum, count(*) AS n_intervals
FROM la WHERE dem IS NOT NULL GROUP BY feeder_id, CAST(ts_local AS DATE)
"""

ZONE_DAILY_DEMAND_SQL = LATEST_ACTUAL_CTE + """
SELECT zm.zone_code, CAST(la.ts_local AS DATE) AS day,
       sum(CASE WHEN zm.unit = 'kWh' THEN la.dem / 1000.0 ELSE la.dem END) AS mwh,
       count(DISTINCT la.feeder_id) AS n_feeders, count(*) AS n_readings
FROM la JOIN zm ON zm.feeder_id = la.feeder_id
WHERE la.dem IS NOT NULL
GROUP BY zm.zone_code, CAST(la.ts_local AS DATE)
"""

ZONE_INTRADAY_MOVING_AVERAGE_SQL = LATEST_ACTUAL_CTE + """
, s AS (
  SELECT zm.zone_code, la.ts_local, sum(CASE WHEN zm.unit = 'kWh' THEN la.dem / 1000.0 ELSE la.dem END) AS mwh
  FROM la JOIN zm ON zm.feeder_id = la.feeder_id
  WHERE la.dem IS NOT NULL GROUP BY zm.zone_code, la.ts_local),
m AS (
  SELECT *, avg(mwh) OVER w AS ma6, count(mwh) OVER w AS k FROM s
  WINDOW w AS (PARTITION BY zone_code ORDER BY ts_local ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
SELECT zone_code, ts_local, mwh, ma6 FROM m WHERE k = 6
"""

INFER_FREQUENCY_SQL = LATEST_ACTUAL_CTE + """
, t AS (SELECT DISTINCT feeder_id, ts_local FROM la),
g AS (SELECT feeder_id, date_diff('minute', lag(ts_local) OVER (PARTITION BY feeder_id ORDER BY ts_local), ts_local) AS gap
      FROM t),
c AS (SELECT feeder_id, gap, count(*) AS c FROM g WHERE gap IS NOT NULL GROUP BY feeder_id, gap),
b AS (SELECT feeder_id, gap FROM (SELECT *, row_number() OVER (PARTITION BY feeder_id ORDER BY c DESC, gap) AS r FROM c)
      WHERE r = 1),
n AS (SELECT feeder_id, count(gap) AS n_gaps FROM g GROUP BY feeder_id)
SELECT n.feeder_id, CAST(b.gap AS BIGINT) AS gap_minutes, n.n_gaps,
       CAST(CASE b.gap WHEN 1440 THEN 7 WHEN 60 THEN 24 WHEN 10 THEN 144 END AS INTEGER) AS season
FROM n LEFT JOIN b ON b.feeder_id = n.feeder_id
"""

INTRADAY_FEATURE_TABLE_SQL = LATEST_ACTUAL_CTE + """
, j AS (
  SELECT la.feeder_id, la.ts, la.ts_local, la.dem, lp.pro, lp.pre
  FROM la JOIN lp ON lp.feeder_id = la.feeder_id AND lp.ts = la.ts),
f AS (
  SELECT feeder_id, ts, dem AS label, CAST(epoch(ts_local) AS BIGINT) AS id,
         CAST(hour(ts_local) AS INTEGER) AS hour, dayname(ts_local) AS weekday,
         lag(pro) OVER (PARTITION BY feeder_id ORDER BY ts_local) AS pro_lag1,
         lag(pre) OVER (PARTITION BY feeder_id ORDER BY ts_local) AS pre_lag1,
         pro, pre
  FROM j)
SELECT * FROM f WHERE pro_lag1 > 0
"""

PLANNED_VS_ACTUAL_ERROR_SQL = LATEST_ACTUAL_CTE + """
SELECT la.feeder_id, CAST(hour(la.ts_local) AS INTEGER) AS hour, count(*) AS n_rows,
       avg(abs(la.dem - lp.pro)) AS mae_pro, avg(abs(la.dem - lp.pre)) AS mae_pre, avg(lp.pre - la.dem) AS bias_pre
FROM la JOIN lp ON lp.feeder_id = la.feeder_id AND lp.ts = la.ts
WHERE la.dem IS NOT NULL
GROUP BY la.feeder_id, CAST(hour(la.ts_local) AS INTEGER)
"""

ZONE_DAILY_FORECAST_SQL = f"""
WITH z AS ({ZONE_DAILY_DEMAND_SQL}),
m AS (
  SELECT zone_code, day, mwh, avg(mwh) OVER w AS yhat, count(mwh) OVER w AS k FROM z
  WINDOW w AS (PARTITION BY zone_code ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT zone_code, day, mwh, yhat FROM m WHERE k = 7
"""

ZONE_FORECAST_ACCURACY_SQL = f"""
WITH z AS ({ZONE_DAILY_DEMAND_SQL}),
s AS (
  SELECT zone_code, day, mwh, avg(mwh) OVER w AS ma7, count(mwh) OVER w AS k,
         lag(mwh) OVER (PARTITION BY zone_code ORDER BY day) AS naive,
         row_number() OVER (PARTITION BY zone_code ORDER BY day) - 1 AS pos,
         count(*) OVER (PARTITION BY zone_code) AS n
  FROM z
  WINDOW w AS (PARTITION BY zone_code ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
r AS (
  SELECT zone_code, count(*) AS n_rows, avg(abs(mwh - ma7)) AS mae_ma7, avg(abs(mwh - naive)) AS mae_naive
  FROM s WHERE k = 7 AND pos >= n - 30 GROUP BY zone_code)
SELECT zone_code, n_rows, mae_ma7, mae_naive,
       CASE WHEN mae_naive = 0 THEN NULL ELSE 1 - mae_ma7 / mae_naive END AS skill
FROM r
"""

ZONE_HOURLY_DEMAND_SQL = """
WITH va AS (
  SELECT *, try_strptime(ts, '%Y-%m-%d %H:%M') AS ts_local FROM actual_readings
  WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')),
la AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feeder_id, ts
                                 ORDER BY received_at DESC, batch_id DESC, dem DESC NULLS LAST,
                                          zone_code DESC NULLS LAST) AS rn
    FROM va WHERE ts_local IS NOT NULL)
  WHERE rn = 1 AND dem IS NOT NULL)
SELECT upper(trim(la.zone_code)) AS zone, date_trunc('hour', la.ts_local) AS hour_local,
       sum(CASE WHEN f.unit = 'kWh' THEN la.dem / 1000.0 ELSE la.dem END) AS mwh, count(*) AS n_readings
FROM la JOIN feeders f ON f.feeder_id = la.feeder_id
GROUP BY 1, 2
"""
