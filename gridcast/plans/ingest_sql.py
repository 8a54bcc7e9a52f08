"""Reference SQL (DuckDB dialect) stating what the ingest jobs return."""

# Daily responses with the reason they yield no point (NULL when they do).
CLASSIFIED_PAYLOADS_CTE = """
WITH p AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS doc FROM daily_payloads),
q AS (
  SELECT *, json_extract(doc, '$.included') AS inc,
         json_extract(doc, '$.included[0].attributes.values') AS vals
  FROM p),
c AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN body IS NULL THEN 'null_body'
         WHEN doc IS NULL THEN 'malformed'
         WHEN inc IS NULL OR json_type(inc) <> 'ARRAY' OR json_array_length(inc) = 0 THEN 'no_series'
         WHEN vals IS NULL OR json_type(vals) <> 'ARRAY'
              OR NOT EXISTS (SELECT 1 FROM (SELECT unnest(from_json(vals, '["JSON"]')) AS e)
                             WHERE json_extract_string(e, '$.datetime') IS NOT NULL) THEN 'no_values'
    END AS reason
  FROM q)
"""

DAILY_PAYLOAD_INGEST_SQL = CLASSIFIED_PAYLOADS_CTE + """
, e AS (SELECT payload_id, feeder_id, fetched_at, unnest(from_json(vals, '["JSON"]')) AS e FROM c WHERE reason IS NULL)
SELECT payload_id, feeder_id,
       CAST(split_part(json_extract_string(e, '$.datetime'), 'T', 1) AS DATE) AS times,
       TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS value, fetched_at
FROM e WHERE json_extract_string(e, '$.datetime') IS NOT NULL
"""

PAYLOAD_QUARANTINE_SQL = CLASSIFIED_PAYLOADS_CTE + """
SELECT payload_id, feeder_id, http_status, reason FROM c WHERE reason IS NOT NULL
"""

DAILY_SERIES_UPSERT_SQL = f"""
WITH pts AS ({DAILY_PAYLOAD_INGEST_SQL})
SELECT feeder_id, times, value, payload_id FROM (
  SELECT *, row_number() OVER (PARTITION BY feeder_id, times ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM pts WHERE value IS NOT NULL)
WHERE rn = 1
"""

RAW_PAYLOAD_ARCHIVE_SQL = """
SELECT payload_id, feeder_id, CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_on, http_status, body
FROM daily_payloads WHERE body IS NOT NULL
"""

DAILY_REQUEST_MANIFEST_SQL = """
WITH y AS (SELECT CAST(unnest(range(2019, 2022)) AS INTEGER) AS year),
r AS (SELECT f.feeder_id, y.year, make_date(y.year, 1, 1) AS start_date, make_date(y.year, 12, 31) AS end_date,
             f.commissioned_on, f.retired_on
      FROM feeders f, y)
SELECT feeder_id, year, start_date, end_date,
       'https://energy-data.example.invalid/api/v2/demand/daily?area=' || CAST(feeder_id AS VARCHAR)
       || '&start_date=' || strftime(start_date, '%Y-%m-%d') || 'T00:00&end_date='
       || strftime(end_date, '%Y-%m-%d') || 'T22:00&time_trunc=day' AS request_url
FROM r
WHERE end_date >= commissioned_on AND (retired_on IS NULL OR start_date <= retired_on)
"""

FEED_REQUEST_MANIFEST_SQL = """
WITH d AS (SELECT strftime(CAST(unnest(generate_series(DATE '2021-11-24', DATE '2021-11-30', INTERVAL 1 DAY)) AS DATE),
                           '%Y-%m-%d') AS day),
fd AS (SELECT unnest(['planned', 'actual']) AS feed)
SELECT f.feeder_id, fd.feed, d.day,
       'https://grid-live.example.invalid/rest/' || fd.feed || '?feeder=' || f.feeder_code || '&day=' || d.day
       AS request_url
FROM feeders f, d, fd
"""

# Elements of usable JSONP bodies with their position and keys.
FEED_ELEMENTS_CTE = """
WITH b AS (
  SELECT *, regexp_extract(body, '^\\s*[A-Za-z_$][A-Za-z0-9_$.]*\\(([\\s\\S]*)\\);\\s*$', 1) AS inner_text
  FROM feed_bodies
  WHERE http_status = 200 AND body IS NOT NULL
    AND regexp_matches(body, '^\\s*[A-Za-z_$][A-Za-z0-9_$.]*\\(([\\s\\S]*)\\);\\s*$')),
u AS (
  SELECT * FROM b
  WHERE json_valid(inner_text) AND json_type(inner_text) = 'OBJECT'
    AND json_type(json_extract(inner_text, '$.rows')) = 'ARRAY'),
e AS (
  SELECT body_id, feeder_id, feed, day,
         unnest(from_json(json_extract(inner_text, '$.rows'), '["JSON"]')) AS el,
         generate_subscripts(from_json(json_extract(inner_text, '$.rows'), '["JSON"]'), 1) - 1 AS rec_no
  FROM u),
k AS (
  SELECT *, CASE WHEN json_type(el) = 'OBJECT' THEN json_keys(el) END AS ks FROM e)
"""

FEED_BODY_INGEST_SQL = FEED_ELEMENTS_CTE + """
SELECT body_id, feeder_id, feed, day, CAST(rec_no AS INTEGER) AS rec_no,
       json_extract_string(el, '$.ts') AS ts,
       CASE WHEN feed = 'planned' THEN TRY_CAST(json_extract_string(el, '$.pro') AS DOUBLE) END AS pro,
       CASE WHEN feed = 'planned' THEN TRY_CAST(json_extract_string(el, '$.pre') AS DOUBLE) END AS pre,
       CASE WHEN feed = 'actual' THEN TRY_CAST(json_extract_string(el, '$.dem') AS DOUBLE) END AS dem
FROM k
WHERE (feed = 'planned' AND (list_contains(ks, 'pro') OR list_contains(ks, 'pre')))
   OR (feed = 'actual' AND list_contains(ks, 'dem'))
"""

FEED_BODY_INGEST_SKIP_FIRST_SQL = FEED_ELEMENTS_CTE + """
SELECT body_id, feeder_id, feed, day, CAST(rec_no AS INTEGER) AS rec_no,
       json_extract_string(el, '$.ts') AS ts,
       TRY_CAST(json_extract_string(el, '$.pro') AS DOUBLE) AS pro,
       TRY_CAST(json_extract_string(el, '$.pre') AS DOUBLE) AS pre,
       TRY_CAST(json_extract_string(el, '$.dem') AS DOUBLE) AS dem
FROM k WHERE rec_no >= 1
"""

FEED_RECORDS_DEDUPE_SQL = f"""
SELECT DISTINCT feeder_id, feed, ts, pro, pre, dem FROM ({FEED_BODY_INGEST_SQL})
"""

FEED_JOIN_SQL = f"""
WITH r AS ({FEED_RECORDS_DEDUPE_SQL}),
v AS (SELECT * FROM r WHERE regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')
                        AND try_strptime(ts, '%Y-%m-%d %H:%M') IS NOT NULL)
SELECT p.feeder_id, p.ts, strptime(p.ts, '%Y-%m-%d %H:%M') AS ts_local, p.pro, p.pre, a.dem
FROM v p JOIN v a ON a.feeder_id = p.feeder_id AND a.ts = p.ts
WHERE p.feed = 'planned' AND a.feed = 'actual'
"""
