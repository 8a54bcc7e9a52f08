"""Raw service responses: daily demand documents and intraday JSONP feed bodies.

Bodies are parsed with explicit schemas by Spark's JSON reader, one body per
row, so parsing spreads over the cluster with the number of responses.  A body
counts as one complete document only when it can stand as one element of a
longer array: this rejects truncated text, HTML and trailing
text after the document, which a plain `from_json` would silently ignore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions.timeparse import local_date_of_offset_text

# The part of the document the ingest reads; the parser skips everything else.
DAILY_DOCUMENT_POINTS = T.StructType([
    T.StructField("included", T.ArrayType(T.StructType([
        T.StructField("attributes", T.StructType([
            T.StructField("values", T.ArrayType(T.StructType([
                T.StructField("value", T.DoubleType()),
                T.StructField("datetime", T.StringType()),
            ]))),
        ])),
    ]))),
])

# One record of an intraday feed: local interval start and the measures of either feed.
FEED_RECORD = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("pro", T.DoubleType()),
    T.StructField("pre", T.DoubleType()),
    T.StructField("dem", T.DoubleType()),
])

# Measures each intraday feed carries.
FEED_MEASURES = {"planned": ("pro", "pre"), "actual": ("dem",)}

# JSONP wrapper: a callback name, '(' ... ');'.
JSONP_PATTERN = r"(?s)^\s*[A-Za-z_$][A-Za-z0-9_$.]*\((.*)\);\s*$"


# Spark's parser accepts text that is no JSON unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_document(text: Column) -> Column:
    """True when `text` is exactly one complete JSON value (whitespace around allowed).

    The text is read as the first of two array elements; text that ends the array early, or goes on
    after the value, loses the second.
    """
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(',"#end"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, 1) == "#end"), F.lit(False))


def is_single_json_object(text: Column) -> Column:
    return is_single_json_document(text) & F.ltrim(text).startswith("{")


def is_usable_daily_answer() -> Column:
    """True for a row (http_status, body) that holds a whole document of the daily service."""
    return F.coalesce((F.col("http_status") == 200) & is_single_json_document(F.col("body")), F.lit(False))


def _feed_object() -> Column:
    return F.regexp_extract("body", JSONP_PATTERN, 1)


def _feed_rows() -> Column:
    return F.from_json(_feed_object(), T.StructType([T.StructField("rows", T.ArrayType(T.StringType()))]))["rows"]


def is_usable_feed_answer() -> Column:
    """True for a row (http_status, body) that holds one whole JSONP object with a `rows` array."""
    whole = F.col("body").rlike(JSONP_PATTERN) & is_single_json_object(_feed_object())
    return F.coalesce((F.col("http_status") == 200) & whole & _feed_rows().isNotNull(), F.lit(False))


def classify_daily_payloads(payloads: DataFrame) -> DataFrame:
    """Add `reason` (NULL when the payload yields points) and `_points` to each payload row.

    Checks in order, first failure wins: http_error, null_body, malformed,
    no_series, no_values.  Only the first included series is read.
    """
    doc = F.from_json(F.col("body"), DAILY_DOCUMENT_POINTS)
    parsed = payloads.withColumn("_doc", F.when(is_single_json_document(F.col("body")), doc))
    first = F.get(F.col("_doc.included"), 0)
    points = F.filter(first["attributes"]["values"], lambda p: p["datetime"].isNotNull())
    with_points = parsed.withColumn("_points", points)
    reason = (F.when(F.col("http_status") != 200, "http_error")
              .when(F.col("body").isNull(), "null_body")
              .when(~is_single_json_document(F.col("body")), "malformed")
              .when(F.coalesce(F.size(F.col("_doc.included")), F.lit(-1)) <= 0, "no_series")
              .when(F.coalesce(F.size("_points"), F.lit(0)) == 0, "no_values"))
    return with_points.withColumn("reason", reason).drop("_doc")


def daily_points(classified: DataFrame) -> DataFrame:
    """One row per value of the first series of each good payload."""
    good = classified.where(F.col("reason").isNull())
    return good.select("payload_id", "feeder_id", "fetched_at", F.inline("_points")).select(
        "payload_id", "feeder_id", local_date_of_offset_text("datetime").alias("times"),
        F.col("value"), "fetched_at")


def daily_quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("payload_id", "feeder_id", "http_status", "reason")


def feed_records(bodies: DataFrame, skip_first: bool = False) -> DataFrame:
    """Records of usable intraday JSONP bodies with their 0-based position `rec_no`.

    A body is usable when its status is 200 and, without the callback wrapper,
    it is one complete JSON object with a `rows` array.  By default an element
    is kept when it carries a measure key of its feed (even with a NULL
    value), which drops header records; the other feed's measures are NULL.
    With `skip_first` every element but the first is kept as it is (the legacy
    parsing rule, which always dropped the first record).
    """
    elems = (bodies.where(is_usable_feed_answer())
             .select("body_id", "feeder_id", "feed", "day", F.posexplode(_feed_rows()).alias("rec_no", "_raw")))
    rec = F.from_json(F.col("_raw"), FEED_RECORD)
    keys = F.json_object_keys(F.col("_raw"))
    elems = elems.select("*", rec.alias("_r"), keys.alias("_k"))
    if skip_first:
        kept = elems.where(F.col("rec_no") >= 1)
        measures = {m: F.col("_r")[m] for m in ("pro", "pre", "dem")}
    else:
        has_key = F.lit(False)
        for feed, ms in FEED_MEASURES.items():
            cond = F.lit(False)
            for m in ms:
                cond = cond | F.coalesce(F.array_contains(F.col("_k"), m), F.lit(False))
            has_key = has_key | ((F.col("feed") == feed) & cond)
        kept = elems.where(has_key)
        measures = {}
        for m in ("pro", "pre", "dem"):
            owner = [f for f, ms in FEED_MEASURES.items() if m in ms][0]
            measures[m] = F.when(F.col("feed") == owner, F.col("_r")[m])
    return kept.select("body_id", "feeder_id", "feed", "day", F.col("rec_no").cast("int"),
                       F.col("_r")["ts"].alias("ts"),
                       *[measures[m].cast("double").alias(m) for m in ("pro", "pre", "dem")])
