"""Column functions for local clock text, calendars and day keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local interval start as written by the metering feeds, minute precision.
LOCAL_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_local_ts(text: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm` text to a wall-clock TIMESTAMP_NTZ, NULL unless exact and real.

    The text must be zero padded and name a real calendar date and a time of
    day 00:00-23:59; anything else (empty, `24:00`, `2021-09-31`, other
    layouts, surrounding blanks) gives NULL.  No zone is applied, so the doubled
    autumn hour stays two distinct wall-clock values only through the text.
    """
    s = _c(text)
    parts = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.substring(s, 12, 2).cast("int"),
        F.substring(s, 15, 2).cast("int"),
        F.lit(0),
    )
    return F.when(s.rlike(LOCAL_TS_PATTERN), parts)


def wall_clock_epoch_seconds(ts_ntz: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 reading the wall clock as if it were UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("SECOND", epoch, _c(ts_ntz))


def local_date_of_offset_text(text: Column | str) -> Column:
    """Local date written before 'T' in an offset datetime; the offset is ignored.

    `2021-06-01T00:00:00.000+02:00` gives 2021-06-01.  Converting through an
    instant would give the previous day in a UTC session.
    """
    return F.try_to_date(F.substring_index(_c(text), "T", 1), "yyyy-MM-dd")


def day_of_week(day: Column | str) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_c(day))


def weekday_name(ts: Column | str) -> Column:
    """Full English day name, e.g. 'Sunday'."""
    return F.date_format(_c(ts), "EEEE")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_c(ts))


def normalized_zone(code: Column | str) -> Column:
    """Zone code with surrounding white space removed, upper-cased."""
    return F.upper(F.regexp_replace(_c(code), r"^\s+|\s+$", ""))
