"""Current series and row positions.

A series is keyed by one or more columns and ordered by a time column.  The
operators here reduce landed rows to one current row per series and time, and
number rows within each series.  Lags and windows elsewhere count rows, not
calendar days.

Scale notes: the reduction to one row per (series, time) is a hash aggregate
with a map-side partial step, so repeats, reloads and a hot series are combined
before the shuffle.  Windows are partitioned by series only after that
reduction, when a series holds at most one row per time step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.sources.tables import read_table

UNBOUNDED = (Window.unboundedPreceding, Window.unboundedFollowing)


def ordered(keys: Sequence[str], ts: str) -> Window:
    return Window.partitionBy(*keys).orderBy(ts)


def whole(keys: Sequence[str], ts: str) -> Window:
    """Frame covering the whole series (same spec as `ordered`, so one sort serves both)."""
    return Window.partitionBy(*keys).orderBy(ts).rowsBetween(*UNBOUNDED)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per key: the payload of the row with the greatest `order` tuple.

    Ties on the order tuple fall to the payload values, so the pick never depends
    on row order.  `max_by` is a partial aggregate: hot keys are combined
    map-side before the shuffle.
    """
    rank = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)])
    kept = F.struct(*[F.col(c) for c in dict.fromkeys([*payload, *order])])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(kept, rank).alias("_kept"))
        .select(*keys, *[F.col("_kept")[c].alias(c) for c in dict.fromkeys([*payload, *order])])
    )


def current_daily_values(daily_values: DataFrame) -> DataFrame:
    """The daily series D: one current value per (feeder_id, times).

    Rows with a null value are ignored; per feeder and day the row with the
    latest `loaded_at`, then the larger `load_id`, wins, so reloads correct
    earlier loads and exact repeats count once.  Missing days stay missing.
    """
    kept = latest_per_key(
        daily_values.where(F.col("values").isNotNull()),
        ["feeder_id", "times"],
        ["loaded_at", "load_id"],
        ["values"],
    )
    return kept.select("feeder_id", "times", "values", "load_id")


def daily_series(spark, folder: str) -> DataFrame:
    """Read `daily_values` from a folder and reduce it to D."""
    return current_daily_values(read_table(spark, folder, "daily_values"))


def with_position(df: DataFrame, keys: Sequence[str], ts: str, pos: str = "pos", n: str | None = "n") -> DataFrame:
    """Add the 0-based rank of `ts` within each series and, optionally, the row count."""
    out = df.withColumn(pos, F.row_number().over(ordered(keys, ts)) - 1)
    if n:
        out = out.withColumn(n, F.count(F.lit(1)).over(whole(keys, ts)))
    return out


def ceil_fraction(n: Column, numerator: int, denominator: int) -> Column:
    """ceil(n * numerator / denominator) in exact integer arithmetic."""
    return F.floor((n * numerator + (denominator - 1)) / denominator).cast("long")
