"""Row-counted window operators over keyed series: lags, sliding windows, moving averages.

All lags of one call share a single Window node (one sort per series).  Sliding
arrays keep NULL members by collecting structs, and a window is emitted only when
it is full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.series import ordered


def lag_matrix(df: DataFrame, keys: Sequence[str], ts: str, col: str, n_lags: int = 20,
               prefix: str | None = None) -> DataFrame:
    """Columns `<col>_1 .. <col>_<n_lags>`: the value k rows earlier, NULL for leading rows."""
    w = ordered(keys, ts)
    prefix = prefix or col
    return df.select("*", *[F.lag(col, k).over(w).alias(f"{prefix}_{k}") for k in range(1, n_lags + 1)])


def _frame_array(col: str, keys: Sequence[str], ts: str, start: int, end: int) -> Column:
    """Values of the rows start..end relative to the current row, oldest first, NULLs kept."""
    w = ordered(keys, ts).rowsBetween(start, end)
    return F.transform(F.collect_list(F.struct(F.col(col).alias("v"))).over(w), lambda s: s["v"])


def windows_to_one(df: DataFrame, keys: Sequence[str], ts: str, col: str, w: int,
                   x: str = "x", label: str = "label") -> DataFrame:
    """Examples of `w` consecutive values labelled with the next value; `n - w` per series."""
    arr = _frame_array(col, keys, ts, -w, -1)
    return (df.select("*", arr.alias(x))
            .where(F.size(x) == w)
            .withColumn(label, F.col(col)))


def windows_to_sequence(df: DataFrame, keys: Sequence[str], ts: str, col: str, w: int,
                        x: str = "x", labels: str = "labels") -> DataFrame:
    """Examples whose labels are the inputs shifted one step ahead; `n - w` per series."""
    arr = _frame_array(col, keys, ts, -w, 0)
    return (df.select("*", arr.alias("_seq"))
            .where(F.size("_seq") == w + 1)
            .select("*", F.slice("_seq", 1, w).alias(x), F.slice("_seq", 2, w).alias(labels))
            .drop("_seq"))


def inference_windows(df: DataFrame, keys: Sequence[str], ts: str, col: str, w: int,
                      x: str = "x") -> DataFrame:
    """Unlabelled windows ending at each row, the last one forecasting past the data; `n - w + 1` per series."""
    arr = _frame_array(col, keys, ts, -(w - 1), 0)
    return df.select("*", arr.alias(x)).where(F.size(x) == w)


def trailing_mean(keys: Sequence[str], ts: str, col: str, w: int) -> Column:
    """Mean of the `w` previous rows, excluding the current one."""
    return F.avg(col).over(ordered(keys, ts).rowsBetween(-w, -1))


def trailing_count(keys: Sequence[str], ts: str, col: str, w: int) -> Column:
    return F.count(col).over(ordered(keys, ts).rowsBetween(-w, -1))


def moving_average_forecast(df: DataFrame, keys: Sequence[str], ts: str, col: str, w: int,
                            pos: str = "pos", yhat: str = "yhat") -> DataFrame:
    """One-step forecast as the mean of the previous `w` values; rows with fewer predecessors dropped.

    Expects a 0-based position column `pos` (see `with_position`).
    """
    return df.withColumn(yhat, trailing_mean(keys, ts, col, w)).where(F.col(pos) >= w)


def global_positions(df: DataFrame, keys: Sequence[str], ts: str, bucket: Column, pos: str = "pos") -> DataFrame:
    """0-based rank of `ts` within each series without a window over the whole series.

    Rows are counted per (series, bucket), where `bucket` is a coarse,
    monotone function of `ts` such as its day; the prefix sums of those counts
    (a small table) give each bucket's offset, and a window per (series,
    bucket) numbers the rows inside it.  No task ever holds more than one
    bucket of one series.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    numbered = b.withColumn("_r", F.row_number().over(inner) - 1)
    return (numbered.join(offsets, [*keys, "_bucket"])
            .withColumn(pos, F.col("_off") + F.col("_r"))
            .drop("_bucket", "_off", "_r", "_c"))


def blocked_trailing_mean(df: DataFrame, keys: Sequence[str], ts: str, col: str, w: int, bucket: Column,
                          out: str, block_rows: int = 65536) -> DataFrame:
    """Mean of the `w` previous rows per series, for series too long for one task.

    Positions come from `global_positions`; rows are cut into blocks of
    `block_rows` consecutive positions and each block's last `w` rows are
    copied into the next block as a halo, so a window per (series, block) sees
    every row's predecessors.  The copies are dropped afterwards.  Rows with
    fewer than `w` predecessors get NULL, as with the plain window.
    """
    if block_rows < w:
        raise ValueError("a block must hold at least the window")
    p = global_positions(df, keys, ts, bucket, "_pos")
    blk = (F.col("_pos") / block_rows).cast("long")
    in_tail = (F.col("_pos") % block_rows) >= block_rows - w
    copies = F.when(in_tail, F.array(F.struct(blk.alias("b"), F.lit(False).alias("h")),
                                      F.struct((blk + 1).alias("b"), F.lit(True).alias("h")))) \
        .otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("h"))))
    placed = p.select("*", F.inline(copies))
    frame = Window.partitionBy(*keys, "b").orderBy("_pos").rowsBetween(-w, -1)
    scored = placed.select("*", F.avg(col).over(frame).alias(out), F.count(col).over(frame).alias("_k"))
    return (scored.where(~F.col("h"))
            .withColumn(out, F.when(F.col("_k") == w, F.col(out)))
            .drop("b", "h", "_k", "_pos"))
