"""Jobs over the daily series D of every feeder: scaling, splits, windows, baselines.

D is `daily_values` reduced to one current value per feeder and day (see
`current_daily_values`).  `pos` is the 0-based rank of a day within its feeder
and `n` the feeder's row count; lags and windows count rows, not calendar days.

Each job takes the folder holding the landed tables and returns a DataFrame.
All of them shuffle once by feeder after the reduction and then run window
functions per feeder: a daily series holds at most one row per calendar day,
so a feeder's partition stays small however many feeders there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timeparse import day_of_week
from gridcast.operators import metrics as M
from gridcast.operators import windows as W
from gridcast.operators.series import ceil_fraction, daily_series, ordered, whole, with_position
from gridcast.sources.catalog import replace_table, source_key, upsert_latest
from gridcast.sources.tables import read_table
from gridcast.session import work_path

KEYS = ["feeder_id"]
TS = "times"

# Scaling divisor applied to daily energy before modelling.
SCALE_DIVISOR = 1_000_000.0
# Training period and holdout period of the daily jobs, both ends included.
TRAIN_START, TRAIN_END = dt.date(2019, 1, 1), dt.date(2021, 6, 30)
HOLDOUT_START, HOLDOUT_END = dt.date(2021, 7, 1), dt.date(2021, 9, 30)
# Rows before this count train; later rows validate.
SPLIT_ROWS = 300
# Validation tail length and the rows skipped before it.
TAIL_ROWS, TAIL_GAP = 30, 1
# Sequential evaluation fraction, as numerator / denominator.
EVAL_NUM, EVAL_DEN = 3, 10
N_LAGS = 20


def positioned(spark: SparkSession, folder: str) -> DataFrame:
    """D with `pos` and `n`."""
    return with_position(daily_series(spark, folder), KEYS, TS)


def in_holdout(col: str = TS):
    return F.col(col).between(F.lit(HOLDOUT_START), F.lit(HOLDOUT_END))


# --- D itself -------------------------------------------------------------

def daily_values_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the CSV loads of `daily_values` into the persistent daily series table.

    Per feeder and day the row with the latest load time, then the larger load
    id, wins; NULL values are ignored.  The table is partitioned by month and a
    rerun over the same loads changes nothing.
    """
    loads = (read_table(spark, folder, "daily_values")
             .where(F.col("values").isNotNull())
             .withColumn("month", F.date_format("times", "yyyy-MM")))
    table = upsert_latest(loads, work_path(spark, "tables", "daily_values_current", source_key(folder)),
                          ["feeder_id", "times"], ["loaded_at", "load_id"], ["values", "month"], "month")
    return table.select("feeder_id", "times", "values", "load_id")


def scaled_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """y = values / 1e6 in double precision; nothing is fitted or undone."""
    return daily_series(spark, folder).select("feeder_id", "times", (F.col("values") / SCALE_DIVISOR).alias("y"))


# --- splits ---------------------------------------------------------------

def split_at_count(spark: SparkSession, folder: str) -> DataFrame:
    """The first 300 rows of each feeder train, the rest validate."""
    d = positioned(spark, folder)
    return d.select("feeder_id", "times",
                    F.when(F.col("pos") < SPLIT_ROWS, "train").otherwise("validate").alias("split"))


def split_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The last 30 rows validate and the row before them is in neither set."""
    d = positioned(spark, folder)
    split = (F.when(F.col("pos") >= F.col("n") - TAIL_ROWS, "validate")
             .when(F.col("pos") >= F.col("n") - TAIL_ROWS - TAIL_GAP, "gap")
             .otherwise("train"))
    return d.select("feeder_id", "times", split.alias("split"))


def split_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Sequential split: the last ceil(3n/10) rows evaluate."""
    d = positioned(spark, folder)
    n_eval = ceil_fraction(F.col("n"), EVAL_NUM, EVAL_DEN)
    return d.select("feeder_id", "times",
                    F.when(F.col("pos") >= F.col("n") - n_eval, "eval").otherwise("train").alias("split"))


def date_range_select(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inside the training or holdout period, both ends included."""
    d = daily_series(spark, folder)
    split = (F.when(F.col(TS).between(F.lit(TRAIN_START), F.lit(TRAIN_END)), "train")
             .when(in_holdout(), "holdout"))
    return d.select("feeder_id", "times", split.alias("split")).where(F.col("split").isNotNull())


def drop_warmup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows (pos >= 300) after the first seven of them."""
    d = positioned(spark, folder)
    return d.where(F.col("pos") >= SPLIT_ROWS + 7).select("feeder_id", "times", "values")


# --- baselines ------------------------------------------------------------

def moving_average_forecast(spark: SparkSession, folder: str, w: int = 7) -> DataFrame:
    """yhat = mean of the previous `w` values for every row with `w` predecessors."""
    d = positioned(spark, folder)
    return (W.moving_average_forecast(d, KEYS, TS, "values", w)
            .select("feeder_id", "times", F.col("values").alias("y"), "yhat"))


def naive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Previous-value forecasts inside each feeder's last min(30, n) rows."""
    d = positioned(spark, folder)
    prev = F.lag("values", 1).over(ordered(KEYS, TS))
    slice_start = F.greatest(F.col("n") - TAIL_ROWS, F.lit(0))
    return (d.withColumn("yhat", prev)
            .where(F.col("pos") > slice_start)
            .select("feeder_id", "times", F.col("values").alias("y"), "yhat"))


def naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each of the last 30 days by the previous day within the slice; 30 rows give 29."""
    return naive_rows(spark, folder)


def forecast_error_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, MAE, MSE, MAPE and Huber error of the naive forecast per feeder."""
    return M.error_metrics(naive_rows(spark, folder), KEYS, which=("n_rows", "mae", "mse", "mape", "huber"))


def moving_average_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How wrong a seven-day moving average was over each feeder's last 30 days."""
    d = positioned(spark, folder)
    scored = (d.withColumn("yhat", W.trailing_mean(KEYS, TS, "values", 7))
              .where((F.col("pos") >= 7) & (F.col("pos") >= F.col("n") - TAIL_ROWS))
              .withColumnRenamed("values", "y"))
    return M.error_metrics(scored, KEYS)


# Baseline models scored by `baseline_report`: name and trailing window.
BASELINE_MODELS = (("naive", 1), ("ma7", 7), ("ma30", 30))
# Moving-average windows compared by `baseline_model_selection`.
SELECTION_WINDOWS = (1, 7, 14, 28, 91)
RECENT_ROWS = 91


def baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Naive, weekly and monthly moving-average accuracy over each feeder's last 91 rows.

    All three forecasts come from one Window node; the rows are then unpivoted
    to (feeder, model) groups for one aggregation.
    """
    d = positioned(spark, folder)
    cols = [F.when(F.col("pos") >= w, W.trailing_mean(KEYS, TS, "values", w)).alias(name)
            for name, w in BASELINE_MODELS]
    wide = d.select("feeder_id", "pos", "n", F.col("values").alias("y"), *cols)
    long = wide.select(
        "feeder_id", "pos", "n", "y",
        F.inline(F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("yhat"))
                           for name, _ in BASELINE_MODELS])),
    ).where((F.col("pos") >= F.col("n") - RECENT_ROWS) & F.col("yhat").isNotNull())
    return M.error_metrics(long, ["feeder_id", "model"], which=("n_rows", "mae", "mse", "median_ae", "r2"))


def baseline_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Per feeder the moving-average window with the least recent MAE, smallest window on ties."""
    d = positioned(spark, folder)
    cols = [W.trailing_mean(KEYS, TS, "values", w).alias(f"ma{w}") for w in SELECTION_WINDOWS]
    evaluated = (d.select("feeder_id", "pos", "n", "values", *cols)
                 .where(F.col("pos") >= F.greatest(F.col("n") - RECENT_ROWS, F.lit(RECENT_ROWS))))
    agg = evaluated.groupBy("feeder_id").agg(
        F.count(F.lit(1)).alias("n_eval"),
        *[F.avg(F.abs(F.col("values") - F.col(f"ma{w}"))).alias(f"mae{w}") for w in SELECTION_WINDOWS],
    )
    best = F.array_min(F.array(*[F.struct(F.col(f"mae{w}").alias("mae"), F.lit(w).alias("w"))
                                 for w in SELECTION_WINDOWS]))
    return agg.select("feeder_id", best["w"].cast("int").alias("best_window"), best["mae"].alias("mae"), "n_eval")


def holdout_first_predictions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The first three holdout days of each feeder that have a seven-day moving average."""
    d = positioned(spark, folder)
    fc = (d.withColumn("yhat", W.trailing_mean(KEYS, TS, "values", 7))
          .where((F.col("pos") >= 7) & in_holdout()))
    ranked = fc.withColumn("rank", F.row_number().over(ordered(KEYS, TS)))
    return ranked.where(F.col("rank") <= k).select("feeder_id", F.col("rank").cast("int"), "times", "yhat")


def forecast_cross_holdout(spark: SparkSession, folder: str, w: int = 7) -> DataFrame:
    """Pair each feeder's one-step forecast made at the end of training with every holdout row.

    Training rows are the earliest rows of a feeder, so the forecast origin and
    the mean of the last min(7, m) training values come from whole-series window
    aggregates; no join and no second shuffle are needed.
    """
    d = with_position(daily_series(spark, folder), KEYS, TS, n=None)
    is_train = F.col(TS) <= F.lit(TRAIN_END)
    allw = whole(KEYS, TS)
    d = d.select("*",
                 F.max(F.when(is_train, F.col(TS))).over(allw).alias("origin"),
                 F.sum(F.when(is_train, 1).otherwise(0)).over(allw).alias("m"))
    last_train = (F.col("pos") < F.col("m")) & (F.col("pos") >= F.col("m") - w)
    d = d.withColumn("yhat", F.avg(F.when(last_train, F.col("values"))).over(allw))
    return (d.where(in_holdout() & F.col("origin").isNotNull())
            .select("feeder_id", "origin", "yhat", "times", "values"))


# --- windows --------------------------------------------------------------

WINDOW = 30


def windows_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Examples of 30 consecutive values labelled with the next one; n - 30 per feeder."""
    d = daily_series(spark, folder)
    return W.windows_to_one(d, KEYS, TS, "values", WINDOW).select("feeder_id", "times", "x", "label")


def windows_to_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Examples whose labels are the inputs shifted one step ahead; n - 30 per feeder."""
    d = daily_series(spark, folder)
    return W.windows_to_sequence(d, KEYS, TS, "values", WINDOW).select("feeder_id", "times", "x", "labels")


def inference_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows of 30 values ending at each row, the last forecasting past the data; n - 29 per feeder."""
    d = daily_series(spark, folder)
    return W.inference_windows(d, KEYS, TS, "values", WINDOW).select("feeder_id", F.col("times").alias("origin"), "x")


# Shuffle seed, epochs shown and batch size of `training_batches`.
BATCH_SEED, BATCH_EPOCHS, BATCH_SIZE = 51, (0, 1, 2), 16


def seeded_batches(windows: DataFrame, keys: list[str], ts: str, seed: int, epochs, batch_size: int) -> DataFrame:
    """Per series and epoch, a seeded random order of the examples cut into batches.

    The order is a 64-bit hash of (seed, epoch, series, time), so it depends
    only on those and never on partitioning or arrival order.
    """
    ex = windows.select(*keys, ts, F.explode(F.array(*[F.lit(e) for e in epochs])).alias("epoch"))
    key = F.xxhash64(F.lit(seed), F.col("epoch"), *[F.col(k) for k in keys], F.col(ts))
    order = Window.partitionBy(*keys, "epoch").orderBy(key, F.col(ts))
    ranked = ex.withColumn("_r", F.row_number().over(order) - 1)
    return ranked.select(*keys, F.col("epoch").cast("int"), ts,
                         (F.col("_r") / batch_size).cast("int").alias("batch"),
                         (F.col("_r") % batch_size).cast("int").alias("slot"))


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded per-epoch mini-batches of 16 over each feeder's training windows (label pos < 300)."""
    d = with_position(daily_series(spark, folder), KEYS, TS, n=None)
    win = W.windows_to_one(d, KEYS, TS, "values", WINDOW).where(F.col("pos") < SPLIT_ROWS)
    return seeded_batches(win, KEYS, TS, BATCH_SEED, BATCH_EPOCHS, BATCH_SIZE)


# --- lag tables -----------------------------------------------------------

def lag_table(d: DataFrame) -> DataFrame:
    """values, day of week (1 = Sunday) and the 20 previous values, leading rows kept."""
    out = W.lag_matrix(d.select("feeder_id", "times", "values"), KEYS, TS, "values", N_LAGS)
    return out.select("feeder_id", "times", "values", day_of_week("times").alias("dow"),
                      *[f"values_{k}" for k in range(1, N_LAGS + 1)])


LAG_TABLE_NAME = "daily_lag_table"


def daily_lag_table(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the lag table of D as a named table, replacing any earlier one."""
    return replace_table(lag_table(daily_series(spark, folder)), LAG_TABLE_NAME)


def impute_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Fill NULL lags with the feeder's training-row mean (first n - ceil(3n/10) rows)."""
    d = with_position(daily_series(spark, folder), KEYS, TS)
    lt = W.lag_matrix(d, KEYS, TS, "values", N_LAGS).withColumn("dow", day_of_week("times"))
    n_train = F.col("n") - ceil_fraction(F.col("n"), EVAL_NUM, EVAL_DEN)
    allw = whole(KEYS, TS)
    filled = [F.coalesce(F.col(f"values_{k}"),
                         F.avg(F.when(F.col("pos") < n_train, F.col(f"values_{k}"))).over(allw)).alias(f"values_{k}")
              for k in range(1, N_LAGS + 1)]
    return lt.select("feeder_id", "times", "values", "dow", *filled)


def holdout_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lags computed within each feeder's holdout rows alone; history before the holdout is not used."""
    return lag_table(daily_series(spark, folder).where(in_holdout()))


def holdout_lag_features_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Lags computed over the full history, then only holdout rows kept."""
    return lag_table(daily_series(spark, folder)).where(in_holdout())


# --- gap filling and decomposition ---------------------------------------

def regular_grid(d: DataFrame) -> DataFrame:
    """Every date from a feeder's first to last day; missing days linearly interpolated.

    Each present row emits itself and the missing days up to the next present
    row, so the fill is one window pass plus a generator, with no join.
    """
    w = ordered(KEYS, TS)
    nx = d.select("feeder_id", "times", "values",
                  F.lead("times").over(w).alias("_nt"), F.lead("values").over(w).alias("_nv"))
    last_day = F.coalesce(F.date_sub("_nt", 1), F.col("times"))
    days = nx.select("*", F.explode(F.sequence(F.col("times"), last_day)).alias("_d"))
    frac = F.datediff("_d", "times") / F.datediff("_nt", "times")
    value = F.when(F.col("_d") == F.col("times"), F.col("values")).otherwise(
        F.col("values") + (F.col("_nv") - F.col("values")) * frac)
    return days.select("feeder_id", F.col("_d").alias("times"), value.alias("values"),
                       (F.col("_d") != F.col("times")).alias("filled"))


def regular_grid_fill(spark: SparkSession, folder: str) -> DataFrame:
    return regular_grid(daily_series(spark, folder))


PERIOD = 7


def decompose(grid: DataFrame, period: int = PERIOD, keep: Sequence[str] = ()) -> DataFrame:
    """Classical additive decomposition on a complete daily grid.

    trend: centred mean of `period` rows (NULL near the ends); seasonal: the
    per-phase mean of values - trend, centred to sum to zero; residual: the rest.
    Columns named in `keep` are carried along.
    """
    half = period // 2
    w = ordered(KEYS, TS)
    allw = whole(KEYS, TS)
    g = grid.select("feeder_id", "times", "values", *keep,
                    F.datediff("times", F.min("times").over(allw)).alias("g"))
    centred = w.rowsBetween(-half, half)
    g = g.select("*", F.when(F.count("values").over(centred) == period,
                             F.avg("values").over(centred)).alias("trend"))
    g = g.withColumn("phase", F.col("g") % period)
    by_phase = Window.partitionBy("feeder_id", "phase")
    g = g.withColumn("raw", F.avg(F.col("values") - F.col("trend")).over(by_phase))
    first_cycle = F.col("g") < period
    g = g.select("*",
                 F.avg(F.when(first_cycle, F.col("raw"))).over(Window.partitionBy("feeder_id")).alias("_raw_mean"),
                 F.count(F.when(first_cycle, F.col("raw"))).over(Window.partitionBy("feeder_id")).alias("_raw_n"))
    seasonal = F.when(F.col("_raw_n") == period, F.col("raw") - F.col("_raw_mean"))
    g = g.withColumn("seasonal", seasonal)
    return g.select("feeder_id", "times", "values", "trend", "seasonal",
                    (F.col("values") - F.col("trend") - F.col("seasonal")).alias("residual"), *keep)


def classical_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return decompose(regular_grid(daily_series(spark, folder)))
