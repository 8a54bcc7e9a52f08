"""Jobs over the landed intraday readings: cleaning, rollups, features and ridge models.

Every job starts from `actual_readings` and/or `planned_readings`.  Repeats and
revisions are reduced per (feeder, ts) with a map-side partial aggregate
before any shuffle; windows over a feeder or a zone run only on reduced rows,
which hold at most one row per interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.timeparse import (
    day_of_week,
    hour_of_day,
    wall_clock_epoch_seconds,
    weekday_name,
)
from gridcast.models.moments import merge_moments, moments, moments_schema
from gridcast.models.ridge import fit_ridge, predict_linear, ridge_from_moments
from gridcast.operators import metrics as M
from gridcast.operators import readings as R
from gridcast.operators import windows as W
from gridcast.operators.series import ordered
from gridcast.sources.catalog import read_if_exists, source_key, upsert_latest
from gridcast.sources.tables import ACTUAL_READINGS, PLANNED_READINGS, read_table, table_path
from gridcast.session import work_path

RIDGE_FEATURES = ["pro_lag1", "pre_lag1", "hour"]
RIDGE_PENALTY = 0.1


def _actual(spark, folder):
    return read_table(spark, folder, "actual_readings")


def _planned(spark, folder):
    return read_table(spark, folder, "planned_readings")


def latest_actual(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_readings(_actual(spark, folder), ["dem"])


def latest_planned(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_readings(_planned(spark, folder), ["pro", "pre"])


# --- cleaning ---------------------------------------------------------------

def readings_exact_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct landed row once; revisions and the doubled hour all survive."""
    return _actual(spark, folder).distinct()


def readings_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the current revision of every actual reading into the persistent readings table.

    The table is keyed by (feeder_id, ts) and partitioned by local day, so a
    later delivery rewrites only the days it touches.  Rerunning is idempotent.
    """
    latest = latest_actual(spark, folder).withColumn("day", F.to_date("ts_local"))
    table = upsert_latest(latest, work_path(spark, "tables", "actual_readings_current", source_key(folder)),
                          R.READING_KEYS, R.ARRIVAL_ORDER, ["ts_local", "dem", "day"], "day")
    return table.select("feeder_id", "ts", "ts_local", "dem", "received_at", "batch_id")


def readings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with an unknown feeder or an invalid local time, with the reason."""
    feeders = read_table(spark, folder, "feeders")
    return (R.quarantine_reasons(_actual(spark, folder), feeders, "actual")
            .unionByName(R.quarantine_reasons(_planned(spark, folder), feeders, "planned")))


def feed_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, distinct rows, valid keys and feeders per feed and normalised zone."""
    return (R.delivery_counts(_actual(spark, folder), "actual")
            .unionByName(R.delivery_counts(_planned(spark, folder), "planned")))


def series_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How dirty each feeder's landed actual readings are."""
    return R.quality_report(_actual(spark, folder))


# --- calendar and rollups -------------------------------------------------------

def intraday_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch seconds of the wall clock, hour, weekday name and day-of-week number."""
    latest = latest_actual(spark, folder)
    return latest.select("feeder_id", "ts", "ts_local",
                         wall_clock_epoch_seconds("ts_local").alias("id"),
                         hour_of_day("ts_local").alias("hour"),
                         weekday_name("ts_local").alias("weekday"),
                         day_of_week("ts_local").alias("dow"))


def intraday_to_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Current demand per feeder and local day with the number of intervals behind it."""
    latest = latest_actual(spark, folder).where(F.col("dem").isNotNull())
    return (latest.groupBy("feeder_id", F.to_date("ts_local").alias("day"))
            .agg(F.sum("dem").alias("dem_sum"), F.count(F.lit(1)).alias("n_intervals")))


def _zone_map(spark, folder):
    return R.feeder_zones(read_table(spark, folder, "feeders"), read_table(spark, folder, "grid_zones"))


def zone_daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily MWh per grid zone.

    Readings are first summed per (feeder, day), so the join to the zone map and
    the zone aggregation see one row per feeder and day instead of one per
    interval; the large zone is combined map-side like any other.
    """
    latest = latest_actual(spark, folder).where(F.col("dem").isNotNull())
    per_feeder_day = (latest.groupBy("feeder_id", F.to_date("ts_local").alias("day"))
                      .agg(F.sum("dem").alias("dem"), F.count(F.lit(1)).alias("n")))
    z = per_feeder_day.join(_zone_map(spark, folder), "feeder_id")
    return (z.groupBy("zone_code", "day")
            .agg(F.sum(R.energy_mwh()).alias("mwh"),
                 F.count(F.lit(1)).alias("n_feeders"),
                 F.sum("n").alias("n_readings")))


def zone_intraday_moving_average(spark: SparkSession, folder: str, w: int = 6,
                                 block_rows: int = 65536) -> DataFrame:
    """Each zone's intraday MWh series and the mean of its six previous rows.

    The zone series is one row per (zone, interval) after a partial aggregate
    over its feeders.  The trailing mean then runs per block of consecutive
    intervals with a six-row halo from the previous block, so no task holds a
    whole zone, however large the zone or long the span.
    """
    latest = latest_actual(spark, folder).where(F.col("dem").isNotNull())
    z = latest.join(_zone_map(spark, folder), "feeder_id")
    series = z.groupBy("zone_code", "ts_local").agg(F.sum(R.energy_mwh()).alias("mwh"))
    out = W.blocked_trailing_mean(series, ["zone_code"], "ts_local", "mwh", w, F.to_date("ts_local"), "ma6",
                                  block_rows)
    return out.where(F.col("ma6").isNotNull()).select("zone_code", "ts_local", "mwh", "ma6")


# Default season per reading interval in minutes.
SEASON_BY_GAP = {1440: 7, 60: 24, 10: 144}


def infer_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Most common gap between consecutive current readings per feeder, smallest on ties."""
    times = latest_actual(spark, folder).select("feeder_id", "ts_local").distinct()
    gap = F.timestamp_diff("MINUTE", F.lag("ts_local").over(ordered(["feeder_id"], "ts_local")), F.col("ts_local"))
    gaps = times.select("feeder_id", gap.alias("gap"))
    counts = gaps.groupBy("feeder_id", "gap").agg(F.count(F.lit(1)).alias("c"))
    per_feeder = counts.groupBy("feeder_id").agg(
        F.min_by("gap", F.struct(F.col("gap").isNull(), -F.col("c"), F.col("gap"))).alias("_best"),
        F.sum(F.when(F.col("gap").isNotNull(), F.col("c")).otherwise(0)).alias("n_gaps"),
    )
    gap_minutes = F.col("_best").cast("long")
    season = F.lit(None).cast("int")
    for g, s in SEASON_BY_GAP.items():
        season = F.when(gap_minutes == g, F.lit(s)).otherwise(season)
    return per_feeder.select("feeder_id", gap_minutes.alias("gap_minutes"),
                             F.col("n_gaps").cast("long"), season.alias("season"))


# --- regression features and models ---------------------------------------------

def feature_rows(actual: DataFrame, planned: DataFrame) -> DataFrame:
    """Intraday regression features from landed actual and planned readings.

    Both feeds are reduced to their current revisions alone, inner-joined on
    (feeder_id, ts), ordered by wall-clock time per feeder, and given the
    previous joined row's `pro` and `pre`.  Rows with `pro_lag1 > 0` remain,
    which also drops each feeder's first row.
    """
    return lagged_features(joined_readings(actual, planned))


def joined_readings(actual: DataFrame, planned: DataFrame) -> DataFrame:
    """Current revisions of both feeds, paired by feeder and time."""
    a = R.latest_readings(actual, ["dem"]).select("feeder_id", "ts", "ts_local", "dem")
    p = R.latest_readings(planned, ["pro", "pre"]).select("feeder_id", "ts", "pro", "pre")
    return a.join(p, ["feeder_id", "ts"])


def lagged_features(joined: DataFrame) -> DataFrame:
    w = ordered(["feeder_id"], "ts_local")
    feats = joined.select(
        "feeder_id", "ts", F.col("dem").alias("label"),
        wall_clock_epoch_seconds("ts_local").alias("id"),
        hour_of_day("ts_local").alias("hour"),
        weekday_name("ts_local").alias("weekday"),
        F.lag("pro").over(w).alias("pro_lag1"),
        F.lag("pre").over(w).alias("pre_lag1"),
        "pro", "pre")
    return feats.where(F.col("pro_lag1") > 0)


def intraday_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return feature_rows(_actual(spark, folder), _planned(spark, folder))


def training_rows(features: DataFrame) -> DataFrame:
    return features.where(F.col("label").isNotNull() & F.col("pro_lag1").isNotNull()
                          & F.col("pre_lag1").isNotNull())


def ridge_models(features: DataFrame) -> DataFrame:
    """Per-feeder ridge fit of demand on lagged schedule, lagged forecast and hour."""
    return fit_ridge(training_rows(features), ["feeder_id"], RIDGE_FEATURES, "label", reg=RIDGE_PENALTY)


MODEL_COLUMNS = ["feeder_id", "n_train", "intercept", "coef_pro_lag1", "coef_pre_lag1", "coef_hour"]


def store_models(models: DataFrame, path: str) -> DataFrame:
    """Save a model table, replacing an earlier save, and return it as read back."""
    models.select(*MODEL_COLUMNS).write.mode("overwrite").parquet(path)
    return models.sparkSession.read.parquet(path)


def intraday_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and store the per-feeder ridge models; returns the stored model table."""
    models = ridge_models(intraday_feature_table(spark, folder))
    return store_models(models, work_path(spark, "models", "intraday_ridge")).select(*MODEL_COLUMNS)


def intraday_ridge_score_in_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each feeder's model applied to its own training rows."""
    feats = intraday_feature_table(spark, folder)
    train = training_rows(feats)
    models = fit_ridge(train, ["feeder_id"], RIDGE_FEATURES, "label", reg=RIDGE_PENALTY)
    return predict_linear(train, models, ["feeder_id"], RIDGE_FEATURES).select("feeder_id", "ts", "label", "prediction")


def next_step_predictions(features: DataFrame, models: DataFrame) -> DataFrame:
    """Current schedule and forecast fed into the lag slots; hour and ts stay the row's own."""
    rows = features.where(F.col("pro").isNotNull() & F.col("pre").isNotNull())
    return predict_linear(rows, models, ["feeder_id"], RIDGE_FEATURES, inputs=["pro", "pre", "hour"]) \
        .select("feeder_id", "ts", "hour", "prediction")


def intraday_ridge_next_step(spark: SparkSession, folder: str) -> DataFrame:
    feats = intraday_feature_table(spark, folder)
    return next_step_predictions(feats, ridge_models(feats))


def model_store_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted models under a fixed name, reload them, and score with both copies."""
    feats = intraday_feature_table(spark, folder)
    train = training_rows(feats)
    fitted = fit_ridge(train, ["feeder_id"], RIDGE_FEATURES, "label", reg=RIDGE_PENALTY).checkpoint()
    reloaded = store_models(fitted, work_path(spark, "models", "intraday_ridge_store"))
    both = predict_linear(predict_linear(train, fitted, ["feeder_id"], RIDGE_FEATURES)
                          .select("feeder_id", "ts", *RIDGE_FEATURES, "prediction"),
                          reloaded, ["feeder_id"], RIDGE_FEATURES, out="prediction_reloaded")
    return both.select("feeder_id", "ts", "prediction", "prediction_reloaded")


def run_intraday_regression(spark: SparkSession, actual_path: str, planned_path: str, out_root: str) -> DataFrame:
    """The whole intraday job from the two landed tables to stored features, models and predictions.

    Reads both tables with explicit schemas, writes the feature table, the model
    table, in-sample predictions and next-step predictions below `out_root`,
    and returns the model table.
    """
    actual = spark.read.schema(ACTUAL_READINGS).parquet(actual_path)
    planned = spark.read.schema(PLANNED_READINGS).parquet(planned_path)
    feats_path = f"{out_root}/features"
    feature_rows(actual, planned).write.mode("overwrite").parquet(feats_path)
    feats = spark.read.parquet(feats_path)
    models = store_models(ridge_models(feats), f"{out_root}/models")
    train = training_rows(feats)
    (predict_linear(train, models, ["feeder_id"], RIDGE_FEATURES)
     .select("feeder_id", "ts", "label", "prediction")
     .write.mode("overwrite").parquet(f"{out_root}/in_sample_predictions"))
    next_step_predictions(feats, models).write.mode("overwrite").parquet(f"{out_root}/next_step_predictions")
    return models.select(*MODEL_COLUMNS)


def intraday_regression_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_intraday_regression(spark, table_path(folder, "actual_readings"),
                                   table_path(folder, "planned_readings"),
                                   work_path(spark, "jobs", "intraday_regression"))


# Local time from which stored models are only watched, not trained.
WATCH_START = "2021-11-01"


def store_watched_models(features: DataFrame, root: str, until: str) -> None:
    """Fit each feeder on its rows before `until`; store the models and their training errors."""
    train = training_rows(features).where(F.col("ts") < until)
    models = store_models(ridge_models(train), f"{root}/models")
    (predict_linear(train, models, ["feeder_id"], RIDGE_FEATURES)
     .groupBy("feeder_id").agg(M.mae("label", "prediction").alias("train_mae"))
     .write.mode("overwrite").parquet(f"{root}/training_errors"))


def model_drift(features: DataFrame, root: str, since: str) -> DataFrame:
    """Error of the stored models on each day from `since` on, beside their training error; nothing is trained."""
    spark = features.sparkSession
    rows = training_rows(features).where(F.col("ts") >= since)
    (predict_linear(rows, spark.read.parquet(f"{root}/models"), ["feeder_id"], RIDGE_FEATURES)
     .select("feeder_id", "ts", "label", "prediction").write.mode("overwrite").parquet(f"{root}/predictions"))
    days = spark.read.parquet(f"{root}/predictions").groupBy(
        "feeder_id", F.substring("ts", 1, 10).cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), M.mae("label", "prediction").alias("mae"))
    return days.join(spark.read.parquet(f"{root}/training_errors"), "feeder_id")


def stored_model_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feeder's stored model misses on new days, to tell when to train it again."""
    root = work_path(spark, "jobs", "model_drift", source_key(folder))
    intraday_feature_table(spark, folder).write.mode("overwrite").parquet(f"{root}/features")
    features = spark.read.parquet(f"{root}/features")
    store_watched_models(features, root, WATCH_START)
    return model_drift(features, root, WATCH_START)


MOMENT_COLUMNS = [*RIDGE_FEATURES, "label"]


def take_in_days(actual: DataFrame, planned: DataFrame, root: str, since: str, until: str | None = None) -> None:
    """Store, for each feeder and day in [since, until), the moments that the ridge models need.

    Earlier readings are not read: the first row of a day takes its lags from the last row stored for
    an earlier day.  A day that is taken in again, with revised readings, replaces its moments; the day
    after it must follow if its own lags are to change.
    """
    spark = actual.sparkSession
    inside = (F.col("ts") >= since) & (F.col("ts") < until if until else F.lit(True))
    day = F.substring("ts", 1, 10).alias("day")
    joined = joined_readings(actual.where(inside), planned.where(inside)).checkpoint()
    rows = joined
    last_rows = read_if_exists(spark, f"{root}/last_rows", f"day string, {LAST_ROW}")
    if last_rows is not None:
        before = last_rows.where(F.col("day") < since).drop("day")
        rest = F.struct(*[c for c in before.columns if c != "feeder_id"])
        before = before.groupBy("feeder_id").agg(F.max_by(rest, "ts_local").alias("_last")).select("feeder_id", "_last.*")
        rows = joined.unionByName(before)
    train = training_rows(lagged_features(rows)).where(F.col("ts") >= since)
    newest = F.max_by(F.struct("ts", "ts_local", "dem", "pro", "pre"), "ts_local").alias("_last")
    for name, table in (("moments", moments(train.select("*", day), ["day", "feeder_id"], MOMENT_COLUMNS)),
                        ("last_rows", joined.groupBy(day, "feeder_id").agg(newest).select("day", "feeder_id", "_last.*"))):
        (table.repartition("day").write.partitionBy("day").option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").parquet(f"{root}/{name}"))


# What is kept of a feeder's last reading of a day.
LAST_ROW = "feeder_id long, ts string, ts_local timestamp_ntz, dem double, pro double, pre double"


def refreshed_models(spark: SparkSession, root: str) -> DataFrame:
    """The ridge models of all days taken in, from their moments alone."""
    n = len(MOMENT_COLUMNS)
    days = spark.read.schema(moments_schema("day string, feeder_id long", n)).parquet(f"{root}/moments")
    merged = merge_moments(days, ["feeder_id"], n)
    return ridge_from_moments(merged, ["feeder_id"], RIDGE_FEATURES, RIDGE_PENALTY)


def intraday_ridge_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Each feeder's intraday model, first of the days before November, then with the later days taken in."""
    root = work_path(spark, "jobs", "ridge_refresh", source_key(folder))
    actual, planned = _actual(spark, folder), _planned(spark, folder)
    take_in_days(actual, planned, root, "", WATCH_START)
    take_in_days(actual, planned, root, WATCH_START)
    return refreshed_models(spark, root).select(*MODEL_COLUMNS)


def planned_vs_actual_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far the schedule (pro) and the forecast (pre) were from measured demand, per feeder and hour.

    Current revisions of both feeds are joined on (feeder_id, ts); rows with a
    measured value count.  mae_* skip rows whose planned value is NULL; bias_pre
    is the mean of pre - dem (positive when the forecast runs high).
    """
    a = latest_actual(spark, folder).where(F.col("dem").isNotNull()).select("feeder_id", "ts", "ts_local", "dem")
    p = latest_planned(spark, folder).select("feeder_id", "ts", "pro", "pre")
    j = a.join(p, ["feeder_id", "ts"])
    return j.groupBy("feeder_id", hour_of_day("ts_local").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(F.col("dem") - F.col("pro"))).alias("mae_pro"),
        F.avg(F.abs(F.col("dem") - F.col("pre"))).alias("mae_pre"),
        F.avg(F.col("pre") - F.col("dem")).alias("bias_pre"))


def intraday_pooled_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """One ridge pipeline over every feeder's training rows, saved, reloaded and reported.

    The single-model counterpart of `intraday_ridge_fit`: the feature vector is
    assembled by MLlib and one penalised regression is fitted over all rows.
    Returns the row count, the coefficients and the in-sample MAE of the
    reloaded model.
    """
    from gridcast.models.pipeline import coefficients, fit_pooled_ridge, save_model

    train = training_rows(intraday_feature_table(spark, folder)).checkpoint()
    model = save_model(fit_pooled_ridge(train, RIDGE_FEATURES, "label", reg=RIDGE_PENALTY),
                       work_path(spark, "models", "intraday_pooled_ridge"))
    scored = model.transform(train)
    coefs = coefficients(model, RIDGE_FEATURES)
    return scored.agg(F.count(F.lit(1)).alias("n_train"), F.avg(F.abs(F.col("label") - F.col("prediction")))
                      .alias("mae")).select("n_train", *[F.lit(v).alias(k) for k, v in coefs.items()], "mae")


def zone_daily_forecast(spark: SparkSession, folder: str, w: int = 7) -> DataFrame:
    """One-step forecast of each zone's daily MWh as the mean of its seven previous days with data.

    Built on the zone daily totals; a zone's daily series holds one row per day,
    so the per-zone window stays small however large the zone.  Days with fewer
    than seven earlier rows get no forecast.
    """
    daily = zone_daily_demand(spark, folder).select("zone_code", "day", "mwh")
    win = ordered(["zone_code"], "day").rowsBetween(-w, -1)
    out = daily.select("*", F.avg("mwh").over(win).alias("yhat"), F.count("mwh").over(win).alias("_k"))
    return out.where(F.col("_k") == w).select("zone_code", "day", "mwh", "yhat")


def zone_forecast_accuracy(spark: SparkSession, folder: str, w: int = 7, recent: int = 30) -> DataFrame:
    """How well the seven-day moving average forecast each zone's daily MWh over its last 30 days.

    Scored rows are a zone's last `recent` days with data that have at least
    seven earlier days; the naive forecast (previous day with data) is the
    reference, and skill = 1 - mae_ma7 / mae_naive.
    """
    daily = zone_daily_demand(spark, folder).select("zone_code", "day", "mwh")
    o = ordered(["zone_code"], "day")
    frame = o.rowsBetween(-w, -1)
    whole_zone = o.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scored = daily.select(
        "*", F.avg("mwh").over(frame).alias("ma7"), F.count("mwh").over(frame).alias("_k"),
        F.lag("mwh").over(o).alias("naive"), (F.row_number().over(o) - 1).alias("_pos"),
        F.count(F.lit(1)).over(whole_zone).alias("_n"))
    rows = scored.where((F.col("_k") == w) & (F.col("_pos") >= F.col("_n") - recent))
    rep = rows.groupBy("zone_code").agg(F.count(F.lit(1)).alias("n_rows"),
                                        M.mae("mwh", "ma7").alias("mae_ma7"), M.mae("mwh", "naive").alias("mae_naive"))
    return rep.withColumn("skill", F.lit(1.0) - F.try_divide(F.col("mae_ma7"), F.col("mae_naive")))
