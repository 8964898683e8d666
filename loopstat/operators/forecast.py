"""Peak travel-time forecasting and detector anomaly scores.

The forecast learns, from corridor peak travel times before a cutoff date,
one typical value per highway, period and day type (weekday or weekend).
Whether that value is the mean or the median is chosen by a backtest on the
last weeks before the cutoff. The model is a small table saved with its
cutoff; prediction is a join.

Anomaly scores compare each detector-day with the whole population using
robust z-scores. The medians and median absolute deviations come from
mergeable percentile sketches; only those ten numbers reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopstat.functions.timecols import LOCAL_TZ, local_date, to_date
from loopstat.operators.travel import corridor_peak_travel_time
from loopstat.session import scratch_path

MODEL_KEYS = ["highwayid", "period", "day_type"]


def _day_type(col: str = "local_date"):
    return F.when(F.weekday(col) >= 5, F.lit("weekend")).otherwise(F.lit("weekday"))


def peak_targets(buckets: DataFrame, stations: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Non-null corridor peak travel times with their day type."""
    p = corridor_peak_travel_time(buckets, stations, tz=tz).where(F.col("travel_minutes").isNotNull())
    return p.withColumn("day_type", _day_type())


def _group_stats(train: DataFrame) -> DataFrame:
    return train.groupBy(*MODEL_KEYS).agg(
        F.avg("travel_minutes").alias("mean_minutes"),
        F.percentile("travel_minutes", 0.5).alias("median_minutes"),
        F.count(F.lit(1)).alias("days"))


def _mae(stats: DataFrame, rows: DataFrame, col: str) -> float | None:
    j = rows.join(stats, MODEL_KEYS, "inner")
    v = j.agg(F.avg(F.abs(F.col(col) - F.col("travel_minutes")))).first()[0]
    return None if v is None else float(v)


def fit_travel_time_model(targets: DataFrame, cutoff, backtest_days: int = 14) -> DataFrame:
    """Train on targets before ``cutoff``; one row per highway, period and day type.

    ``estimate`` is the group's mean or median, whichever had the lower mean
    absolute error when refit without the last ``backtest_days`` before the
    cutoff and scored on them. Fallbacks per highway and period, and overall,
    cover groups without training rows.
    """
    c = to_date(cutoff)
    train = targets.where(F.col("local_date") < F.lit(c))
    split = c - dt.timedelta(days=backtest_days)
    early = _group_stats(train.where(F.col("local_date") < F.lit(split)))
    late = train.where(F.col("local_date") >= F.lit(split))
    mae_mean, mae_median = _mae(early, late, "mean_minutes"), _mae(early, late, "median_minutes")
    use_median = mae_mean is not None and mae_median is not None and mae_median < mae_mean
    stats = _group_stats(train)
    chosen = "median_minutes" if use_median else "mean_minutes"
    fallback = train.groupBy("highwayid", "period").agg(F.avg("travel_minutes").alias("fallback_minutes"))
    overall = train.agg(F.avg("travel_minutes")).first()[0]
    model = stats.join(fallback, ["highwayid", "period"], "left")
    return model.select(*MODEL_KEYS, F.col(chosen).alias("estimate"), "days", "fallback_minutes",
                        F.lit(overall).cast("double").alias("overall_minutes"),
                        F.lit(chosen.replace("_minutes", "")).alias("estimator"), F.lit(c).alias("cutoff"))


def predict_travel_times(model: DataFrame, targets: DataFrame, cutoff) -> DataFrame:
    """Predicted peak minutes for every target row on or after ``cutoff``.

    The first positive estimate counts: of the row's group, of its highway and period, or overall.
    """
    c = to_date(cutoff)
    rows = targets.where(F.col("local_date") >= F.lit(c)).select("highwayid", "local_date", "period", "day_type")
    exact = model.select(*MODEL_KEYS, "estimate")
    per_hp = model.groupBy("highwayid", "period").agg(F.first("fallback_minutes").alias("fallback_minutes"))
    overall = model.agg(F.first("overall_minutes")).first()[0]
    j = rows.join(exact, MODEL_KEYS, "left").join(per_hp, ["highwayid", "period"], "left")
    pred = F.coalesce(*[F.when(x > 0, x) for x in (
        F.col("estimate"), F.col("fallback_minutes"), F.lit(overall).cast("double"))])
    return j.select("highwayid", "local_date", "period", pred.alias("predicted_minutes"))


def travel_time_forecast(buckets: DataFrame, stations: DataFrame, cutoff="2026-11-02", tz: str = LOCAL_TZ,
                         model_path: str | None = None, predictions_path: str | None = None) -> DataFrame:
    """Forecast peak corridor travel times for the days on or after ``cutoff``.

    With paths given, the model (with its cutoff) and the predictions are
    written as Parquet.
    """
    targets = peak_targets(buckets, stations, tz)
    model = fit_travel_time_model(targets, cutoff)
    if model_path:
        model.write.mode("overwrite").parquet(model_path)
        model = model.sparkSession.read.parquet(model_path)
    pred = predict_travel_times(model, targets, cutoff)
    if predictions_path:
        pred.write.mode("overwrite").parquet(predictions_path)
        pred = pred.sparkSession.read.parquet(predictions_path)
    return pred


def detector_day_features(readings: DataFrame, detectors: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per detector and local date: volume of data, bad values, stuckness and disagreement with its station."""
    r = readings.where(F.col("starttime").isNotNull()).join(
        detectors.select("detectorid", "stationid"), "detectorid", "inner")
    bad = (F.col("speed") < 0) | (F.col("speed") > 200) | (F.col("speed").isNull() & (F.col("volume") > 0))
    g = r.groupBy("detectorid", "stationid", local_date("starttime", tz).alias("local_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("_bad"),
        F.count_if(F.coalesce(F.col("volume") == 0, F.lit(False))).alias("_zero"),
        F.approx_count_distinct(F.struct("volume", "speed")).alias("_distinct"),
        F.sum(F.when((F.col("speed") >= 0) & (F.col("speed") <= 200), F.col("speed") * F.col("volume"))).alias("_sv"),
        F.sum(F.when((F.col("speed") >= 0) & (F.col("speed") <= 200), F.col("volume"))).alias("_v"))
    station = g.groupBy("stationid", "local_date").agg(
        F.try_divide(F.sum("_sv"), F.sum("_v")).alias("_station_speed"))
    g = g.join(station, ["stationid", "local_date"], "left")
    own = F.when(F.col("_v") > 0, F.col("_sv") / F.col("_v"))
    gap = F.when(F.col("_station_speed") > 0, F.abs(own - F.col("_station_speed")) / F.col("_station_speed"))
    return g.select("detectorid", "local_date", "readings",
                    (F.col("_bad") / F.col("readings")).alias("invalid_share"),
                    (F.col("_zero") / F.col("readings")).alias("zero_share"),
                    (F.col("_distinct") / F.col("readings")).alias("distinct_share"),
                    F.coalesce(gap, F.lit(0.0)).alias("speed_gap"))


# Each feature with its least scale: smaller deviations are ordinary even where most detectors agree exactly.
FEATURES = {"readings": 0.0, "invalid_share": 0.05, "zero_share": 0.1, "distinct_share": 0.1, "speed_gap": 0.1}


def detector_anomaly_scores(readings: DataFrame, detectors: DataFrame, threshold: float = 3.5,
                            tz: str = LOCAL_TZ) -> DataFrame:
    """Score each detector-day by how far its features sit from the population's.

    Each feature gets a robust z-score ``|x - median| / (1.4826 * MAD)``,
    with a least scale for each feature; the score is the largest of them and
    ``flagged`` marks scores above ``threshold``.
    """
    f = detector_day_features(readings, detectors, tz)
    path = scratch_path(f.sparkSession, "detector-day-features")
    f.write.parquet(path)
    f = f.sparkSession.read.parquet(path)
    med = f.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in FEATURES]).first()
    centre = {c: float(med[c] or 0.0) for c in FEATURES}
    dev = f.agg(*[F.percentile_approx(F.abs(F.col(c) - F.lit(centre[c])), 0.5, 10000).alias(c)
                  for c in FEATURES]).first()
    least = FEATURES | {"readings": max(1.0, centre["readings"])}
    spread = {c: max(float(dev[c] or 0.0) * 1.4826, least[c]) for c in FEATURES}
    zs = []
    for c in FEATURES:
        distance = F.abs(F.col(c) - F.lit(centre[c]))
        zs.append(distance / F.lit(spread[c]))
    score = F.greatest(*zs)
    return f.select("detectorid", "local_date", *FEATURES, score.alias("score"),
                    (score > F.lit(threshold)).alias("flagged"))
