"""Baselines learned per source from history: daily volume forecasts and value anomaly scores.

Both models are a handful of numbers per source, learned with distributed
aggregates (windowed means over one row per source-day; approximate medians
merged map-side), then applied to every row through a size-checked
broadcast join. No row leaves the executors and no source is gathered into
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.columns import utc_date, utc_week_start
from sluice.operators.common import broadcast_if_small
from sluice.operators.outliers import valid_value
from sluice.session import as_utc, checkpoint_root, materialize

# Scale factor turning a median absolute deviation into a normal-equivalent deviation.
MAD_TO_SIGMA = 1.4826


def daily_volume(readings: DataFrame) -> DataFrame:
    """Rows per source and UTC day, with days without rows filled in as 0.

    Each source's calendar runs from its first day with data to the last day
    seen in any reading, so a source that goes quiet shows zero-volume days.
    It is generated per source with ``sequence`` (no cross join); the last
    day is a scalar subquery.
    """
    daily = readings.filter(F.col("timestamp").isNotNull()).groupBy(
        "source_id", utc_date("timestamp").alias("reading_date")).agg(F.count(F.lit(1)).alias("rows"))
    checkpoint_root(readings.sparkSession)
    daily = materialize(daily)  # used three times below, and small: a row per source and day
    last_day = daily.agg(F.max("reading_date")).scalar()
    spans = daily.groupBy("source_id").agg(F.min("reading_date").alias("d0")).withColumn("d1", last_day)
    calendar = spans.select("source_id", F.explode(F.sequence("d0", "d1")).alias("reading_date"))
    return calendar.join(daily, ["source_id", "reading_date"], "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))


def volume_forecast(readings: DataFrame, sources: DataFrame | None = None, history_days: int = 14,
                    min_history: int = 7, k: float = 3.0) -> DataFrame:
    """Forecast each source-day's row count from the preceding days and flag departures.

    The forecast is the mean of the previous ``history_days`` days; the band
    is k times the larger of their standard deviation and the Poisson
    deviation sqrt(forecast). Days with fewer than ``min_history`` days of
    history get a forecast but are never flagged.
    """
    daily = daily_volume(readings)
    w = Window.partitionBy("source_id").orderBy("reading_date").rowsBetween(-history_days, -1)
    scored = daily.select(
        "source_id", "reading_date", "rows",
        F.avg("rows").over(w).alias("forecast"),
        F.stddev_samp("rows").over(w).alias("_sd"),
        F.count(F.lit(1)).over(w).alias("history_days"))
    spread = F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.sqrt(F.coalesce(F.col("forecast"), F.lit(0.0))),
                        F.lit(1.0))
    lower = F.greatest(F.lit(0.0), F.col("forecast") - F.lit(float(k)) * spread)
    upper = F.col("forecast") + F.lit(float(k)) * spread
    out = scored.select(
        "source_id", "reading_date", "rows", "forecast",
        lower.alias("lower"), upper.alias("upper"),
        F.col("history_days").cast("int"),
        F.coalesce((F.col("history_days") >= min_history)
                   & ((F.col("rows") < lower) | (F.col("rows") > upper)), F.lit(False)).alias("flagged"))
    if sources is not None:
        names = sources.select("source_id", "source_name", "active")
        out = out.join(names, "source_id", "left")
    return out


def value_model(readings: DataFrame, train_until=None, accuracy: int = 1_000) -> DataFrame:
    """Per source: robust centre (median) and scale (MAD) of its historical values.

    The medians come from quantile sketches with a rank error of 1/accuracy
    (0.1% by default), which keeps each source's buffer small when there are
    many sources per task.
    """
    train = readings.filter(valid_value("value"))
    if train_until is not None:
        train = train.filter(F.col("timestamp") < F.lit(as_utc(train_until)))
    medians = train.groupBy("source_id").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"),
        F.count(F.lit(1)).alias("train_rows"))
    deviations = train.select("source_id", "value").join(broadcast_if_small(medians), "source_id")
    mad = deviations.groupBy("source_id").agg(
        F.first("median").alias("median"), F.first("train_rows").alias("train_rows"),
        F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5, accuracy).alias("mad"))
    return mad.withColumn("scale", F.col("mad") * F.lit(MAD_TO_SIGMA))


def value_anomaly(readings: DataFrame, sources: DataFrame | None = None, train_until=None,
                  k: float = 3.5) -> DataFrame:
    """Score every reading by its robust distance from its source's learned centre.

    score = |value - median| / (1.4826 x MAD); NaN values score as anomalies,
    NULL values are not scored. A reading outside the source's declared
    [lo, hi] range is flagged as well when ``sources`` is given.
    """
    model = broadcast_if_small(value_model(readings, train_until))
    scored = readings.select("id", "batch_id", "source_id", "timestamp", "value").join(model, "source_id", "left")
    if sources is not None:
        scored = scored.join(sources.select("source_id", "lo", "hi"), "source_id", "left")
    v = F.col("value")
    score = F.when(F.isnan(v), F.lit(float("inf"))).otherwise(
        F.abs(v - F.col("median")) / F.when(F.col("scale") > 0, F.col("scale")))
    exact_zero_scale = (F.col("scale") == 0) & (v != F.col("median"))
    out_of_declared = (F.col("lo").isNotNull() & (v < F.col("lo"))) | (F.col("hi").isNotNull() & (v > F.col("hi"))) \
        if sources is not None else F.lit(False)
    anomalous = v.isNotNull() & (F.coalesce(score > F.lit(float(k)), F.lit(False)) | F.coalesce(exact_zero_scale, F.lit(False))
                                 | F.coalesce(out_of_declared, F.lit(False)))
    return scored.select("id", "batch_id", "source_id", "timestamp", "value",
                         F.col("median").alias("baseline"), F.col("scale"),
                         score.alias("anomaly_score"), anomalous.alias("is_anomaly"))


def weekly_value_drift(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Per source and UTC week: value statistics and the shift of the mean from the week before.

    ``shift`` is (mean - previous mean) / previous sample deviation; a week is
    flagged when its absolute shift exceeds ``k``. Weeks are aggregated
    first, so the window runs over one row per source-week.
    """
    weekly = readings.filter(valid_value("value") & F.col("timestamp").isNotNull()).groupBy(
        "source_id", utc_week_start("timestamp").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"))
    w = Window.partitionBy("source_id").orderBy("week_start")
    prev_mean, prev_sd = F.lag("mean_value").over(w), F.lag("stddev_value").over(w)
    shift = F.when(prev_sd > 0, (F.col("mean_value") - prev_mean) / prev_sd)
    return weekly.select("source_id", "week_start", "rows", "mean_value", "stddev_value",
                         shift.alias("shift")).withColumn(
        "drifted", F.coalesce(F.abs(F.col("shift")) > F.lit(float(k)), F.lit(False)))
