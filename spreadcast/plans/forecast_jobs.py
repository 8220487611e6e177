"""Jobs that forecast how far a post will spread, and tell how good such forecasts are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadcast.models.fits import linear_models, poisson_models
from spreadcast.models.leveling import fit_leveling, leveling_mean
from spreadcast.models.scoring import is_finite, predict_expr
from spreadcast.models.sizes import FINAL, known_outcomes, size_forecasts, size_ranges
from spreadcast.operators.curves import build_curves
from spreadcast.plans.status_jobs import labelled_curve, load_events
from spreadcast.runtime import work_path
from spreadcast.sources.sinks import write_table

# How much of a cascade an early forecast sees: its first hour, six hours or day.
EARLY_WINDOWS = (3600, 21600, 86400)


def size_from_early_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts after three days, forecast from those after six hours as older cascades teach."""
    return size_forecasts(known_outcomes(load_events(spark, root, materialize=False)))


def forecast_ranges(spark: SparkSession, root: str) -> DataFrame:
    """A range for each newer cascade's count after three days that holds it in four cases of five."""
    return size_ranges(known_outcomes(load_events(spark, root, materialize=False)))


def leveling_growth_backtest(spark: SparkSession, root: str) -> DataFrame:
    """A curve that levels off, fitted on the first 80% of each cascade's time and scored on the rest.

    ``final_size`` is the count that the cascade tends to.
    """
    curve = labelled_curve(spark, root)
    fits = fit_leveling(curve.where(F.col("split") == "train"), "cascade_id", "elapsed", "cum_count")
    miss = F.col("cum_count") - leveling_mean(F.col("final_size"), F.col("half_time"), F.col("elapsed"))
    scores = curve.join(fits.select("cascade_id", "final_size", "half_time"), "cascade_id", "left").groupBy("cascade_id").agg(
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.sqrt(F.avg(F.when(F.col("split") == "test", miss * miss))).alias("rmse"),
    )
    return scores.join(fits, "cascade_id", "left").select(
        "cascade_id", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.coalesce("status", F.lit("too_few_rows")).alias("status"),
        "final_size", "half_time", "explained", "n_test", "rmse",
    )


def early_forecast_backtest(spark: SparkSession, root: str, windows=EARLY_WINDOWS, target: int = FINAL) -> DataFrame:
    """Each cascade's count at ``target`` seconds as forecast from its first hours alone, beside the true one.

    Cascades younger than ``target`` are left out.  All windows are fitted at once: a cascade seen
    for an hour and the same one seen for a day are two keys of one fit.
    """
    curve = write_table(build_curves(load_events(spark, root)), work_path(spark, "curve"))
    known = curve.groupBy("cascade_id").agg(
        F.min("seconds").alias("first"), F.max("seconds").alias("last"),
        F.max(F.when(F.col("elapsed") <= target, F.col("cum_count"))).alias("actual"),
    )
    known = known.crossJoin(F.broadcast(known.agg(F.max("last").alias("end")))).where(F.col("first") + target <= F.col("end"))
    window = F.explode(F.array(*(F.lit(w).cast("long") for w in windows))).alias("window_seconds")
    seen = curve.where(F.col("elapsed") < max(windows)).join(known.select("cascade_id"), "cascade_id", "left_semi").select(
        "cascade_id", "elapsed", "cum_count", window).where(F.col("elapsed") < F.col("window_seconds"))
    seen = seen.withColumn("part", F.struct("cascade_id", "window_seconds"))
    models = linear_models(seen, "part", "elapsed", "cum_count").unionByName(
        poisson_models(seen, "part", "elapsed", "cum_count"))
    forecast = predict_expr(F.col("model"), F.col("intercept"), F.col("slope"), F.lit(target))
    return models.select("part.*", "model", F.col("n").alias("n_seen"), "status", forecast.alias("forecast")).join(
        known.select("cascade_id", "actual"), "cascade_id").select(
        "cascade_id", "window_seconds", "model", "n_seen", "status",
        F.when((F.col("status") == "ok") & is_finite(F.col("forecast")), F.col("forecast")).alias("forecast"), "actual",
    )
