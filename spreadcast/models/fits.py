"""Growth models for every key of a curve table, completed with degenerate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.models import ELASTIC_NET_MIX, MAX_ITER, REG_PARAM
from spreadcast.models.linear import fit_line, fit_quadratic_curve
from spreadcast.models.poisson import fit_poisson_curve
from spreadcast.models.stats import KEY, point_stats
from spreadcast.runtime import cut_lineage

MODEL_COLUMNS = ["model", "n", "intercept", "slope", "coef_2", "status"]


def _complete(fit: DataFrame, key: str, keys: DataFrame | None, model: str) -> DataFrame:
    """Name the key column and add a 'too_few_rows' row for keys with no points."""
    if key is None:
        fit = fit.drop(KEY)
    else:
        fit = fit.withColumnRenamed(KEY, key)
    if "coef_2" not in fit.columns:
        fit = fit.withColumn("coef_2", F.lit(None).cast("double"))
    if "iterations" not in fit.columns:
        fit = fit.withColumn("iterations", F.lit(None).cast("int"))
    if keys is not None:
        fit = keys.select(key).join(fit, key, "left").select(
            key,
            F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
            "intercept", "slope", "coef_2",
            F.coalesce(F.col("status"), F.lit("too_few_rows")).alias("status"),
            "iterations",
        )
    head = [key] if key else []
    return fit.select(*head, F.lit(model).alias("model"), "n", "intercept", "slope", "coef_2", "status", "iterations")


def linear_models(points: DataFrame, key: str, x: str, y: str, keys: DataFrame | None = None,
                  reg: float = REG_PARAM, mix: float = ELASTIC_NET_MIX) -> DataFrame:
    """Elastic-net line of ``y`` on ``x`` per key."""
    fit = fit_line(point_stats(points, key, x, y), reg, mix)
    return _complete(fit, key, keys, "linear")


def quadratic_models(points: DataFrame, key: str, x: str, y: str, keys: DataFrame | None = None,
                     reg: float = REG_PARAM, mix: float = ELASTIC_NET_MIX, shift_to_min: bool = False) -> DataFrame:
    """Elastic-net quadratic of ``y`` on ``x`` and ``x²`` per key (``slope`` is the x term)."""
    fit = fit_quadratic_curve(point_stats(points, key, x, y, shift_to_min=shift_to_min), reg, mix)
    # The nine-candidate solve is a large expression; materializing the small
    # one-row-per-key result keeps later filters and joins from inlining it.
    fit = cut_lineage(fit.withColumnRenamed("coef_1", "slope"))
    return _complete(fit, key, keys, "quadratic")


def poisson_models(points: DataFrame, key: str, x: str, y: str, keys: DataFrame | None = None,
                   reg: float = REG_PARAM, max_iter: int = MAX_ITER, shift_to_min: bool = False,
                   history: list | None = None) -> DataFrame:
    """L2-penalized Poisson model with log link of ``y`` on ``x`` per key."""
    stats = point_stats(points, key, x, y, shift_to_min=shift_to_min)
    fit = fit_poisson_curve(stats, reg, max_iter, single_key=key is None, history=history)
    return _complete(fit, key, keys, "poisson")


def global_model(points: DataFrame, x: str, y: str, model: str) -> DataFrame:
    """One model over all rows pooled: a single row of n, intercept, slope, status."""
    if model == "linear":
        fit = linear_models(points, None, x, y)
    else:
        fit = poisson_models(points, None, x, y)
    return fit.select("n", "intercept", "slope", "status")
