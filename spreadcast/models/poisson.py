"""Poisson regression with log link and an L2 penalty on the slope, per key.

Iteratively reweighted least squares, one Spark job per round: the point
statistics (one row per key and distinct x) are joined with the current
coefficients and reduced to weighted moments per key.  The coefficient
table is checkpointed to the shared folder after every round, so the plan
stays short and a lost executor never replays earlier rounds.  Keys that have
converged are frozen and leave the working set.

Rounds run in shifted coordinates ``e = x − x0`` (``x0`` is 0 or the key's
first time), which keeps ``exp`` finite and the moments well conditioned on
raw epoch times; results are reported for the unshifted ``x``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadcast.models import MAX_ITER, REG_PARAM, TOLERANCE
from spreadcast.models.stats import KEY, div
from spreadcast.runtime import cut_lineage


# Widest range of x whose statistics share a task: one day of seconds, so at most 86,400
# rows of one key when times are whole seconds.
SLOT_WIDTH = 86400


def _start(data: DataFrame, reg: float, min_rows: int) -> DataFrame:
    agg = data.groupBy(KEY).agg(
        F.sum("k").alias("n"),
        F.first("x0").alias("x0"),
        F.sum(F.col("k") * F.col("e")).alias("s_e"),
        F.sum(F.col("k") * F.col("e") * F.col("e")).alias("s_ee"),
        F.first("z0").alias("z0"),
        F.first("flat_z").alias("flat_z"),
        (F.min("e") == F.max("e")).alias("flat_e"),
        F.sum("dz").alias("s_z"),
        F.sum("dzz").alias("s_zz"),
        F.sum(F.col("e") * F.col("dz")).alias("s_ez"),
    )
    n = F.col("n").cast("double")
    me = div(F.col("s_e"), n)
    mz = div(F.col("s_z"), n)  # above z0
    vx = div(F.col("s_ee"), n) - me * me
    vz = div(F.col("s_zz"), n) - mz * mz
    vx = F.when(F.col("flat_e"), F.lit(0.0)).otherwise(F.greatest(vx, F.lit(0.0)))
    vz = F.when(F.col("flat_z"), F.lit(0.0)).otherwise(F.greatest(vz, F.lit(0.0)))
    cxz = div(F.col("s_ez"), n) - me * mz
    agg = agg.select(KEY, "n", "x0", me.alias("me"), (mz + F.col("z0")).alias("mz"), vx.alias("vx"), vz.alias("vz"), cxz.alias("cxz"))
    slope = F.when(F.col("vz") == 0, F.lit(0.0)).otherwise(
        div(F.col("cxz"), F.col("vx") * (F.lit(1.0) + div(F.lit(reg), F.sqrt(F.col("vz")))))
    )
    status = F.when(F.col("n") < min_rows, "too_few_rows").when(F.col("vx") == 0, "constant_time")
    agg = agg.withColumn("pre_status", status).withColumn("b", F.when(status.isNull(), slope))
    return agg.select(
        KEY, "n", "x0", "pre_status",
        (F.col("mz") - F.col("b") * F.col("me")).alias("a"), "b",
        F.lit(0).alias("iterations"),
        F.lit(False).alias("converged"),
        F.lit(None).cast("double").alias("last_change"),
    )


def _round(data: DataFrame, coef: DataFrame, reg: float, slots: DataFrame | None) -> DataFrame:
    working = coef.where(F.col("pre_status").isNull() & ~F.col("converged")).select(KEY, "a", "b")
    if slots is None:
        # A global fit has exactly one coefficient row.
        joined = data.join(F.broadcast(working), KEY)
    else:
        # The coefficients go to every slot of their key; the points stay where they are.
        joined = data.join(working.join(slots, KEY), [KEY, "slot"])
    eta = F.col("a") + F.col("b") * F.col("e")
    w = F.exp(eta)
    kw = F.col("k") * w
    wz = kw * (eta - F.lit(1.0)) + F.col("sy")
    sums = joined.groupBy(KEY).agg(
        F.first("a").alias("a0"), F.first("b").alias("b0"), F.first("x0").alias("x0n"),
        F.sum(kw).alias("W"),
        F.sum(kw * F.col("e")).alias("s_we"),
        F.sum(kw * F.col("e") * F.col("e")).alias("s_wee"),
        F.sum(wz).alias("s_wz"),
        F.sum(F.col("e") * wz).alias("s_wez"),
    )
    xw = div(F.col("s_we"), F.col("W"))
    zw = div(F.col("s_wz"), F.col("W"))
    vw = div(F.col("s_wee"), F.col("W")) - xw * xw
    cw = div(F.col("s_wez"), F.col("W")) - xw * zw
    b_new = div(cw, vw + F.lit(reg))
    a_new = zw - b_new * xw
    # Change measured on the unshifted intercept a − b·x0 and on the slope.
    change = F.greatest(F.abs((a_new - F.col("a0")) - (b_new - F.col("b0")) * F.col("x0n")), F.abs(b_new - F.col("b0")))
    return sums.select(KEY, a_new.alias("a_new"), b_new.alias("b_new"), change.alias("change"))


def _advance(coef: DataFrame, upd: DataFrame, tol: float) -> DataFrame:
    j = coef.join(upd, KEY, "left")
    moved = F.col("a_new").isNotNull() | F.col("b_new").isNotNull()
    return j.select(
        KEY, "n", "x0", "pre_status",
        F.when(moved, F.col("a_new")).otherwise(F.col("a")).alias("a"),
        F.when(moved, F.col("b_new")).otherwise(F.col("b")).alias("b"),
        (F.col("iterations") + F.when(moved, 1).otherwise(0)).alias("iterations"),
        (F.col("converged") | (moved & (F.col("change") < F.lit(tol)))).alias("converged"),
        F.when(moved, F.col("change")).otherwise(F.col("last_change")).alias("last_change"),
    )


def fit_poisson_curve(stats: DataFrame, reg: float = REG_PARAM, max_iter: int = MAX_ITER,
                      tol: float = TOLERANCE, min_rows: int = 2, single_key: bool = False,
                      history: list | None = None) -> DataFrame:
    """Per key: n, intercept, slope, status, iterations.

    ``stats`` comes from :func:`spreadcast.models.stats.point_stats`.  Status is
    'too_few_rows' (n < ``min_rows``), 'constant_time', 'not_converged' when round
    ``max_iter`` still moves a coefficient by ``tol`` or more, else 'ok'.  When
    ``history`` is a list, the coefficient table of every round is appended to it.
    """
    slot = F.floor(F.col("e") / SLOT_WIDTH).alias("slot")
    data = stats.select(KEY, slot, "e", "x0", "k", "sy", "z0", "flat_z", "dz", "dzz")
    if not single_key:
        data = data.repartition(KEY, "slot")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        coef = cut_lineage(_start(data, reg, min_rows))
        slots = None if single_key else cut_lineage(data.select(KEY, "slot").distinct())
        if history is not None:
            history.append(coef)
        for _ in range(max_iter):
            coef = cut_lineage(_advance(coef, _round(data, coef, reg, slots), tol))
            if history is not None:
                history.append(coef)
            if coef.where(F.col("pre_status").isNull() & ~F.col("converged")).isEmpty():
                break
    finally:
        data.unpersist()
    status = F.coalesce(F.col("pre_status"), F.when(F.col("converged"), "ok").otherwise("not_converged"))
    has_coef = F.col("pre_status").isNull()
    return coef.select(
        KEY, "n",
        F.when(has_coef, F.col("a") - F.col("b") * F.col("x0")).alias("intercept"),
        F.when(has_coef, F.col("b")).alias("slope"),
        status.alias("status"),
        "iterations",
    )


def poisson_mean(intercept: Column, slope: Column, x: Column) -> Column:
    return F.exp(intercept + slope * x)
