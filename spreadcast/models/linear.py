"""Elastic-net regression of y on x (and x²), per key, in closed form.

Objective, with population moments and the intercept unpenalized:
``(1/(2n·σy²))·Σ(y − a − Σ bj·fj)² + (λ/σy)·(α·Σ|uj| + (1−α)/2·Σ uj²)``,
``uj = bj·σj/σy``.  With standardized coefficients ``u`` this is
``½uᵀAu − rᵀu + t‖u‖₁`` with ``A = R + λ(1−α)/σy·I`` and ``t = λα/σy``, where
``R`` is the feature correlation matrix and ``r`` the correlations with y.
One feature has the soft-threshold solution; two features take the best of
the nine sign patterns of ``u``, each a 2×2 solve, which is the exact
minimum because the objective is strictly convex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadcast.models import ELASTIC_NET_MIX, REG_PARAM
from spreadcast.models.stats import KEY, div


def _variance(square: Column, mean: Column, flat: Column) -> Column:
    """Variance from the mean square and mean; exactly zero where all values are equal."""
    return F.when(flat, F.lit(0.0)).otherwise(F.greatest(square - mean * mean, F.lit(0.0)))


def line_moments(stats: DataFrame) -> DataFrame:
    """n, means, variances and covariance of (e, y) per key, from point stats."""
    agg = stats.groupBy(KEY).agg(
        F.sum("k").alias("n"),
        F.first("x0").alias("x0"),
        F.sum(F.col("k") * F.col("e")).alias("s_e"),
        F.sum(F.col("k") * F.col("e") * F.col("e")).alias("s_ee"),
        F.first("y0").alias("y0"),
        F.first("flat_y").alias("flat_y"),
        (F.min("e") == F.max("e")).alias("flat_e"),
        F.sum("dy").alias("s_y"),
        F.sum("dyy").alias("s_yy"),
        F.sum(F.col("e") * F.col("dy")).alias("s_ey"),
    )
    n = F.col("n").cast("double")
    me = div(F.col("s_e"), n)
    my = div(F.col("s_y"), n)  # above y0
    return agg.select(
        KEY, "n", "x0",
        me.alias("me"), (my + F.col("y0")).alias("my"),
        _variance(div(F.col("s_ee"), n), me, F.col("flat_e")).alias("vx"),
        _variance(div(F.col("s_yy"), n), my, F.col("flat_y")).alias("vy"),
        (div(F.col("s_ey"), n) - me * my).alias("cxy"),
    )


def fit_line(stats: DataFrame, reg: float = REG_PARAM, mix: float = ELASTIC_NET_MIX, min_rows: int = 2) -> DataFrame:
    """Per key: n, intercept, slope, status ('ok', 'too_few_rows', 'constant_time')."""
    m = line_moments(stats)
    sx = F.sqrt(F.greatest(F.col("vx"), F.lit(0.0)))
    sy = F.sqrt(F.greatest(F.col("vy"), F.lit(0.0)))
    c = F.col("cxy")
    shrunk = F.greatest(div(F.abs(c), sx) - F.lit(reg * mix), F.lit(0.0))
    slope = F.when(F.col("vy") == 0, F.lit(0.0)).otherwise(
        div(F.signum(c) * shrunk, sx * (F.lit(1.0) + div(F.lit(reg * (1 - mix)), sy)))
    )
    status = (
        F.when(F.col("n") < min_rows, "too_few_rows")
        .when(F.col("vx") == 0, "constant_time")
        .otherwise("ok")
    )
    m = m.withColumn("status", status)
    ok = F.col("status") == "ok"
    m = m.withColumn("slope", F.when(ok, slope))
    intercept = F.col("my") - F.col("slope") * (F.col("me") + F.col("x0"))
    return m.select(KEY, "n", F.when(ok, intercept).alias("intercept"), "slope", "status")


def quadratic_moments(stats: DataFrame) -> DataFrame:
    e = F.col("e")
    k = F.col("k")
    agg = stats.groupBy(KEY).agg(
        F.sum("k").alias("n"),
        F.first("x0").alias("x0"),
        F.sum(k * e).alias("s1"),
        F.sum(k * e * e).alias("s2"),
        F.sum(k * e * e * e).alias("s3"),
        F.sum(k * e * e * e * e).alias("s4"),
        F.first("y0").alias("y0"),
        F.first("flat_y").alias("flat_y"),
        (F.min("e") == F.max("e")).alias("flat_e"),
        F.sum("dy").alias("sy"),
        F.sum("dyy").alias("syy"),
        F.sum(e * F.col("dy")).alias("s1y"),
        F.sum(e * e * F.col("dy")).alias("s2y"),
    )
    n = F.col("n").cast("double")
    x0 = F.col("x0")
    e1, e2, e3, e4 = (div(F.col(f"s{i}"), n) for i in range(1, 5))
    my = div(F.col("sy"), n)  # above y0
    ve = _variance(e2, e1, F.col("flat_e"))
    c_e_e2 = e3 - e1 * e2
    ve2 = e4 - e2 * e2
    c_ey = div(F.col("s1y"), n) - e1 * my
    c_e2y = div(F.col("s2y"), n) - e2 * my
    # Features f1 = e + x0 and f2 = (e + x0)²: their central moments from those of e.
    return agg.select(
        KEY, "n", "x0",
        (e1 + x0).alias("m1"),
        (e2 + F.lit(2.0) * x0 * e1 + x0 * x0).alias("m2"),
        (my + F.col("y0")).alias("my"),
        ve.alias("v11"),
        (c_e_e2 + F.lit(2.0) * x0 * ve).alias("v12"),
        (ve2 + F.lit(4.0) * x0 * c_e_e2 + F.lit(4.0) * x0 * x0 * ve).alias("v22"),
        c_ey.alias("c1"),
        (c_e2y + F.lit(2.0) * x0 * c_ey).alias("c2"),
        _variance(div(F.col("syy"), n), my, F.col("flat_y")).alias("vy"),
    )


def _objective(a11, a12, a22, r1, r2, t, u1, u2) -> Column:
    return (
        F.lit(0.5) * (a11 * u1 * u1 + F.lit(2.0) * a12 * u1 * u2 + a22 * u2 * u2)
        - r1 * u1 - r2 * u2 + t * (F.abs(u1) + F.abs(u2))
    )


def fit_quadratic_curve(stats: DataFrame, reg: float = REG_PARAM, mix: float = ELASTIC_NET_MIX,
                        min_rows: int = 3) -> DataFrame:
    """Per key: n, intercept, coef_1 (x), coef_2 (x²), status."""
    m = quadratic_moments(stats)
    s1 = F.sqrt(F.col("v11"))
    s2 = F.sqrt(F.greatest(F.col("v22"), F.lit(0.0)))
    sy = F.sqrt(F.col("vy"))
    m = m.select(
        "*",
        s1.alias("sd1"), s2.alias("sd2"), sy.alias("sdy"),
    )
    d = div(F.lit(reg * (1 - mix)), F.col("sdy"))
    t = div(F.lit(reg * mix), F.col("sdy"))
    rho = div(F.col("v12"), F.col("sd1") * F.col("sd2"))
    r1 = div(F.col("c1"), F.col("sd1") * F.col("sdy"))
    r2 = div(F.col("c2"), F.col("sd2") * F.col("sdy"))
    m = m.select("*", (F.lit(1.0) + d).alias("a11"), rho.alias("a12"), (F.lit(1.0) + d).alias("a22"),
                 r1.alias("r1"), r2.alias("r2"), t.alias("t"))
    a11, a12, a22, rr1, rr2, tt = (F.col(c) for c in ["a11", "a12", "a22", "r1", "r2", "t"])
    det = a11 * a22 - a12 * a12
    candidates = []
    zero = F.lit(0.0)
    for s_1 in (-1.0, 0.0, 1.0):
        for s_2 in (-1.0, 0.0, 1.0):
            b1 = rr1 - tt * F.lit(s_1)
            b2 = rr2 - tt * F.lit(s_2)
            if s_1 != 0 and s_2 != 0:
                u1 = div(a22 * b1 - a12 * b2, det)
                u2 = div(a11 * b2 - a12 * b1, det)
            elif s_1 != 0:
                u1, u2 = div(b1, a11), zero
            elif s_2 != 0:
                u1, u2 = zero, div(b2, a22)
            else:
                u1, u2 = zero, zero
            f = _objective(a11, a12, a22, rr1, rr2, tt, u1, u2)
            candidates.append(F.struct(f.alias("f"), u1.alias("u1"), u2.alias("u2")))
    best = F.array_min(F.array(*candidates))
    status = (
        F.when(F.col("n") < min_rows, "too_few_rows")
        .when(F.col("v11") == 0, "constant_time")
        .otherwise("ok")
    )
    m = m.withColumn("status", status)
    ok = F.col("status") == "ok"
    flat = F.col("vy") == 0
    m = m.withColumn("best", F.when(ok & ~flat, best))
    coef_1 = F.when(flat, zero).otherwise(div(F.col("best.u1") * F.col("sdy"), F.col("sd1")))
    coef_2 = F.when(flat, zero).otherwise(div(F.col("best.u2") * F.col("sdy"), F.col("sd2")))
    m = m.withColumn("coef_1", F.when(ok, coef_1)).withColumn("coef_2", F.when(ok, coef_2))
    intercept = F.col("my") - F.col("coef_1") * F.col("m1") - F.col("coef_2") * F.col("m2")
    return m.select(KEY, "n", F.when(ok, intercept).alias("intercept"), "coef_1", "coef_2", "status")
