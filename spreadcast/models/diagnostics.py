"""Fit diagnostics per key: training error, residuals, Poisson standard errors,
significance and goodness of fit.

All are grouped aggregates or row expressions over rows joined with the
one-row-per-key model table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.functions.special import erfc, log_factorial
from spreadcast.models import REG_PARAM
from spreadcast.models.stats import div

_SQRT2 = 2.0 ** 0.5


def _ok(models: DataFrame, model: str) -> DataFrame:
    return models.where((F.col("model") == model) & (F.col("status") == "ok"))


def training_metrics(train: DataFrame, models: DataFrame, key: str, x: str = "elapsed", y: str = "cum_count") -> DataFrame:
    """In-sample RMSE and R² of the linear model on its train rows."""
    lin = _ok(models, "linear").select(key, "intercept", "slope")
    rows = train.join(lin, key)
    err = F.col(y) - (F.col("intercept") + F.col("slope") * F.col(x))
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(y).alias("_vy"),
    )
    return agg.select(
        key, "n_train", F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_vy") > 0, F.lit(1.0) - div(F.col("_mse"), F.col("_vy"))).alias("r2"),
    )


def linear_residuals(train: DataFrame, models: DataFrame, key: str, row_id: str = "event_id",
                     x: str = "elapsed", y: str = "cum_count") -> DataFrame:
    lin = _ok(models, "linear").select(key, "intercept", "slope")
    rows = train.join(lin, key)
    return rows.select(key, row_id, (F.col(y) - (F.col("intercept") + F.col("slope") * F.col(x))).alias("residual"))


def poisson_standard_errors(train: DataFrame, models: DataFrame, key: str, x: str = "elapsed",
                            reg: float = REG_PARAM) -> DataFrame:
    """Square roots of the diagonal of the inverse penalized information matrix."""
    pois = _ok(models, "poisson").select(key, "intercept", "slope")
    rows = train.join(pois, key)
    xd = F.col(x).cast("double")
    w = F.exp(F.col("intercept") + F.col("slope") * xd)
    agg = rows.groupBy(key).agg(
        F.sum(w).alias("W"), F.sum(w * xd).alias("swx"), F.sum(w * xd * xd).alias("swxx"),
    )
    xw = div(F.col("swx"), F.col("W"))
    v = div(F.col("swxx"), F.col("W")) - xw * xw
    pen = v + F.lit(reg)
    return agg.select(
        key,
        F.sqrt(div(F.lit(1.0) + div(xw * xw, pen), F.col("W"))).alias("se_intercept"),
        F.sqrt(div(F.lit(1.0), F.col("W") * pen)).alias("se_slope"),
    )


def poisson_significance(models: DataFrame, errors: DataFrame, key: str) -> DataFrame:
    """Estimate, standard error, t-value and two-sided normal p-value per term."""
    pois = _ok(models, "poisson").select(key, "intercept", "slope").join(errors, key)
    terms = pois.select(
        key,
        F.explode(F.array(
            F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("estimate"), F.col("se_intercept").alias("se")),
            F.struct(F.lit("slope").alias("term"), F.col("slope").alias("estimate"), F.col("se_slope").alias("se")),
        )).alias("t"),
    ).select(key, "t.term", "t.estimate", "t.se")
    t_value = div(F.col("estimate"), F.col("se"))
    terms = terms.withColumn("t_value", t_value)
    return terms.withColumn("p_value", erfc(F.abs(F.col("t_value")) / F.lit(_SQRT2)))


def _ylogy(y):
    return F.when(y > 0, y * F.log(y)).otherwise(F.lit(0.0))


def poisson_goodness_of_fit(train: DataFrame, models: DataFrame, key: str, x: str = "elapsed",
                            y: str = "cum_count") -> DataFrame:
    """Deviance, null deviance, dispersion, degrees of freedom and AIC."""
    pois = _ok(models, "poisson").select(key, "intercept", "slope")
    rows = train.join(pois, key)
    yy = F.col(y).cast("double")
    eta = F.col("intercept") + F.col("slope") * F.col(x).cast("double")
    mu = F.exp(eta)
    dev = F.lit(2.0) * (F.when(yy > 0, yy * (F.log(yy) - eta)).otherwise(F.lit(0.0)) - (yy - mu))
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(dev).alias("deviance"),
        F.sum(_ylogy(yy)).alias("s_ylogy"),
        F.sum(yy).alias("s_y"),
        F.sum(yy * eta - mu - log_factorial(yy)).alias("loglik"),
    )
    mean_y = div(F.col("s_y"), F.col("n").cast("double"))
    null_dev = F.lit(2.0) * (F.col("s_ylogy") - F.when(mean_y > 0, F.col("s_y") * F.log(mean_y)).otherwise(F.lit(0.0)))
    return agg.select(
        key, "deviance", null_dev.alias("null_deviance"), F.lit(1.0).alias("dispersion"),
        (F.col("n") - 2).alias("df_residual"), (F.col("n") - 1).alias("df_null"),
        (F.lit(4.0) - F.lit(2.0) * F.col("loglik")).alias("aic"),
    )


def poisson_deviance_residuals(train: DataFrame, models: DataFrame, key: str, row_id: str = "event_id",
                               x: str = "elapsed", y: str = "cum_count") -> DataFrame:
    pois = _ok(models, "poisson").select(key, "intercept", "slope")
    rows = train.join(pois, key)
    yy = F.col(y).cast("double")
    eta = F.col("intercept") + F.col("slope") * F.col(x).cast("double")
    mu = F.exp(eta)
    d = F.lit(2.0) * (F.when(yy > 0, yy * (F.log(yy) - eta)).otherwise(F.lit(0.0)) - (yy - mu))
    return rows.select(key, row_id, (F.signum(yy - mu) * F.sqrt(F.greatest(d, F.lit(0.0)))).alias("residual"))
