"""Model jobs over the curves built from raw statuses: fits, scores, metrics,
coefficients, forecasts and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.models import diagnostics as D
from spreadcast.models.fits import global_model, linear_models, poisson_models, quadratic_models
from spreadcast.models.scoring import column_metrics as column_metrics_of
from spreadcast.models.scoring import is_finite, predict_expr, regression_metrics
from spreadcast.models.stats import div
from spreadcast.plans.backtest import fit_train_models, score_rows
from spreadcast.plans.status_jobs import labelled_curve

KEY = "cascade_id"

# Forecast horizons in seconds after a cascade's first reshare: 1, 3, 7 and 30 days.
FORECAST_HORIZONS = [86400, 259200, 604800, 2592000]

SECONDS_PER_DAY = 86400.0




def _train(lab: DataFrame) -> DataFrame:
    return lab.where(F.col("split") == "train")


def _keys(lab: DataFrame) -> DataFrame:
    return lab.select(KEY).distinct()


def _fit_columns(models: DataFrame) -> DataFrame:
    return models.select(KEY, "model", "n", "intercept", "slope", "status")


def fit_linear(spark, root):
    lab = labelled_curve(spark, root)
    return _fit_columns(linear_models(_train(lab), KEY, "elapsed", "cum_count", _keys(lab)))


def fit_poisson(spark, root):
    lab = labelled_curve(spark, root)
    return _fit_columns(poisson_models(_train(lab), KEY, "elapsed", "cum_count", _keys(lab)))


def fit_quadratic(spark, root):
    lab = labelled_curve(spark, root)
    m = quadratic_models(lab, KEY, "elapsed", "cum_count", _keys(lab))
    return m.select(KEY, "model", "n", "intercept", F.col("slope").alias("coef_1"), "coef_2", "status")


def fit_linear_global(spark, root):
    return global_model(_train(labelled_curve(spark, root)), "elapsed", "cum_count", "linear")


def fit_poisson_global(spark, root):
    return global_model(_train(labelled_curve(spark, root)), "elapsed", "cum_count", "poisson")


def _models_and_scores(spark, root):
    lab = labelled_curve(spark, root)
    models = fit_train_models(lab, KEY, "elapsed", "cum_count", _keys(lab))
    scored = score_rows(lab.where(F.col("split") == "test"), models, KEY, "elapsed")
    return lab, models, scored


def score_holdout(spark, root):
    _, _, scored = _models_and_scores(spark, root)
    return scored.select(KEY, "event_id", "model", "elapsed", "cum_count", "prediction", "finite")


def holdout_metrics(spark, root):
    _, _, scored = _models_and_scores(spark, root)
    return regression_metrics(scored, [KEY, "model"])


def prediction_pairs(spark, root):
    _, _, scored = _models_and_scores(spark, root)
    return scored.select(KEY, "event_id", "model", "prediction", F.col("cum_count").alias("actual"))


def named_metric(spark, root):
    """MAE, MSE, RMSE and R² of each model over all scored held-out rows pooled."""
    _, _, scored = _models_and_scores(spark, root)
    rows = scored.where(F.col("finite") & (F.col("status") == "ok"))
    err = F.col("cum_count") - F.col("prediction")
    agg = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop("cum_count").alias("_vy"),
    )
    r2 = F.when(F.col("_vy") > 0, F.lit(1.0) - div(F.col("mse"), F.col("_vy")))
    agg = agg.select("model", "n", "mae", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))
    return agg.unpivot(["model", "n"], ["mae", "mse", "rmse", "r2"], "metric", "value").select(
        "model", "metric", "n", "value"
    )


def column_metrics(spark, root):
    """Three metrics of each cascade's models: the usual RMSE, and two that take the count for the prediction."""
    _, _, scored = _models_and_scores(spark, root)
    return column_metrics_of(scored.where(F.col("status") == "ok"), [KEY, "model"], [
        ("cum_count", "prediction", "rmse"), ("elapsed", "cum_count", "rmse"), ("prediction", "cum_count", "r2")])


def model_coefficients(spark, root):
    """Every non-null coefficient of the linear, Poisson and quadratic models."""
    lab = labelled_curve(spark, root)
    keys = _keys(lab)
    models = (
        linear_models(_train(lab), KEY, "elapsed", "cum_count", keys)
        .unionByName(poisson_models(_train(lab), KEY, "elapsed", "cum_count", keys))
        .unionByName(quadratic_models(lab, KEY, "elapsed", "cum_count", keys))
    )
    long = models.select(
        KEY, "model",
        F.explode(F.array(
            F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("value"), F.lit(1.0).alias("scale")),
            F.struct(F.lit("coef_1").alias("term"), F.col("slope").alias("value"), F.lit(SECONDS_PER_DAY).alias("scale")),
            F.struct(F.lit("coef_2").alias("term"), F.col("coef_2").alias("value"),
                     F.lit(SECONDS_PER_DAY * SECONDS_PER_DAY).alias("scale")),
        )).alias("c"),
    )
    return long.where(F.col("c.value").isNotNull()).select(
        KEY, "model", "c.term", "c.value", (F.col("c.value") * F.col("c.scale")).alias("per_day")
    )


def forecast_counts(spark, root, horizons=None):
    """Each model's running count forecast at fixed horizons after the first reshare."""
    horizons = horizons or FORECAST_HORIZONS
    lab = labelled_curve(spark, root)
    models = fit_train_models(lab, KEY, "elapsed", "cum_count", _keys(lab))
    usable = models.where(F.col("intercept").isNotNull() & F.col("slope").isNotNull())
    rows = usable.select(KEY, "model", "intercept", "slope",
                         F.explode(F.array(*[F.lit(h).cast("long") for h in horizons])).alias("horizon"))
    raw = predict_expr(F.col("model"), F.col("intercept"), F.col("slope"), F.col("horizon"))
    rows = rows.withColumn("_raw", raw)
    fin = is_finite(F.col("_raw"))
    return rows.select(KEY, "model", "horizon", F.when(fin, F.col("_raw")).alias("forecast"), fin.alias("finite"))


def training_metrics(spark, root):
    lab = labelled_curve(spark, root)
    models = linear_models(_train(lab), KEY, "elapsed", "cum_count", _keys(lab))
    return D.training_metrics(_train(lab), models, KEY)


def linear_residuals(spark, root):
    lab = labelled_curve(spark, root)
    models = linear_models(_train(lab), KEY, "elapsed", "cum_count")
    return D.linear_residuals(_train(lab), models, KEY)


def _poisson(spark, root):
    lab = labelled_curve(spark, root)
    return lab, poisson_models(_train(lab), KEY, "elapsed", "cum_count")


def poisson_standard_errors(spark, root):
    lab, models = _poisson(spark, root)
    return D.poisson_standard_errors(_train(lab), models, KEY)


def poisson_significance(spark, root):
    lab, models = _poisson(spark, root)
    return D.poisson_significance(models, D.poisson_standard_errors(_train(lab), models, KEY), KEY)


def poisson_goodness_of_fit(spark, root):
    lab, models = _poisson(spark, root)
    return D.poisson_goodness_of_fit(_train(lab), models, KEY)


def poisson_deviance_residuals(spark, root):
    lab, models = _poisson(spark, root)
    return D.poisson_deviance_residuals(_train(lab), models, KEY)


def training_history(spark, root):
    """Coefficients and penalized objective of every Poisson round, per cascade.

    The objective is the mean negative Poisson log-likelihood (without the
    constant ln y! term) plus half the penalty times the squared slope.
    """
    from spreadcast.models import REG_PARAM
    from spreadcast.models.poisson import fit_poisson_curve
    from spreadcast.models.stats import KEY as K
    from spreadcast.models.stats import point_stats

    lab = labelled_curve(spark, root)
    stats = point_stats(_train(lab), KEY, "elapsed", "cum_count")
    history: list = []
    fit_poisson_curve(stats, history=history)
    rounds = None
    for i, coef in enumerate(history):
        part = coef.where(F.col("pre_status").isNull() & (F.col("iterations") == i)).select(
            K, F.lit(i).alias("iteration"), "a", "b")
        rounds = part if rounds is None else rounds.unionByName(part)
    joined = stats.join(rounds, K)
    eta = F.col("a") + F.col("b") * F.col("e")
    agg = joined.groupBy(K, "iteration").agg(
        F.sum("k").alias("n"),
        F.sum(F.col("k") * F.exp(eta) - F.col("sy") * eta).alias("nll"),
        F.first("a").alias("a"), F.first("b").alias("b"),
    )
    objective = div(F.col("nll"), F.col("n").cast("double")) + F.lit(0.5 * REG_PARAM) * F.col("b") * F.col("b")
    return agg.select(
        F.col(K).alias(KEY), F.lit("poisson").alias("model"), "iteration",
        F.col("a").alias("intercept"), F.col("b").alias("slope"), objective.alias("objective"),
    )


def best_model_per_cascade(spark, root):
    """Linear or Poisson, whichever had the smaller held-out RMSE (ties to linear)."""
    _, models, scored = _models_and_scores(spark, root)
    metrics = regression_metrics(scored, [KEY, "model"])
    ok = metrics.join(models.select(KEY, "model", "status"), [KEY, "model"]).where(
        (F.col("status") == "ok") & F.col("rmse").isNotNull())
    per = ok.groupBy(KEY).agg(
        F.min_by(F.struct("model", "rmse"), F.struct("rmse", F.col("model") != "linear")).alias("best"),
        F.max_by(F.struct("model", "rmse"), F.struct("rmse", F.col("model") != "linear")).alias("other"),
        F.count(F.lit(1)).alias("_m"),
    )
    return per.select(
        KEY, F.col("best.model").alias("best_model"), F.col("best.rmse").alias("best_rmse"),
        F.when(F.col("_m") > 1, F.col("other.rmse")).alias("other_rmse"),
    )


def quadratic_holdout_metrics(spark, root):
    """The quadratic model fitted on each cascade's train rows and scored on its tail.

    Sits beside the linear and Poisson holdout metrics: a curve that flattens
    needs curvature, which the line and the exponential lack.
    """
    lab = labelled_curve(spark, root)
    keys = _keys(lab)
    models = quadratic_models(_train(lab), KEY, "elapsed", "cum_count", keys)
    scored = score_rows(lab.where(F.col("split") == "test"), models, KEY, "elapsed")
    metrics = regression_metrics(scored, [KEY, "model"]).drop("model")
    fits = models.select(KEY, "n", "intercept", F.col("slope").alias("coef_1"), "coef_2", "status")
    return fits.join(metrics, KEY, "left").select(
        KEY, F.col("n").alias("n_train"), F.coalesce("n_test", F.lit(0).cast("long")).alias("n_test"),
        "intercept", "coef_1", "coef_2", "status", "mae", "rmse", "r2")


def feature_vectors(spark, root):
    """Train rows packed as [elapsed] and [elapsed, elapsed²] feature lists."""
    tr = _train(labelled_curve(spark, root))
    x = F.col("elapsed").cast("double")
    return tr.select(
        KEY, "event_id", F.col("cum_count").alias("label"),
        F.array(x).alias("features_1"), F.array(x, x * x).alias("features_2"),
    )
