"""Predictions and error metrics of fitted growth models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadcast.models.stats import div

_INF = float("inf")


def predict_expr(model: Column, intercept: Column, slope: Column, x: Column, coef_2: Column | None = None) -> Column:
    """a + b·x (linear), a + b·x + c·x² (quadratic) or exp(a + b·x) (Poisson), unrounded."""
    xd = x.cast("double")
    linear = intercept + slope * xd
    quad = linear + (coef_2 if coef_2 is not None else F.lit(0.0)) * xd * xd
    return F.when(model == "poisson", F.exp(linear)).when(model == "quadratic", quad).otherwise(linear)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def with_prediction(rows: DataFrame, x: str = "elapsed") -> DataFrame:
    """Adds ``prediction`` (null when not finite) and ``finite`` to rows joined with models."""
    coef_2 = F.col("coef_2") if "coef_2" in rows.columns else None
    raw = predict_expr(F.col("model"), F.col("intercept"), F.col("slope"), F.col(x), coef_2)
    rows = rows.withColumn("_raw", raw)
    fin = is_finite(F.col("_raw"))
    return rows.withColumn("finite", fin).withColumn("prediction", F.when(fin, F.col("_raw"))).drop("_raw")


def regression_metrics(scored: DataFrame, keys: list, label: str = "cum_count",
                       prediction: str = "prediction") -> DataFrame:
    """n_test, MAE, RMSE, R² and the swapped-argument R² per group.

    All four are null when any prediction of the group is not finite; R² is
    null for constant labels and the swapped R² for constant predictions.
    """
    y = F.col(label)
    p = F.col(prediction)
    err = y - p
    agg = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.min(F.col("finite").cast("int")).alias("_all_finite"),
        F.avg(F.abs(err)).alias("_mae"),
        F.avg(err * err).alias("_mse"),
        F.var_pop(y).alias("_vy"),
        F.var_pop(p).alias("_vp"),
    )
    ok = F.col("_all_finite") == 1
    return agg.select(
        *keys, "n_test",
        F.when(ok, F.col("_mae")).alias("mae"),
        F.when(ok, F.sqrt("_mse")).alias("rmse"),
        F.when(ok & (F.col("_vy") > 0), F.lit(1.0) - div(F.col("_mse"), F.col("_vy"))).alias("r2"),
        F.when(ok & (F.col("_vp") > 0), F.lit(1.0) - div(F.col("_mse"), F.col("_vp"))).alias("r2_reference"),
    )


def column_metrics(rows: DataFrame, keys: list[str], choices: list[tuple[str, str, str]]) -> DataFrame:
    """Error metrics between any two columns, per group and choice.

    A choice is (label column, prediction column, metric), the metric being mae, mse, rmse
    or r2.  ``n`` counts the rows that have both values.  ``value`` is null without such rows,
    where it isn't finite, and for r2 where all labels are equal.
    """
    def measured(label: str, prediction: str, metric: str) -> Column:
        error = F.col(label).cast("double") - F.col(prediction).cast("double")
        known = F.when(error.isNotNull(), F.col(label).cast("double"))
        mse = F.avg(error * error)
        value = {
            "mae": F.avg(F.abs(error)),
            "mse": mse,
            "rmse": F.sqrt(mse),
            "r2": F.when(F.min(known) < F.max(known), F.lit(1.0) - div(mse, F.var_pop(known))),
        }[metric]
        return F.struct(
            F.lit(label).alias("label"), F.lit(prediction).alias("prediction"), F.lit(metric).alias("metric"),
            F.count(error).alias("n"), F.when(is_finite(value), value).alias("value"),
        )

    groups = rows.groupBy(*keys).agg(F.array(*(measured(*c) for c in choices)).alias("found"))
    return groups.select(*keys, F.inline("found"))
