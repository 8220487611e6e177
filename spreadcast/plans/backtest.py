"""The holdout backtest: split each curve at 80% of its time span, fit on the
head, score the held-out tail.

The core works on any labelled curve table (key, x, y, split), so the same
code serves curves built from raw statuses and archived curve files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.models.fits import linear_models, poisson_models
from spreadcast.models.scoring import regression_metrics, with_prediction
from spreadcast.runtime import cut_lineage

FIT_COLUMNS = ["intercept", "slope", "coef_2", "status", "iterations", "n"]


@dataclass
class Backtest:
    """Tables of one backtest run."""
    models: DataFrame      # key, model, n, intercept, slope, coef_2, status, iterations
    scored: DataFrame      # test rows × models with prediction and finite
    metrics: DataFrame     # key, model, n_test, mae, rmse, r2, r2_reference


def fit_train_models(labelled: DataFrame, key: str, x: str, y: str, keys: DataFrame,
                     which=("linear", "poisson")) -> DataFrame:
    train = labelled.where(F.col("split") == "train")
    parts = []
    if "linear" in which:
        parts.append(linear_models(train, key, x, y, keys))
    if "poisson" in which:
        parts.append(poisson_models(train, key, x, y, keys))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_rows(rows: DataFrame, models: DataFrame, key: str, x: str) -> DataFrame:
    """Rows × models of their key with non-null coefficients, with predictions.

    A shuffle join on the key; adaptive execution splits the partitions of a
    hot key on the row side.
    """
    usable = models.where(F.col("intercept").isNotNull() & F.col("slope").isNotNull())
    if "coef_2" not in usable.columns:
        usable = usable.withColumn("coef_2", F.lit(None).cast("double"))
    usable = usable.select(key, "model", "intercept", "slope", "coef_2", "status")
    return with_prediction(rows.join(usable, key), x)


def run_backtest(labelled: DataFrame, key: str, x: str, y: str, keys: DataFrame,
                 which=("linear", "poisson")) -> Backtest:
    # One row per key and model: checkpointed once, then shared by scoring,
    # metrics and the result table instead of being refitted in each branch.
    models = cut_lineage(fit_train_models(labelled, key, x, y, keys, which))
    test = labelled.where(F.col("split") == "test")
    scored = score_rows(test, models, key, x)
    metrics = regression_metrics(scored, [key, "model"], label=y)
    return Backtest(models, scored, metrics)


def backtest_table(bt: Backtest, key: str, counts: DataFrame) -> DataFrame:
    """One row per (key, model): split sizes, coefficients, status and test metrics."""
    fits = bt.models.select(key, "model", "intercept", "slope", "status")
    has_coef = F.col("status").isin("ok", "not_converged")
    table = (
        fits.join(counts.select(key, "n_train", "n_test"), key)
        .join(bt.metrics.drop("n_test"), [key, "model"], "left")
    )
    usable = has_coef & (F.col("n_test") > 0)
    return table.select(
        key, "model", "n_train", "n_test",
        F.when(has_coef, F.col("intercept")).alias("intercept"),
        F.when(has_coef, F.col("slope")).alias("slope"),
        "status",
        *[F.when(usable, F.col(m)).alias(m) for m in ("mae", "rmse", "r2", "r2_reference")],
    )
