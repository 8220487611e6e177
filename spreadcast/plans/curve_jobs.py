"""Jobs over archived growth-curve files (the ``curve_points`` table)."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadcast.models import diagnostics as D
from spreadcast.models.fits import poisson_models, quadratic_models
from spreadcast.operators.curves import split_counts_of, split_label
from spreadcast.operators.numbering import number_by_second
from spreadcast.plans.backtest import run_backtest
from spreadcast.runtime import load, work_path
from spreadcast.sources.curve_files import clean_points, read_curve_json, set_aside_points, typed_points, with_cascade
from spreadcast.sources.libsvm import read_libsvm, write_libsvm
from spreadcast.sources.sinks import write_table

KEY = "file_name"


def curve_points(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "curve_points")


def read_curve_files(spark, root):
    pts = with_cascade(curve_points(spark, root))
    return pts.select("file_name", "cascade_key", "cascade_id", "date", "retweet")


def read_typed_points(spark, root):
    return typed_points(curve_points(spark, root))


def rebased_points(points: DataFrame) -> DataFrame:
    """Cleaned points with ``elapsed``, the time since the file's first one, and the file's ``span``."""
    usable = points.where(F.col("date").isNotNull() & F.col("retweet").isNotNull())
    bounds = usable.groupBy(KEY).agg(F.min("date").alias("first"), (F.max("date") - F.min("date")).alias("span"))
    return clean_points(points).join(bounds, KEY).withColumn("elapsed", F.col("date") - F.col("first")).drop("first")


def polynomial_terms(points: DataFrame, columns: list[str], degree: int) -> DataFrame:
    """All products of the named columns up to ``degree``, beside the file and the count.

    The terms of x and y with degree 2 are x, x², y, xy and y².  Rows that lack one of the
    columns are left out.  The count is what models predict, so it can't be a feature.
    """
    if "retweet" in columns:
        raise ValueError("retweet is the label and cannot be a feature")
    terms = []
    # The last column's power counts highest in the order of terms.
    for powers in product(range(degree + 1), repeat=len(columns)):
        if 1 <= sum(powers) <= degree:
            factors = [F.col(c).cast("double") for c, n in zip(columns, reversed(powers)) for _ in range(n)]
            terms.append(reduce(mul, factors))
    return points.dropna(subset=columns).select(
        F.lit(",".join(columns)).alias("features"), KEY, "retweet", F.array(*terms).alias("terms"))


def point_terms(spark, root):
    """Terms of time, likes and comments to degree 2, and of likes and comments to degree 3."""
    points = curve_points(spark, root)
    return polynomial_terms(points, ["date", "like", "comments"], 2).unionByName(
        polynomial_terms(points, ["like", "comments"], 3))


def squared_time(spark, root):
    pts = clean_points(curve_points(spark, root))
    d = F.col("date").cast("double")
    return pts.select("file_name", "date", "retweet", (d * d).alias("date2"))


def polynomial_features(spark, root):
    """All terms up to degree two of (date, like): x, x², z, x·z, z²; the label stays beside."""
    pts = curve_points(spark, root).where(F.col("date").isNotNull() & F.col("like").isNotNull())
    x = F.col("date").cast("double")
    z = F.col("like").cast("double")
    return pts.select("file_name", "retweet", F.array(x, x * x, z, x * z, z * z).alias("expanded"))


def libsvm_points(spark, root):
    """Write cleaned points as LIBSVM lines ``y 1:x 2:x²`` and read them back."""
    pts = rebased_points(curve_points(spark, root))
    x = F.col("elapsed").cast("double")
    pts = pts.select(F.col("retweet").alias("label"), x.alias("f1"), (x * x).alias("f2"))
    path = work_path(spark, "libsvm")
    write_libsvm(pts, "label", ["f1", "f2"], path)
    return read_libsvm(spark, path, 2)


def curve_file_audit(spark, root):
    """Copies, nulls, count sequence and degenerate spans of every curve file."""
    raw = curve_points(spark, root)
    sizes = raw.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("date").isNull() | F.col("retweet").isNull()).alias("n_null"),
    )
    distinct_rows = raw.distinct()
    n_distinct = distinct_rows.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_distinct"))
    pts = distinct_rows.where(F.col("date").isNotNull() & F.col("retweet").isNotNull())
    # Tied (date, retweet) rows carry the same count, so their order cannot change the check.
    numbered = number_by_second(pts, KEY, "date", ["retweet", "like", "comments"], name="_pos")
    per_file = numbered.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("retweet") != (F.col("_pos") - 1).cast("double")).alias("_bad"),
    )
    out = sizes.join(n_distinct, KEY).join(per_file, KEY, "left")
    n_points = F.coalesce(F.col("n_points"), F.lit(0).cast("long"))
    status = (
        F.when(n_points == 0, "empty")
        .when(n_points == 1, "single_point")
        .when(F.col("first_date") == F.col("last_date"), "zero_span")
        .when(F.col("_bad") > 0, "bad_counts")
        .otherwise("ok")
    )
    return out.select(
        KEY, "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"), "n_null",
        n_points.alias("n_points"), "first_date", "last_date", status.alias("status"),
    )


def labelled_points(points: DataFrame) -> DataFrame:
    return rebased_points(points).withColumn("split", split_label(F.col("elapsed"), F.col("span")))


def curve_holdout_backtest(spark, root):
    return holdout_backtest(curve_points(spark, root))


def full_fit_models(spark, root):
    return full_fits(curve_points(spark, root))


def archived_curve_models(spark: SparkSession, path: str) -> DataFrame:
    """Both modelling jobs over a folder of JSON curve files, one row per file, job and model.

    Coefficients and errors are null unless the fit's status is 'ok'.  Lines without a date
    or a count, broken ones included, take no part.
    """
    points = write_table(read_curve_json(spark, path), work_path(spark, "curve-archive"))
    fitted = lambda *names: [F.when(F.col("status") == "ok", F.col(n)).alias(n) for n in names]
    holdout = holdout_backtest(points).withColumnsRenamed({"n_train": "n", "slope": "coef_1"}).select(
        KEY, F.lit("holdout").alias("job"), "model", "n", "n_test", "status",
        *fitted("intercept", "coef_1", "mae", "rmse", "r2"))
    full = full_fits(points).select(
        KEY, F.lit("full").alias("job"), "model", "n", "status", *fitted("intercept", "coef_1", "coef_2"))
    return holdout.unionByName(full, allowMissingColumns=True).select(
        KEY, "job", "model", "n", "n_test", "intercept", "coef_1", "coef_2", "status", "mae", "rmse", "r2")


def holdout_backtest(raw: DataFrame) -> DataFrame:
    """The holdout job for every curve file: split, fits, test errors and diagnostics."""
    base = work_path(raw.sparkSession, "curve-backtest")
    write_table(set_aside_points(raw), f"{base}/set_aside")
    lab = write_table(labelled_points(raw).select(KEY, "date", "elapsed", "retweet", "split"), f"{base}/curve")
    counts = split_counts_of(lab, KEY)
    keys = counts.select(KEY)
    bt = run_backtest(lab, KEY, "elapsed", "retweet", keys)
    models = write_table(bt.models, f"{base}/models")
    train = lab.where(F.col("split") == "train")
    train_fit = D.training_metrics(train, models, KEY, "elapsed", "retweet").select(
        KEY, F.lit("linear").alias("model"), F.col("rmse").alias("train_rmse"), F.col("r2").alias("train_r2"))
    errors = D.poisson_standard_errors(train, models, KEY, "elapsed").withColumn("model", F.lit("poisson"))
    metrics = bt.metrics.drop("n_test")
    has_coef = F.col("status").isin("ok", "not_converged")
    table = (
        models.select(KEY, "model", "intercept", "slope", "status")
        .join(counts.select(KEY, "n_train", "n_test"), KEY)
        .join(metrics, [KEY, "model"], "left")
        .join(train_fit, [KEY, "model"], "left")
        .join(errors, [KEY, "model"], "left")
    )
    usable = has_coef & (F.col("n_test") > 0)
    result = table.select(
        KEY, "model", "n_train", "n_test",
        F.when(has_coef, F.col("intercept")).alias("intercept"),
        F.when(has_coef, F.col("slope")).alias("slope"),
        "status",
        *[F.when(usable, F.col(m)).alias(m) for m in ("mae", "rmse", "r2", "r2_reference")],
        "train_rmse", "train_r2", "se_intercept", "se_slope",
    )
    return write_table(result, f"{base}/metrics")


def full_fits(points: DataFrame) -> DataFrame:
    """Quadratic elastic-net and Poisson models of the count on raw epoch time, all rows."""
    pts = clean_points(points)
    keys = pts.select(KEY).distinct()
    quad = quadratic_models(pts, KEY, "date", "retweet", keys, shift_to_min=True)
    pois = poisson_models(pts, KEY, "date", "retweet", keys, shift_to_min=True)
    both = quad.unionByName(pois)
    has_coef = F.col("status").isin("ok", "not_converged")
    return both.select(
        KEY, "model", "n",
        F.when(has_coef, F.col("intercept")).alias("intercept"),
        F.when(has_coef, F.col("slope")).alias("coef_1"),
        F.when(has_coef, F.col("coef_2")).alias("coef_2"),
        "status",
    )


# Example caller-written query over the curve views: per file, the points and
# the last running count inside a time window given by named parameters.
CURVE_WINDOW_QUERY = """
SELECT c.file_name,
       count(*)          AS n_points,
       min(c.date)       AS first_date,
       max(c.date)       AS last_date,
       max(c.retweet)    AS last_count,
       max(f.n_total)    AS n_total
FROM curve_points_clean c
JOIN (SELECT file_name, count(*) AS n_total FROM curve_points_clean GROUP BY file_name) f
  ON c.file_name = f.file_name
WHERE c.date >= :window_start AND c.date < :window_end
GROUP BY c.file_name
"""


def run_sql(spark: SparkSession, views: dict, query: str, args: dict | None = None) -> DataFrame:
    """Register ``views`` (name → DataFrame) and run a parameterized query over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


def curve_sql_query(spark, root, window_start: int = 1709251200, window_end: int = 1710460800):
    """Caller-written SQL over the cleaned curve points, with named parameters."""
    pts = clean_points(curve_points(spark, root))
    return run_sql(spark, {"curve_points_clean": pts}, CURVE_WINDOW_QUERY,
                   {"window_start": window_start, "window_end": window_end})
