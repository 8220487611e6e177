"""LIBSVM text: ``label 1:v1 2:v2`` lines of labelled feature vectors."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def libsvm_line(label: Column, features: list) -> Column:
    """One LIBSVM line; every feature is written, zeros included, with full precision."""
    parts = [label.cast("double").cast("string")]
    for i, f in enumerate(features, start=1):
        parts.append(F.concat(F.lit(f"{i}:"), f.cast("double").cast("string")))
    return F.concat_ws(" ", *parts)


def write_libsvm(df: DataFrame, label: str, features: list, path: str) -> None:
    df.select(libsvm_line(F.col(label), [F.col(f) for f in features]).alias("value")).write.mode(
        "errorifexists").text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """label double and features as a dense list of doubles."""
    df = spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
    return df.select("label", vector_to_array("features").alias("features"))
