"""Writing intermediate and final tables to durable storage."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back.

    Reading back cuts the lineage: later stages start from the stored files,
    not from a recomputation of everything before.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path`` (created on first use)."""
    df.write.mode("append").format(fmt).save(path)
