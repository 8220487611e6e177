"""Session settings, shared work folders and partition sizing."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Times are handled as UTC instants, adaptive
# execution re-plans joins and splits skewed join partitions at run time.  Streams remember
# every id they have seen, which belongs on disk, not in the heap.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    shared_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.  Only
    a local session without the setting gets a fresh temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage"
            )
        base = tempfile.mkdtemp(prefix="spreadcast-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run's output."""
    base = shared_root(spark).rstrip("/")
    return f"{base}/spreadcast/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))
