"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.llm.tables import stored, without_broadcast

# Links up to this number may pass through the driver, when Spark finds a table small enough to broadcast.
_FEW = 200_000


def _large_star(links: DataFrame, few: bool) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    around = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = around.groupBy("node").agg(F.min("low").alias("least"))
    return (
        around.join(least if few else without_broadcast(least), "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame, few: bool) -> DataFrame:
    """Hang the smaller neighbours of a node, and the node, on the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    return (
        links.join(least if few else without_broadcast(least), "node")
        .select(
            F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low")).alias("node"),
            F.col("least").alias("low"),
        )
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    ``links`` has two bigint columns, in any direction, repeats and loops
    included; nulls link nothing.  Returns ``node`` and ``component``, one row
    for each node that some link joins to another one; an empty link table gives
    an empty result.  Large link tables never reach the driver: each round is two grouped
    minima and joins, written to the shared folder, and the number of rounds grows
    with the logarithm of the longest chain.
    """
    left, right = links.columns[:2]
    links = (
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("node") != F.col("low")))
        .distinct()
    )
    links = stored(links, "links")
    before = _state(links)
    while before[0]:
        few = before[0] <= _FEW
        links = stored(_small_star(_large_star(links, few), few), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
