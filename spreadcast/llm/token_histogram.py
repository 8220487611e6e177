"""How many tokens a corpus has, for every context limit at once.

Documents are counted by their exact encoded length.  Sums over all longer lengths then
answer how many documents and ids a limit keeps, cuts or drops, without another look
at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadcast.llm.encoding import read_definition, text_batches
from spreadcast.llm.tables import stored

# Lengths that share a task when sums are formed.
_SPAN = 1024


def _count(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, encoded in text_batches(batches, definition):
            yield pa.RecordBatch.from_arrays([pa.array([len(ids) // 4 for ids in encoded], pa.int64())], ["n_tokens"])

    return run


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per encoded length, ``n_tokens``, that some document has.

    Reads ``text``; other columns play no part.  Null and empty texts have length 0; an
    empty table gives no rows.  Columns: ``documents`` of this length; ``longer_documents``;
    ``total_tokens`` of documents up to this length; ``truncated_tokens``, all ids that are left
    if every document is cut to this length; and ``quantile``, the share of documents
    that are no longer.
    """
    lengths = docs.select("text").mapInArrow(_count(read_definition(tokenizer_path)), "n_tokens long")
    counts = stored(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")), "lengths")
    span = F.floor(F.col("n_tokens") / _SPAN)
    counts = counts.select("*", span.alias("span"), (F.col("n_tokens") * F.col("documents")).alias("tokens"))
    # Sums over whole spans first: each window sees either one span or one row per span.
    up_to = Window.partitionBy("span").orderBy("n_tokens")
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = counts.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "span",
        F.coalesce(F.sum("d").over(before), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("d").over(whole).alias("all_documents"),
    )
    shorter = F.col("documents_before") + F.sum("documents").over(up_to)
    total = F.col("tokens_before") + F.sum("tokens").over(up_to)
    longer = F.col("all_documents") - F.col("up_to")
    return (
        counts.join(spans, "span")
        .select("n_tokens", "documents", "all_documents", shorter.alias("up_to"), total.alias("total_tokens"))
        .select(
            "n_tokens",
            "documents",
            longer.alias("longer_documents"),
            "total_tokens",
            (F.col("total_tokens") + F.col("n_tokens") * longer).alias("truncated_tokens"),
            (F.col("up_to") / F.col("all_documents")).alias("quantile"),
        )
    )


def tokens_within(histogram: DataFrame, limit: int) -> DataFrame:
    """``documents``, ``tokens`` when each text is cut to ``limit`` ids, and ``cut_documents``."""
    kept = F.least("n_tokens", F.lit(limit)) * F.col("documents")
    return histogram.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum(kept), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, F.col("documents"))), F.lit(0)).alias("cut_documents"),
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """``n_tokens``: the shortest length that at least ``share`` of all documents don't exceed."""
    return histogram.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))
