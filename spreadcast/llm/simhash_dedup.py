"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

Texts that share most of their word shingles get 64-bit fingerprints that differ
in few bits.  To find all fingerprints within ``radius`` bits of each other without
comparing everything, each of 2^(radius+1) - 1 tables looks at a fixed subset of the
bits.  Every bit carries a non-zero vector of radius+1 binary digits, and table ``v``
keeps the bits whose vector has an odd overlap with ``v``.  Any ``radius`` vectors
leave some ``v`` that is orthogonal to all of them, so two fingerprints that differ in
at most ``radius`` bits agree on all bits of at least one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadcast.llm.components import connected_components
from spreadcast.llm.tables import stored, without_broadcast

BITS = 64


def covering_masks(radius: int) -> list[int]:
    """Bit masks of the tables, as signed 64-bit integers."""
    vectors = 2 ** (radius + 1) - 1
    masks = []
    for table in range(1, vectors + 1):
        mask = sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & table).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _fingerprint(text: bytes | None, width: int) -> int:
    from itertools import accumulate

    from xxhash import xxh64_digest

    words = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII blanks separate
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashes = b"".join([xxh64_digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[width - 1:] or ends[-1:])])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    # Sums of 255 rows fit in a byte, which keeps the counting in short vector steps.
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(bits)).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int = 4) -> Column:
    """SimHash of a text column as a signed 64-bit integer.

    A-Z are lower-cased, words are runs without ASCII white space, and each run of
    ``width`` words is hashed with XXH64 (seed 42), repeats included.  Shorter texts
    are one shingle; null, empty and blank texts have fingerprint 0.
    """
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, width) for t in texts], dtype="int64")

    return F.pandas_udf(batch, "long")(text.cast("binary"))


def _forest(ids: np.ndarray, prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join whatever chains of close fingerprints join, one fewer than members."""
    links, open_ = [], np.arange(len(ids))
    while len(open_):
        front, open_ = [open_[0]], open_[1:]
        while front and len(open_):
            at = front.pop()
            near = np.bitwise_count(prints[open_] ^ prints[at]) <= radius
            links += [(ids[at], ids[x]) for x in open_[near]]
            front += list(open_[near])
            open_ = open_[~near]
    return links


def _link_runs(radius: int):
    """Batches sorted by bucket to links; a bucket may continue in the next batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys, ids, prints):
            new = np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
            starts = np.flatnonzero(new)
            first = starts[np.cumsum(new) - 1]
            near = np.bitwise_count(prints ^ prints[first]) <= radius
            whole = np.logical_and.reduceat(near, starts)
            star = whole[np.cumsum(new) - 1] & ~new
            a, b = [ids[first[star]]], [ids[star]]
            for k in np.flatnonzero(~whole):
                to = starts[k + 1] if k + 1 < len(starts) else len(ids)
                if found := _forest(ids[starts[k]:to], prints[starts[k]:to], radius):
                    found = np.array(found)
                    a.append(found[:, 0])
                    b.append(found[:, 1])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            part = [np.stack([c.astype(np.int64) for c in columns[:-2]], axis=1), columns[-2], columns[-1].astype(np.uint64)]
            if kept:
                part = [np.concatenate(x) for x in zip(kept, part)]
            last = np.flatnonzero((part[0] != part[0][-1]).any(axis=1))
            cut = last[-1] + 1 if len(last) else 0
            kept = [x[cut:] for x in part]
            if cut:
                yield links(*[x[:cut] for x in part])
        if kept:
            yield links(*kept)

    return run


def fingerprint_links(prints: DataFrame, radius: int = 4, block: int = 2048) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``radius`` bits.

    ``prints`` has bigint columns ``id`` and ``fp``, each fingerprint once.  The links
    connect exactly what all close pairs connect; pairs that a chain joins anyway are
    not listed.  A bucket with more than ``block`` members is split, and every two of
    its parts meet in a task of their own, so no task holds more than two parts.
    """
    # Every row becomes many, so the rows are dealt out first, however few bytes they are.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(parts, "id")
    tables = prints.select("id", "fp", F.posexplode(F.array(*map(F.lit, covering_masks(radius)))).alias("tab", "mask"))
    tables = tables.select("id", "fp", "tab", F.col("fp").bitwiseAND(F.col("mask")).alias("bucket"))
    shared = tables.groupBy("tab", "bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    pairs = (
        tables.join(without_broadcast(shared), ["tab", "bucket"])
        .withColumn("parts", F.ceil(F.col("members") / F.lit(block)).cast("int"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("tab", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "fp")
    )
    keys = ["tab", "bucket", "low", "high"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_link_runs(radius), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints chains of close pairs join.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns play no part.  Returns
    ``doc_id``, ``fp`` and ``component_id``, the smallest doc_id of the group, one row for
    each row of ``docs``.  Empty and null texts share fingerprint 0 and so form one
    group with whatever is close to it.  Rows without a doc_id keep a null
    component_id.  Equal fingerprints are looked up once, whatever their number.
    """
    own = stored(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fp")), "fingerprints")
    distinct = own.where("doc_id is not null").groupBy("fp").agg(F.min("doc_id").alias("id"))
    groups = connected_components(fingerprint_links(distinct, radius))
    named = distinct.join(without_broadcast(groups.withColumnRenamed("node", "id")), "id", "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return own.join(without_broadcast(named), "fp", "left").select(
        "doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def fingerprint_text(fp: Column) -> Column:
    """16 lower-case hexadecimal digits of a fingerprint."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def one_per_group(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one of the smallest doc_id.

    Groups depend on the texts alone, so rows that repeat a doc_id or have none are
    documents like any other.  A row without a doc_id is kept only if its whole group has none.
    """
    rows = stored(
        docs.select(
            F.struct("*").alias("doc"), fingerprint(F.col("text"), width).alias("fp"), F.monotonically_increasing_id().alias("row")
        ),
        "rows",
    )
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    distinct = stored(rows.groupBy("fp").agg(F.min(order).alias("first")), "fingerprints")
    groups = connected_components(fingerprint_links(distinct.select(F.col("fp").alias("id"), "fp"), radius))
    kept = (
        distinct.join(without_broadcast(groups.withColumnRenamed("node", "fp")), "fp", "left")
        .groupBy(F.coalesce("component", "fp").alias("component"))
        .agg(F.min("first").alias("first"))
        .select("first.row")
    )
    return rows.join(without_broadcast(kept), "row", "left_semi").select("doc.*")
