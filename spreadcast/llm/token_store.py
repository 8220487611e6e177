"""Token ids on disk, in blocks of byte planes.

A store is a folder of two tables.  Each row of ``segments`` holds the ids of a run of whole
documents, in ascending order of doc_id.  The ids are cut into blocks of fixed size; the
four bytes of all ids of a block are laid out plane by plane (all lowest bytes, then all
second bytes, ...), and each plane is compressed with zstandard.  The upper planes of
small ids are almost constant and shrink to nothing.  ``index`` says for each segment which
ids it holds, so that a reader can go straight to any position of the corpus.

Segments travel in Parquet files that Spark commits, so the store works on any file
system, and a task that is repeated leaves no second copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadcast.llm.encoding import read_definition, text_batches

SEGMENT = "shard int, segment int, first_in_shard long, n_ids long, doc_ids array<long>, doc_tokens array<long>, blocks array<array<binary>>"
_ARROW = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("first_in_shard", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("blocks", pa.list_(pa.list_(pa.binary()))),
])


def to_planes(ids: bytes, level: int = 3) -> list[bytes]:
    """Compressed byte planes of little-endian unsigned 32-bit ids."""
    from zstandard import ZstdCompressor

    packer = ZstdCompressor(level=level)
    return [packer.compress(plane.tobytes()) for plane in np.frombuffer(ids, np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` was given."""
    from zstandard import ZstdDecompressor

    reader = ZstdDecompressor()
    return np.stack([np.frombuffer(reader.decompress(p), np.uint8) for p in planes], axis=1).tobytes()


def _write_segments(definition: str, end_id: int, block_ids: int, segment_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        end, shard = end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        segment = first = size = 0
        docs: list = []
        texts: list[bytes] = []

        def written():
            ids = b"".join(texts)
            blocks = [to_planes(ids[k:k + 4 * block_ids]) for k in range(0, len(ids), 4 * block_ids)]
            row = [shard, segment, first, size, docs, [len(t) // 4 for t in texts], blocks]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _ARROW.types)], schema=_ARROW)

        for batch, encoded in text_batches(batches, definition):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                docs.append(doc)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= segment_ids:
                    yield written()
                    segment, first, size, docs, texts = segment + 1, first + size, 0, [], []
        if docs:
            yield written()

    return run


def write_store(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, block_ids: int = 65536, segment_ids: int = 262144
) -> None:
    """Encode all documents and write them to a new store at ``path``.

    Reads ``doc_id`` and ``text``; other columns play no part.  Each document is its ids and
    then ``end_id``; null and empty texts are that one id.  Null doc_ids come first, and
    documents that repeat a doc_id follow each other by text.  An empty table gives
    an empty store.  A segment ends with the document that fills it, so one task
    holds ``segment_ids`` ids and one document at most.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    segments = ordered.mapInArrow(_write_segments(read_definition(tokenizer_path), end_id, block_ids, segment_ids), SEGMENT)
    segments.write.option("compression", "none").parquet(f"{path}/segments")
    parts = spark.read.schema(SEGMENT).parquet(f"{path}/segments")
    starts = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each shard, of which there are as many as shuffle partitions.
    shards = parts.groupBy("shard").agg(F.sum("n_ids").alias("ids")).select("shard", starts.alias("before"))
    parts.select("shard", "segment", "first_in_shard", "n_ids", F.size("doc_ids").alias("n_documents")).join(
        F.broadcast(shards), "shard"
    ).select("shard", "segment", (F.col("before") + F.col("first_in_shard")).alias("first_id"), "n_ids", "n_documents").write.parquet(
        f"{path}/index"
    )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = b"".join(map(from_planes, row["blocks"]))
            ends = np.cumsum(row["doc_tokens"])
            starts = ends - row["doc_tokens"]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * len(ends), pa.int32()),
                pa.array([row["segment"]] * len(ends), pa.int32()),
                pa.array(row["doc_ids"], pa.int64()),
                pa.array(starts, pa.int64()),
                pa.array([ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()),
            ], ["shard", "segment", "doc_id", "in_segment", "ids"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: ``doc_id``, ``ids`` and where they stand.

    ``shard`` and ``segment`` name the row of ``index``; ``in_segment`` counts the ids of
    the segment before the document.
    """
    segments = spark.read.schema(SEGMENT).parquet(f"{path}/segments").select("shard", "segment", "doc_ids", "doc_tokens", "blocks")
    return segments.mapInArrow(_read_documents, "shard int, segment int, doc_id long, in_segment long, ids binary")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``shard``, ``segment``, ``first_id`` in the whole corpus, ``n_ids`` and ``n_documents``."""
    return spark.read.schema("shard int, segment int, first_id long, n_ids long, n_documents int").parquet(f"{path}/index")
