"""Packing of token ids into training sequences of several lengths.

Documents are cut into full windows of the longest context; what remains goes to the
shortest context that holds it.  From the longest context down, each sequence starts
with the longest remainder of its tier; its gap is filled with the longest shorter
remainders that fit, and at last with a piece cut from the shortest one.  Sequences are
therefore full, all but one in each task.  When all are packed, the sequences of each
context are spread evenly over all step groups, so that every training step gets about as
many ids and a like mix of lengths.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadcast.llm.encoding import read_definition, text_batches
from spreadcast.llm.tables import stored

COLUMNS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "context": pa.int64(), "turn": pa.int64(),
}


class Packer:
    """Packs the documents of one task; pieces are (doc_id, start, ids, doc_tokens)."""

    def __init__(self, contexts: list[int], first_id: int):
        self.contexts = sorted(contexts)
        self.next_id = first_id
        self.pool: list[tuple[int, int, tuple]] = []  # (ids, order, piece), shortest first
        self.order = 0
        self.filled = {c: 0 for c in contexts}
        self.rows: list[tuple] = []

    def _keep(self, piece: tuple) -> None:
        from bisect import insort

        self.order += 1
        insort(self.pool, (len(piece[2]) // 4, self.order, piece))

    def _close(self, pieces: list[tuple], context: int) -> None:
        turn, offset = self.filled[context], 0
        self.filled[context] += 1
        for doc, start, ids, total in pieces:
            size = len(ids) // 4
            self.rows.append((doc, start, size, ids, total, self.next_id, offset, context, turn))
            offset += size
        self.next_id += 1

    def add(self, doc, ids: bytes) -> None:
        """Take a document: full windows leave at once, the remainder waits."""
        window, total = self.contexts[-1] * 4, len(ids) // 4
        whole = len(ids) - len(ids) % window
        for k in range(0, whole, window):
            self._close([(doc, k // 4, ids[k:k + window], total)], self.contexts[-1])
        if whole < len(ids):
            self._keep((doc, whole // 4, ids[whole:], total))

    def pack(self, keep: int = 0) -> None:
        """Pack waiting remainders, longest first, until at most ``keep`` are left."""
        while len(self.pool) > keep:
            size, _, piece = self.pool.pop()
            context = next(c for c in self.contexts if c >= size)
            pieces, gap = [piece], context - size
            while gap and self.pool:
                at = bisect_right(self.pool, gap, key=lambda x: x[0])
                if at:
                    size, _, piece = self.pool.pop(at - 1)
                    pieces.append(piece)
                    gap -= size
                else:
                    doc, start, ids, total = self.pool.pop(0)[2]
                    pieces.append((doc, start, ids[:gap * 4], total))
                    self._keep((doc, start + gap, ids[gap * 4:], total))
                    gap = 0
            self._close(pieces, context)


def _pack_batches(definition: str, end_id: int, contexts: list[int], waiting: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        end = end_id.to_bytes(4, "little")
        packer = Packer(contexts, TaskContext.get().partitionId() << 40)

        def taken():
            rows, packer.rows = packer.rows, []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), COLUMNS.values())], list(COLUMNS)
            )

        # Small parts, since the waiting remainders need memory too.
        for batch, encoded in text_batches(batches, definition, characters=1_000_000):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                packer.add(doc, ids + end)
                if len(packer.pool) >= waiting:
                    packer.pack(waiting // 8)
                if len(packer.rows) >= 2048:
                    yield taken()
        packer.pack()
        if packer.rows:
            yield taken()

    return run


def _with_step_groups(pieces: DataFrame, step_tokens: int) -> DataFrame:
    """``pieces`` with a step group in place of ``turn``, the sequence's number in its task and context."""
    task = F.shiftright("sequence_id", 40)
    # One row for each task and context.
    counts = pieces.groupBy(task.alias("task"), F.col("context").alias("of")).agg(
        (F.max("turn") + 1).alias("sequences"), F.sum("length").alias("ids")
    )
    total = counts.agg(F.greatest(F.lit(1), F.ceil(F.sum("ids") / step_tokens)).alias("groups"))
    tasks = Window.partitionBy("of").orderBy("task")
    counts = counts.select(
        "task", "of",
        (F.sum("sequences").over(tasks) - F.col("sequences")).alias("before"),
        F.sum("sequences").over(Window.partitionBy("of")).alias("all"),
    ).crossJoin(F.broadcast(total))
    # Written first, so that Spark knows its size and takes it to the pieces only while it is small.
    counts = stored(counts, "sequence-counts")
    group = F.expr("(before + turn) * groups div all")
    return pieces.join(counts, (task == F.col("task")) & (F.col("context") == F.col("of"))).select(
        *[c for c in pieces.columns if c != "turn"], group.alias("step_group")
    )


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    contexts: tuple[int, ...] = (128, 256, 512, 1024),
    step_tokens: int = 65536,
    waiting: int = 4096,
) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence.

    Reads ``doc_id`` and ``text``; other columns play no part, and repeated or null doc_ids
    are documents like any other.  A document is its ids and then ``end_id``; a null or
    empty text is that one id.  Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, ``context`` (the sequence's length when padded)
    and ``step_group``, from 0 on.  Every id lies in one piece, in one sequence.  There are as many
    groups as hold all ids at ``step_tokens`` each; two groups differ by at most one sequence of
    every context.

    Each task packs the documents it reads, at most ``waiting`` remainders at a time, so
    no ids are shuffled, and at most one sequence in each task needs padding.  The pieces are
    written to the shared folder, since groups can be dealt only when all sequences are known.
    """
    kinds = {pa.int64(): "long", pa.binary(): "binary"}
    pieces = docs.select("doc_id", "text").mapInArrow(
        _pack_batches(read_definition(tokenizer_path), end_id, list(contexts), waiting),
        ", ".join(f"{name} {kinds[kind]}" for name, kind in COLUMNS.items()),
    )
    return _with_step_groups(stored(pieces, "packed"), step_tokens)
