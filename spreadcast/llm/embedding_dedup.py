"""Near-duplicate embeddings by a pigeonhole join over rotated subspaces.

Two unit vectors of cosine c lie at squared distance 2 - 2c.  A fixed rotation spreads
that distance over all coordinates; cut into blocks, at least one block holds no more
than its share of it.  Each block is therefore joined on its own, by slabs along its
first coordinate, under a budget proportional to its width.  Whatever a block lets
through is checked on the whole vectors in double precision, and a pair counts in the
first block that lets it through, so no pair is counted twice and none has to be listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.llm.components import connected_components
from spreadcast.llm.tables import stored

TASK = ["dims", "block", "slab", "left", "right"]


@dataclass(frozen=True)
class Subspaces:
    """How vectors are rotated, cut and dealt out."""

    min_cosine: float
    block_dims: int = 16
    group_rows: int = 65536
    rotations: dict = field(default_factory=dict)

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Unit vectors in the rotated frame, the same to the last bit in any batch."""
        dims = vectors.shape[1]
        if dims not in self.rotations:
            self.rotations[dims] = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0].round(12)
        out = np.zeros_like(vectors)
        for k, row in enumerate(self.rotations[dims]):
            out += vectors[:, k:k + 1] * row
        return out / np.sqrt((vectors * vectors).sum(axis=1))[:, None]

    def blocks(self, dims: int) -> list[tuple[slice, float]]:
        """Coordinates of each block and its share of the squared distance."""
        count = max(1, dims // self.block_dims)
        edges = [dims * k // count for k in range(count + 1)]
        whole = (2 - 2 * self.min_cosine) * (1 + 1e-9) + 1e-12
        return [(slice(a, b), whole * (b - a) / dims) for a, b in zip(edges, edges[1:])]

    def slabs(self, turned: np.ndarray, budget: float, at: slice) -> tuple[np.ndarray, np.ndarray]:
        """Home slab of each vector, and whether it reaches into the next one."""
        reach = np.sqrt(budget) * (1 + 1e-6) + 1e-9
        place = turned[:, at.start] / reach / 1.5
        home = np.floor(place).astype(np.int64)
        return home, (home + 1 - place) * 1.5 <= 1


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = np.array([len(v) for v in batch.column("embedding")], dtype=np.int64)
    for dims in np.unique(lengths):
        yield batch.take(pa.array(np.flatnonzero(lengths == dims)))


def _slab_sizes(space: Subspaces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches if b.num_rows for part in _by_length(b)):
            turned = space.rotated(_matrix(batch.column("embedding")))
            rows = []
            for block, (at, budget) in enumerate(space.blocks(turned.shape[1])):
                home, reaches = space.slabs(turned, budget, at)
                for slab in np.unique(np.r_[home, home[reaches] + 1]):
                    own = int((home == slab).sum())
                    rows.append((turned.shape[1], block, int(slab), own, own + int((home[reaches] + 1 == slab).sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], [*TASK[:3], "own", "all"])

    return run


def _deal(space: Subspaces, sizes: dict):
    """Send each vector to the tasks of its slabs; ``side`` 1 compares with side 2, 3 is both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches if b.num_rows for part in _by_length(b)):
            turned = space.rotated(_matrix(batch.column("embedding")))
            dims, ids = turned.shape[1], batch.column("id").to_pylist()
            rows = []
            for block, (at, budget) in enumerate(space.blocks(dims)):
                home, reaches = space.slabs(turned, budget, at)
                for k, (slab, far) in enumerate(zip(home.tolist(), reaches.tolist())):
                    for to in (slab, slab + 1) if far else (slab,):
                        own, all_ = (-(-n // space.group_rows) for n in sizes[dims, block, to])
                        if not own:
                            continue
                        left, right = ids[k] % own, ids[k] % all_
                        sides = {(x, right): 2 for x in range(own)}
                        if to == slab:
                            for y in range(all_):
                                sides[left, y] = sides.get((left, y), 0) | 1
                        rows += [(k, dims, block, to, x, y, side | 4 * (to != slab)) for (x, y), side in sides.items()]
            at, *keys = (pa.array(c, pa.int64()) for c in zip(*rows))
            part = batch.take(at)
            yield pa.RecordBatch.from_arrays([*keys, *part.columns], [*TASK, "side", *part.schema.names])

    return run


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the groups of each a and b."""
    while (apart := label[a] != label[b]).any():
        x, y = label[a[apart]], label[b[apart]]
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]
    return label


def _tiles(side: np.ndarray, place: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns to compare, along one coordinate in which close vectors are near.

    Vectors that stand on both sides meet once; the others meet all of the other side.
    """
    order = np.argsort(place, kind="stable")
    only, other, both = (order[side[order] & 3 == kind] for kind in (1, 2, 3))
    for rows, columns, later in ((only, np.r_[other, both], False), (both, other, False), (both, both, True)):
        columns = columns[np.argsort(place[columns], kind="stable")]
        for k in range(0, len(rows), 256):
            some = rows[k:k + 256]
            first = k if later else np.searchsorted(place[columns], place[some[0]] - reach)
            last = np.searchsorted(place[columns], place[some[-1]] + reach, "right")
            for j in range(first, last, 4096):
                yield some, columns[j:min(j + 4096, last)]


def _join_block(space: Subspaces):
    """Links within one task: each vector's number of links and the root of its chain."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, side = (table[c].to_numpy() for c in ("id", "copies", "side"))
        raw = _matrix(table["embedding"].chunk(0))
        turned, norm = space.rotated(raw), np.sqrt((raw * raw).sum(axis=1))
        blocks, here = space.blocks(raw.shape[1]), table["block"][0].as_py()
        at, budget = blocks[here]
        place = turned[:, min(at.start + 1, at.stop - 1)]
        rank = np.argsort(np.argsort(place, kind="stable"))
        # One product gives |x|^2 - 2xy + |y|^2.
        low = turned[:, at].astype(np.float32)
        square, one = (low * low).sum(axis=1)[:, None], np.ones((len(low), 1), np.float32)
        left, right = np.hstack([low * -2, square, one]), np.hstack([low, one, square])
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for rows, columns in _tiles(side, place, np.sqrt(budget) + 1e-6):
            x, y = np.divmod(np.flatnonzero(left[rows] @ right[columns].T <= budget + 1e-5), len(columns))
            x, y = rows[x], columns[y]
            twice = side[x] & side[y] & 3 == 3
            once = np.where(twice, rank[x] < rank[y], (ids[x] < ids[y]) | (side[y] & 4 > 0))
            x, y = x[once], y[once]
            for j in range(0, len(x), 65536):
                a, b = x[j:j + 65536], y[j:j + 65536]
                close = (raw[a] * raw[b]).sum(axis=1) / (norm[a] * norm[b]) >= space.min_cosine
                a, b = a[close], b[close]
                gap = (turned[a] - turned[b]) ** 2
                for part, share in blocks[:here]:
                    later = gap[:, part].sum(axis=1) > share
                    a, b, gap = a[later], b[later], gap[later]
                within = gap[:, at].sum(axis=1) <= budget
                a, b = a[within], b[within]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                label = _merged(label, a, b)
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "root": ids[label[found]]})

    return run


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.9) -> DataFrame:
    """Links and groups of all vectors whose cosine is at least ``min_cosine``.

    Reads ``vec_id`` and ``embedding``; other columns play no part.  Returns one row per
    row of ``vectors``: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id that links reach, its own included) and ``kept``
    (vec_id = component_id).  Vectors that are null, empty or zero, or hold a null or
    non-finite component, link with nothing, and vectors of different lengths never link.
    Equal vectors are compared once and counted as often as they occur.

    Every link is found.  A slab with more than ``Subspaces.group_rows`` vectors is split,
    and its parts meet in pairs.  The table of slab sizes that goes through the driver
    has a few rows for each block, however many vectors there are, since unit vectors
    reach only from -1 to 1.
    """
    space = Subspaces(min_cosine)
    value = F.col("embedding")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    own = vectors.select("vec_id", F.when(usable, value).alias("embedding"))
    classes = stored(
        own.where("embedding is not null and vec_id is not null")
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
        "vector-classes",
    )
    kinds = ", ".join(f"{c} long" for c in TASK)
    sizes = (
        classes.select("embedding").mapInArrow(_slab_sizes(space), "dims long, block long, slab long, own long, all long")
        .groupBy(*TASK[:3])
        .agg(F.sum("own"), F.sum("all"))
        .collect()
    )
    sizes = {tuple(row[:3]): tuple(row[3:]) for row in sizes}
    kind = classes.schema["embedding"].dataType.simpleString()
    dealt = classes.select("embedding", "id", "copies").mapInArrow(
        _deal(space, sizes), f"{kinds}, side long, embedding {kind}, id long, copies long"
    )
    found = stored(dealt.groupBy(*TASK).applyInArrow(_join_block(space), "id long, links long, root long"), "vector-links")
    groups = connected_components(found.select("id", "root"))
    named = (
        classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    return (
        own.join(named, "embedding", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
