"""Documents that contain passages of benchmark texts, by Wu-Manber search over words.

Every run of ``width`` words of a benchmark text is a pattern.  The search looks at the last
two words of the place where a pattern could end.  A shift table says how far the
next possible end is; most pairs occur in no pattern, and the search jumps almost a whole
pattern ahead.  Where a pair ends some pattern, its bucket holds the patterns to compare.

Benchmarks of any size are searched in parts whose tables fit in a task.  Passages of
different parts may overlap, so their places are merged before words are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadcast.llm.tables import stored

# A-Z become lower case; every other ASCII character but letters and digits is a blank.
_WORDS = bytes(
    c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)

Table = tuple[int, dict, dict]


def text_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return (text or b"").translate(_WORDS).split()


def search_tables(items: list[tuple[object, bytes | None]], width: int) -> list[Table]:
    """Shift tables and suffix buckets, one for each pattern length.

    Texts of fewer than ``width`` words are one pattern each, texts without words none.
    """
    patterns: dict[int, dict[tuple, set]] = {}
    for item, text in items:
        words = text_words(text)
        size = min(width, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            patterns.setdefault(size, {}).setdefault(tuple(words[k:k + size]), set()).add(item)
    tables = []
    for size, found in sorted(patterns.items()):
        shifts: dict = {}
        buckets: dict = {}
        block = min(2, size)
        for words, owners in found.items():
            for end in range(block, size + 1):
                key = words[end - block:end]
                shifts[key] = min(shifts.get(key, size), size - end)
            buckets.setdefault(words[-block:], {})[words] = owners
        tables.append((size, shifts, buckets))
    return tables


def find_passages(words: list[bytes], table: Table) -> Iterator[tuple[int, int, set]]:
    """Start, end and owners of every occurrence of the table's patterns."""
    size, shifts, buckets = table
    block = min(2, size)
    far, last, end = size - block + 1, len(words), size
    jump = shifts.get
    while end <= last:
        key = tuple(words[end - block:end])
        shift = jump(key, far)
        if shift:
            end += shift
            continue
        if owners := buckets[key].get(tuple(words[end - size:end])):
            yield end - size, end, owners
        end += 1


def benchmark_parts(
    items: Iterable[tuple[object, bytes | None]], width: int, part_bytes: int
) -> Iterator[list[tuple[object, bytes]]]:
    """The benchmark in parts of at most ``part_bytes``, or one pattern if that is longer.

    Longer texts are cut into pieces that share ``width`` - 1 words, so no pattern is lost.
    """
    part: list[tuple[object, bytes]] = []
    size = 0
    for item, text in items:
        words = text_words(text)
        start = 0
        while start < len(words):
            end, piece = start, 0
            while end < len(words) and (end - start < width or piece + len(words[end]) < part_bytes):
                piece += len(words[end]) + 1
                end += 1
            if part and size + piece > part_bytes:
                yield part
                part, size = [], 0
            part.append((item, b" ".join(words[start:end])))
            size += piece
            start = end - width + 1 if end < len(words) else end
    if part:
        yield part


def _merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Places that overlap or touch become one."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _search(words: list[bytes], tables: list[Table]) -> tuple[list[list[int]], set]:
    """Places of all passages, merged, and the items that have them."""
    found = [span for table in tables for span in find_passages(words, table)]
    return _merged(span[:2] for span in found), set().union(*(span[2] for span in found))


def _places(tables: list[Table]):
    """Texts that contain passages, by their SHA-256, with starts, ends and items."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans, owners = _search(text_words(text), tables)
                if spans:
                    rows.append((sha256(text).hexdigest(), [a for a, _ in spans], [b for _, b in spans], list(owners)))
            yield pd.DataFrame(rows, columns=["sha256", "starts", "ends", "items"])

    return run


def _judge(tables: list[Table], share: int):
    def run(texts: pd.Series, starts: pd.Series, ends: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *others in zip(texts, starts, ends, items):
            words = text_words(text)
            spans, owners = _search(words, tables)
            if others[0] is not None:
                spans = _merged([*map(tuple, spans), *zip(others[0].tolist(), others[1].tolist())])
                owners.update(others[2].tolist())
            hit = sum(end - start for start, end in spans)
            rows.append((len(words), hit, sorted(owners, key=str), hit > 0 and share * hit >= len(words)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "contaminated"])

    return run


def judged_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, share: int = 20, part_bytes: int = 2_000_000, into: str = "found"
) -> DataFrame:
    """``docs`` with a struct ``found``: what of each ``text`` benchmark texts contain.

    ``into`` gives the struct another name.  It takes the place of a column of that name; all
    other columns of ``docs`` stay, and repeated rows are judged alike.

    Its fields are ``n_words``; ``n_hit``, the words inside any passage of ``width`` words that
    a benchmark text has too; ``items``, the item_ids of these texts, sorted as text; and
    ``contaminated``, at least one word in ``share`` hit.  Benchmark texts of fewer words
    must occur whole.  Null texts and texts without words have no words and are clean.

    The driver and each task hold the patterns of ``part_bytes`` of benchmark text at a time.
    ``docs`` is read once for each part; what the parts before the last one find is written
    to the shared folder, one row for each distinct text with a passage.
    """
    docs = docs.drop(into)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    items = benchmark.select("item_id", F.col("text").cast("binary")).toLocalIterator()
    parts = benchmark_parts(items, width, part_bytes)
    part, others = next(parts, []), None
    for following in parts:
        places = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(
            _places(search_tables(part, width)), f"sha256 string, starts array<long>, ends array<long>, items array<{kind}>"
        )
        places = stored(places.dropDuplicates(["sha256"]), "passages")
        part, others = following, places if others is None else others.unionByName(places)
    judge = F.pandas_udf(
        _judge(search_tables(part, width), share), f"n_words long, n_hit long, items array<{kind}>, contaminated boolean"
    )
    if others is None:
        nothing = F.lit(None).cast("array<long>")
        return docs.withColumn(into, judge(F.col("text").cast("binary"), nothing, nothing, F.lit(None).cast(f"array<{kind}>")))
    others = others.groupBy("sha256").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items")))
    text = F.col("doc.text").cast("binary")
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(others, F.sha2(text, 256) == F.col("sha256"), "left")
        .select("doc.*", judge(text, "starts", "ends", "items").alias(into))
    )
