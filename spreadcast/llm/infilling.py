"""Fill-in-the-middle training texts: the middle of a document moves to its end.

A document is cut into units (a word with the white space before it).  Two places between
units, drawn from a hash of its doc_id, part it into prefix, middle and suffix.  Each part
follows its mark: prefix, suffix and middle in form ``psm``, suffix, prefix and middle in form
``spm``.  Other documents keep their text, in form ``plain``.

Texts travel as pieces of a bounded number of units, keyed by document and place in the
output.  One shuffle brings a document's pieces together, sorted by place, so that a
task reads any output as a stream and never holds a whole one.  Sorting the same pieces
once more, by the places that the marks give them, restores the original.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import chain, groupby, islice, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, LongType, StringType, StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")

# Pieces sort before those of the next part of the original text.
_PART = {PREFIX: 0, MIDDLE: 1 << 40, SUFFIX: 2 << 40}

_DOCUMENT = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
_PIECE = ["key", "place", "text", "copies", *_DOCUMENT]


def arrange(
    doc_id, text: str, seed: int = 42, moved_percent: int = 50, spm_percent: int = 80
) -> tuple[str, list[int], int, int]:
    """The form of a document, the ends of its units, and the units before its middle and its suffix."""
    ends = [0, *(unit.end() for unit in _UNIT.finditer(text))]
    drawn = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, moved, order = (int(drawn[k:k + 8], 16) for k in range(0, 32, 8))
    start, end = sorted((one % len(ends), other % len(ends)))
    if not text or any(mark in text for mark in _PART) or moved % 100 >= moved_percent:
        return "plain", ends, start, end
    return "spm" if order % 100 < spm_percent else "psm", ends, start, end


def _columns(names: list[str], id_type: DataType) -> StructType:
    kinds = {"doc_id": id_type, "key": BinaryType()}
    texts = dict.fromkeys(["text", "form", "output_sha256", "restored_sha256"], StringType())
    columns = StructType()
    for name in names:
        columns.add(name, (kinds | texts).get(name, LongType()))
    return columns


def _mapped(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], columns: StructType) -> DataFrame:
    """``df`` with each partition's rows, read as a stream, replaced by ``rows`` of them."""
    names, types = columns.names, [to_arrow_type(field.dataType) for field in columns]
    text = names.index("text") if "text" in names else None

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(row for b in batches for row in zip(*(column.to_pylist() for column in b.columns))):
            held.append(row)
            size += 0 if text is None else len(row[text] or "")
            if len(held) == 4096 or size > 2_000_000:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return df.mapInArrow(run, columns)


def output_pieces(
    docs: DataFrame, seed: int = 42, moved_percent: int = 50, spm_percent: int = 80, chunk: int = 4096
) -> DataFrame:
    """The training texts of ``docs`` in pieces, each document's together and in order.

    Reads ``doc_id`` and ``text``; other columns play no part.  Null texts are empty, and a null
    doc_id is drawn for like an empty one.  ``moved_percent`` of the documents have their middle
    moved, ``spm_percent`` of these in form ``spm``; empty texts and those that hold a mark stay
    plain.  Columns: ``key`` tells documents apart by doc_id and text; ``place`` counts a
    document's pieces; ``text`` has ``chunk`` units at most, after the mark where a part starts;
    ``n`` units, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) describe the document.
    Rows that repeat share pieces: the ``copies`` at a place add up to their number.
    """
    def pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        # Rows that repeat nearby travel once, with their number.
        while some := Counter(islice(rows, 1000)):
            for (doc, text), copies in some.items():
                yield from document(doc, text or "", copies)

    def document(doc, text: str, copies: int) -> Iterator[tuple]:
        form, ends, start, end = arrange(doc, text, seed, moved_percent, spm_percent)
        key, n = blake2b(f"{doc!r}\n{text}".encode(), digest_size=16).digest(), len(ends) - 1
        parts, sizes = [("", 0, n)], (None, None)
        if form != "plain":
            spans = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, n)}
            parts = [(mark, *spans[mark]) for mark in _FORMS[form]]
            sizes = ends[start], ends[end] - ends[start]
        place = 0
        for mark, first, last in parts:
            for k in range(first, max(last, first + 1), chunk):
                piece = text[ends[k]:ends[min(k + chunk, last)]]
                yield key, place, piece if k > first else mark + piece, copies, doc, n, form, *sizes
                place += 1

    cut = _mapped(docs.select("doc_id", "text"), pieces, _columns(_PIECE, docs.schema["doc_id"].dataType))
    return cut.repartition("key").sortWithinPartitions("key", "place")


def _streamed(rows: Iterator[tuple]) -> Iterator[tuple[tuple, int, Iterator[str]]]:
    """First piece, number of rows and texts of each document; take all texts before the next document."""
    for _, pieces in groupby(rows, itemgetter(0)):
        places = groupby(pieces, itemgetter(1))
        first, *others = next(places)[1]
        yield first, first[3] + sum(piece[3] for piece in others), chain([first[2]], (next(same)[2] for _, same in places))


def infilled_texts(docs: DataFrame, **settings) -> DataFrame:
    """One row for each document with its training text; ``settings`` and columns as for ``output_pieces``."""
    def whole(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first, copies, texts in _streamed(rows):
            yield from repeat((*first[4:], "".join(texts)), copies)

    return _mapped(output_pieces(docs, **settings), whole, _columns([*_DOCUMENT, "text"], docs.schema["doc_id"].dataType))


def infilled_digests(docs: DataFrame, **settings) -> DataFrame:
    """One row for each document with the hashes of its training text and of the text restored from it.

    ``settings`` and columns are those of ``output_pieces``; ``output_sha256`` and ``restored_sha256``
    are hex digests of UTF-8.  No task holds a whole text.
    """
    kind = docs.schema["doc_id"].dataType

    def outputs(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Pieces with their places in the original, and one row that describes the document before them."""
        for first, copies, texts in _streamed(rows):
            digest, place = sha256(), 0
            for text in texts:
                digest.update(text.encode())
                if first[6] != "plain" and text[:3] in _PART:
                    place, text = _PART[text[:3]], text[3:]
                yield first[0], place, text, *[None] * 7
                place += 1
            yield first[0], -1, None, copies, *first[4:], digest.hexdigest()

    def restored(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, pieces in groupby(rows, itemgetter(0)):
            first, digest = next(pieces), sha256()
            for piece in pieces:
                digest.update(piece[2].encode())
            yield from repeat((*first[4:], digest.hexdigest()), first[3])

    # All pieces of a document are in one partition already, so only their order changes.
    pieces = _mapped(output_pieces(docs, **settings), outputs, _columns([*_PIECE, "output_sha256"], kind))
    return _mapped(
        pieces.sortWithinPartitions("key", "place"), restored, _columns([*_DOCUMENT, "output_sha256", "restored_sha256"], kind)
    )
