"""Token ids of whole texts, with the ids of words remembered between texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How encoders cut a run of white space depends on what stands around it, unless it has at
# most two characters and a word after it, or one character at the end of the text.
_BLANK = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}]"
_LONG_BLANK = rf"{_BLANK}{_BLANK}(?:{_BLANK}|\z)|\A{_BLANK}(?:{_BLANK}|\z)"

# Byte-level encoders write each byte as a character: itself where Latin-1 can show it,
# else the next free one from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words that come again.

    Gives the ids that the ``tokenizers`` library gives for the whole text, for byte-level
    encoders that cut texts at white space, and words from marks, before they merge.  ``definition`` is the content of
    the encoder's JSON file; ids are little-endian unsigned 32-bit.  Strings of special
    tokens in a text are ordinary text.  When the words and their ids take more than ``remembered_bytes``,
    those that have not come again are forgotten, and older ones if need be.  They lie end to end in
    arrays, which hold several times as many words as Python's own strings would.
    """

    def __init__(self, definition: str, remembered_bytes: int = 24_000_000):
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.remembered_bytes = remembered_bytes
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int32)
        self.again = np.zeros(0, bool)
        self.tails: dict[str, bytes] = {"": b""}
        self.blank = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.line = self._whole(["\n"])[0]
        # A text is cut with an empty piece and a line break before it.
        self.before = len(self._learn([""])[0]) + len(self.line)

    @classmethod
    def of_worker(cls, definition: str) -> WordEncoder:
        """The encoder of this Python worker, which serves one task after another."""
        key, encoder = vars(cls).get("latest", (None, None))
        if key != definition:
            encoder = cls(definition)
            cls.latest = definition, encoder
        return encoder

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each with the blank before it unless it starts a line."""
        model, tails = self.tokenizer.model.tokenize, self.tails
        known: dict[str, bytes] = {}
        units: dict[str, bytes] = {}
        # Letters, with marks or a line break around them at most: no white space inside.
        easy = [w for w in words if w.strip("\n.,").isalpha()]
        rest = [w for w in words if not w.strip("\n.,").isalpha()]
        plain = easy
        if easy and self.tokenizer.normalizer:
            plain = self.tokenizer.normalizer.normalize_str(" ".join(easy)).strip(" ").split(" ")
        for word, normal in zip(easy, plain):
            core = normal.rstrip(".,")
            lead, blank = b"", self.blank
            if word[:1] == "\n":
                core, lead, blank = core.lstrip("\n "), self.line, ""
            if not core.isalpha():
                rest.append(word)
                continue
            # A word of letters alone is one unit of the encoder, and so are the marks after it.
            tail = normal[len(normal.rstrip(".,")):]
            if tail not in tails:
                tails[tail] = self._whole([tail])[0]
            unit = blank + core
            ids = units.get(unit)
            if ids is None:
                if not core.isascii():
                    core = core.encode().decode("latin-1").translate(_BYTE_LETTERS)
                ids = units[unit] = b"".join([t.id.to_bytes(4, "little") for t in model(blank + core)])
            known[word] = lead + ids + tails[tail]
        for k in range(0, len(rest), 500):
            some = rest[k:k + 500]
            found = self.tokenizer.encode(
                [w if w[:1] == "\n" else f" {w}" for w in some], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(found.ids, "<u4").tobytes()
            cuts = (np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some) + 1)) * 4).tolist()
            known.update(zip(some, [ids[a:b] for a, b in zip(cuts, cuts[1:])]))
        return list(map(known.__getitem__, words))

    def _remembered(self, words: pa.Array) -> np.ndarray:
        """Where each of distinct words stands among those remembered, new ones included."""
        self._forget()
        # The table of the fewer words is the one to build anew each time.
        met = pc.index_in(self.words, value_set=words)
        known = np.flatnonzero(met.is_valid().to_numpy(zero_copy_only=False))
        place = np.full(len(words), -1)
        place[met.drop_null().to_numpy()] = known
        self.again[known] = True
        fresh = np.flatnonzero(place < 0)
        if len(fresh):
            new = words.take(pa.array(fresh))
            ids = self._learn(new.to_pylist())
            place[fresh] = len(self.words) + np.arange(len(fresh))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), "<u4")])
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, ids), np.int32, len(ids)) // 4])
            self.again = np.concatenate([self.again, np.zeros(len(fresh), bool)])
        return place

    def _forget(self) -> None:
        cost = pc.binary_length(self.words).to_numpy() + 4 * self.sizes + 9
        if cost.sum() <= self.remembered_bytes:
            return
        # Of the words that came again, the newest may fill half the room.
        newest = np.cumsum((cost * self.again)[::-1])[::-1] <= self.remembered_bytes // 2
        kept = self.again & newest
        self.ids = self.ids[np.repeat(kept, self.sizes)]
        self.words, self.sizes = self.words.filter(pa.array(kept)), self.sizes[kept]
        self.again = np.zeros(len(self.sizes), bool)

    def encode(self, texts: pa.Array, characters: int = 4_000_000) -> Iterator[bytes]:
        """Ids of each text of a string array; null is an empty text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // characters, prepend=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(texts)]):
            if end > start:
                yield from self._encode(texts.slice(start, end - start))

    def _encode(self, texts: pa.Array) -> list[bytes]:
        # A line break before a text makes its first word the start of a line.
        lines = pc.binary_join_element_wise(pa.scalar("\n", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        split = pc.split_pattern(pc.replace_substring(lines, "\n", " \n"), " ")
        pieces = split.flatten().dictionary_encode()
        codes = pieces.indices.to_numpy()
        places = self._remembered(pieces.dictionary.cast(pa.string()))
        starts = (np.cumsum(self.sizes, dtype=np.int64) - self.sizes)[places]

        # Lay the ids of all words of all texts end to end, then cut them at the texts.
        own = self.sizes[places][codes]
        ends = np.cumsum(own, dtype=np.int64)
        total = int(ends[-1])
        out = self.ids[np.repeat(starts[codes] - ends + own, own) + np.arange(total)].tobytes()
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        ends = np.append(0, ends)[offsets] * 4
        found = [out[a + self.before:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        long = np.flatnonzero(pc.match_substring_regex(texts, _LONG_BLANK).to_numpy(zero_copy_only=False))
        for k, ids in zip(long, self._whole(texts.take(pa.array(long)).to_pylist())):
            found[k] = ids
        return found


def text_batches(
    batches: Iterator[pa.RecordBatch], definition: str, characters: int = 4_000_000
) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes]]]:
    """Each batch with the ids of its column ``text``, encoded as they are taken, about ``characters`` at a time."""
    encoder = WordEncoder.of_worker(definition)
    for batch in batches:
        yield batch, encoder.encode(batch.column("text"), characters)


def read_definition(path: str) -> str:
    """Content of an encoder's JSON file, read where the job is planned."""
    with open(path, encoding="utf-8") as file:
        return file.read()
