"""Secrets in texts: fixed patterns, and a conditional random field that learns from them.

Three patterns find assigned passwords and tokens, access keys and hexadecimal keys.  What they
find in a sample teaches a linear-chain model to tag each token of a text as the begin of a
secret, inside one or outside.  It looks at the token's shape, the words around it and how much
of the text looks like settings, so it also finds secrets that no pattern describes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import nsmallest
from itertools import chain
from operator import itemgetter
from string import ascii_letters, digits
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "tagged")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+(?:\.[A-Za-z0-9+/_-]+)*=*|[^\sA-Za-z0-9+/_-]+")
OUTSIDE, BEGIN, INSIDE = range(3)
AROUND = (-3, -2, -1, 1)  # places of the neighbours that count
_SETTINGS = frozenset("=:;{}")  # ends of tokens in settings and code
_KEY_LETTERS = ascii_letters + digits

Span = tuple[str, int, int]


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """What the patterns match, and where the secrets in it lie, in code points."""
    found, secrets = [], []
    for m in _ASSIGN.finditer(text):
        if m.end() - m.start(2) >= 12:
            found.append(("assign", *m.span()))
            secrets.append(m.span(2))
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        spans = [m.span() for m in pattern.finditer(text)]
        found += [(kind, *span) for span in spans]
        secrets += spans
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))), sorted(secrets)


def shape(word: str) -> tuple[str, ...]:
    """What a token looks like, whatever its letters."""
    size = f"size {min(len(word), 63).bit_length()}"
    if word.isalpha():
        return size, "lower" if word.islower() else "upper" if word.isupper() else "title" if word[1:].islower() else "mixed"
    if not word[0].isalnum():
        return ("mark", f"mark {word[0]}")
    numbers, letters = sum(map(str.isdigit, word)), sum(map(str.isalpha, word))
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(word, word[1:]))
    return (
        size, f"digits {4 * numbers // len(word)}", f"letters {4 * letters // len(word)}", f"turns {min(turns, 15).bit_length()}",
        f"case {word.islower()} {word.isupper()}", f"distinct {min(len(set(word)), 31).bit_length()}", f"{size} turns {min(turns, 15).bit_length()}",
    )


def _own(word: str) -> list[str]:
    return [*shape(word), f"word {word.lower()}"]


def _near(word: str, place: int) -> list[str]:
    return [f"{place} {x}" for x in (shape(word)[-1], f"word {word.lower()}")]


def file_kind(marks: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """0 to 3: how many of a text's tokens are marks of settings or code."""
    return np.searchsorted([0.02, 0.1, 0.3], marks / np.maximum(tokens, 1))


def _windows(text: str, seed: int, width: int = 12) -> Iterator[tuple[bool, list[str], list[int], int]]:
    """Stretches of a text's tokens with their tags: around each secret, an odd token and any token."""
    tokens = list(_TOKEN.finditer(text))
    if not tokens:
        return
    words = [m[0] for m in tokens]
    tags, k = [OUTSIDE] * len(words), 0
    last = -1
    for start, end in pattern_spans(text)[1]:
        while k and tokens[k - 1].end() > start:
            k -= 1
        while k < len(tokens) and tokens[k].end() <= start:
            k += 1
        first = max(k, last + 1)
        while k < len(tokens) and tokens[k].start() < end:
            if k >= first:
                tags[k] = BEGIN if k == first else INSIDE
                last = k
            k += 1
    kind = int(file_kind(np.array(sum(word[-1] in _SETTINGS for word in words)), np.array(len(words))))
    begins = [k for k, tag in enumerate(tags) if tag == BEGIN]
    odd = [k for k, w in enumerate(words) if tags[k] == OUTSIDE and (len(w) > 15 or not w.isalpha() and w[0].isalnum())]
    for secret, middle in [*((True, k) for k in begins), *((False, x[seed % len(x)]) for x in (odd, range(len(words))) if x)]:
        some = slice(max(middle - width, 0), middle + width + 1)
        if secret or not any(tags[some]):
            yield secret, words[some], tags[some], kind
            if secret:
                yield secret, [rewritten(w) if tag else w for w, tag in zip(words[some], tags[some])], tags[some], kind


def rewritten(word: str) -> str:
    """A key of the same length in letters of both cases and digits, always the same for a word.

    The patterns know few alphabets; such copies teach the model that keys may use any.
    """
    drawn = chain.from_iterable(sha256(f"{k} {word}".encode()).digest() for k in range(len(word) // 32 + 1))
    return "".join(_KEY_LETTERS[x % len(_KEY_LETTERS)] for x, _ in zip(drawn, word))


def labelled_windows(docs: DataFrame, windows: int) -> pd.DataFrame:
    """At most ``windows`` stretches of tokens with secrets and as many without, from all documents.

    Equal stretches of equal texts count once.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Each task hands on no more than could be chosen.
        held: dict[bool, dict[int, tuple]] = {True: {}, False: {}}
        for batch in batches:
            for text in batch["text"]:
                seed = crc32((text or "").encode())
                for secret, words, tags, kind in _windows(text or "", seed):
                    held[secret][crc32(" ".join(words).encode(), seed)] = words, tags, kind
            held = {secret: dict(nsmallest(windows, own.items(), itemgetter(0))) for secret, own in held.items()}
        rows = [(draw, secret, *x) for secret, own in held.items() for draw, x in own.items()]
        yield pd.DataFrame(rows, columns=["draw", "secret", "words", "tags", "kind"])

    found = docs.select("text").mapInPandas(cut, "draw long, secret boolean, words array<string>, tags array<int>, kind int")
    once = found.groupBy("secret", "draw").agg(F.min(F.struct("words", "tags", "kind")).alias("x"))
    place = F.row_number().over(Window.partitionBy("secret").orderBy("draw"))
    some = once.withColumn("place", place).where(F.col("place") <= windows).select("secret", "draw", "x.*")
    return some.toPandas().sort_values(["draw", "secret"], kind="stable")


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _expected(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every tag and sum over every move, by the forward-backward rule.

    ``scores`` holds (sequence, place, tag); text around a sequence is outside.
    """
    n, length, _ = scores.shape
    ahead, back = np.empty_like(scores), np.empty_like(scores)
    ahead[:, 0], back[:, -1] = scores[:, 0] + moves[OUTSIDE], moves[:, OUTSIDE]
    for t in range(1, length):
        ahead[:, t] = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
        back[:, -t - 1] = _log_sum(moves + (scores[:, -t] + back[:, -t])[:, None], 2)
    whole = _log_sum(ahead[:, -1] + moves[:, OUTSIDE], 1)
    tags = np.exp(ahead + back - whole[:, None, None])
    pairs = ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None] - whole[:, None, None, None]
    return tags, np.exp(pairs).sum(axis=(0, 1))


def fit_weights(
    windows: pd.DataFrame, least: int = 3, ridge: float = 1e-4, rounds: int = 120
) -> tuple[dict[str, list[float]], list[list[float]]]:
    """Weights of each feature for the three tags, and of the moves from tag to tag.

    Maximises the likelihood of the windows' tags less ``ridge`` times the squared weights.
    Features that fewer than ``least`` tokens have are left out.
    """
    if not len(windows):
        return {}, np.zeros((3, 3)).tolist()
    width = max(map(len, windows["words"]))
    listed = []
    for words, kind in zip(windows["words"], windows["kind"]):
        for k, word in enumerate(words):
            near = (_near(words[k + at], at) for at in AROUND if 0 <= k + at < len(words))
            listed.append([*_own(word), *chain.from_iterable(near), f"file {kind}"])
    counts = Counter(chain.from_iterable(listed))
    names = {name: k for k, name in enumerate(sorted(x for x, number in counts.items() if number >= least))}
    found = [[names[x] for x in own if x in names] for own in listed]
    token = np.repeat(np.arange(len(found)), [len(x) for x in found])
    feature = np.fromiter(chain.from_iterable(found), np.int64, len(token))

    # Windows of fewer tokens end with tokens that can only be outside.
    place = np.concatenate([k * width + np.arange(len(words)) for k, words in enumerate(windows["words"])])
    tags = np.zeros(len(windows) * width, np.int64)
    tags[place] = np.concatenate([np.asarray(x) for x in windows["tags"]])
    padded = np.tile([0.0, -50.0, -50.0], (len(tags), 1))
    seen = np.eye(3)[tags].reshape(len(windows), width, 3)
    pairs = np.zeros((3, 3))
    np.add.at(pairs, (tags.reshape(-1, width)[:, :-1], tags.reshape(-1, width)[:, 1:]), 1)

    w = np.zeros((len(names) + 3, 3))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        scores = padded.copy()
        scores[place] = np.stack([np.bincount(token, w[feature, tag], len(found)) for tag in range(3)], axis=1)
        chance, moves = _expected(scores.reshape(seen.shape), w[-3:])
        miss = (chance - seen).reshape(-1, 3)[place]
        slope = np.concatenate([
            np.stack([np.bincount(feature, miss[token, tag], len(names)) for tag in range(3)], axis=1), moves - pairs
        ]) / len(windows) + ridge * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        w -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return dict(zip(names, w[:-3].round(6).tolist())), w[-3:].round(6).tolist()


def best_tags(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Most likely tags of all tokens, by Viterbi's rule; ``starts`` marks the first token of each text.

    A token whose score for outside exceeds the others by more than any moves could make up for is
    outside on every best path.  Such tokens part the texts into short stretches, which are
    solved side by side, place by place.
    """
    gain = max(
        moves[a, s] + moves[s, b] - moves[a, OUTSIDE] - moves[OUTSIDE, b] for a in range(3) for b in range(3) for s in (BEGIN, INSIDE)
    )
    tags = np.zeros(len(scores), np.int8)
    open_ = np.flatnonzero(scores[:, OUTSIDE] - scores[:, BEGIN:].max(axis=1) <= gain)
    if not len(open_):
        return tags
    first = np.flatnonzero((np.diff(open_, prepend=-2) > 1) | starts[open_])
    size = np.diff(first, append=len(open_))
    order = np.argsort(-size, kind="stable")
    begin, size = open_[first[order]], size[order]
    score, trail = scores[begin] + moves[OUTSIDE], []
    for t in range(1, size[0]):
        n = np.searchsorted(-size, -t)  # stretches with a token at place t
        ways = score[:n, :, None] + moves
        trail.append(ways.argmax(axis=1).astype(np.int8))
        score[:n] = ways.max(axis=1) + scores[begin[:n] + t]
    tag = (score + moves[:, OUTSIDE]).argmax(axis=1)
    for t in range(size[0] - 1, -1, -1):
        n = np.searchsorted(-size, -t)
        tags[begin[:n] + t] = tag[:n]
        if t:
            tag[:n] = trail[t - 1][np.arange(n), tag[:n]]
    return tags


class Tagger:
    """Tags texts with learned weights and remembers which scores each word has."""

    def __init__(self, weights: dict[str, list[float]], moves: list[list[float]]):
        self.weights, self.moves = weights, np.array(moves)
        self.files = np.array([weights.get(f"file {kind}", [0.0] * 3) for kind in range(4)])
        self.known = {name.split("word ", 1)[1] for name in weights if "word " in name}
        self.words: dict[str, int] = {}
        self.shapes: dict[tuple, int] = {}
        self.rows: list[list[float]] = []

    def _code(self, word: str) -> int:
        """Row of a word's scores; words that the weights do not know share those of their shape."""
        lower = word.lower()
        key = (shape(word), word[-1] in _SETTINGS, lower if lower in self.known else None)
        if key not in self.shapes:
            self.shapes[key] = len(self.rows)
            sets = [_own(word), *(_near(word, at) for at in AROUND)]
            scores = [[self.weights[x] for x in own if x in self.weights] for own in sets]
            self.rows.append([*chain.from_iterable(map(sum, zip(*own)) if own else (0, 0, 0) for own in scores), key[1]])
        return self.shapes[key]

    def _scored(self, words: list[str]) -> np.ndarray:
        """For each word its scores for itself and for its neighbours, and whether it is a mark of settings."""
        if len(self.words) > 100_000:
            self.words = {}
        known = self.words
        known.update({word: self._code(word) for word in set(words).difference(known)})
        return np.array(self.rows, np.float32)[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

    def tagged(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Where the model finds secrets in each text."""
        words = [_TOKEN.findall(text) for text in texts]
        ends = np.cumsum([len(x) for x in words])
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        if not ends[-1]:
            return found
        rows = self._scored(list(chain.from_iterable(words)))
        text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        scores = rows[:, :3] + self.files[file_kind(np.bincount(text, rows[:, 15], len(texts)), np.diff(ends, prepend=0))][text]
        for k, at in enumerate(AROUND, 1):
            # The neighbour at ``at`` counts where it is in the same text.
            here, there = (slice(-at, None), slice(None, at)) if at < 0 else (slice(None, -at), slice(at, None))
            scores[here] += rows[there, 3 * k:3 * k + 3] * (text[here] == text[there])[:, None]
        tags = best_tags(scores, self.moves, np.diff(text, prepend=-1) > 0)
        for own in np.unique(text[tags > 0]):
            spans = [m.span() for m in _TOKEN.finditer(texts[own])]
            own_tags = tags[ends[own] - len(spans):ends[own]]
            for k in np.flatnonzero(own_tags):
                if own_tags[k] == INSIDE and k and own_tags[k - 1]:
                    found[own][-1] = found[own][-1][0], spans[k][1]
                else:
                    found[own].append(spans[k])
        return found


def fit_scanner(docs: DataFrame, windows: int = 1000) -> Callable[[Column], Column]:
    """A function from a text column to the secrets in it, an array of ``kind``, ``start`` and ``end``.

    Spans count code points, the end exclusive, and are sorted by start, then kind.  Kinds are those of the
    patterns and ``tagged``, for what only the model finds; it adds no span that overlaps one of a
    pattern.  The model learns from at most ``windows`` stretches of 25 tokens with secrets and as many
    without, drawn from all texts of ``docs`` by hash; without any it finds nothing.  Null and
    empty texts have no secrets.
    """
    sample = labelled_windows(docs, windows)
    weights, moves = fit_weights(sample) if sample["secret"].nunique() > 1 else ({}, None)

    def scan(texts: pd.Series) -> pd.Series:
        tagger = Tagger(weights, moves) if weights else None
        whole = [text or "" for text in texts]
        found = []
        for some in _parts(whole):
            tagged = tagger.tagged(some) if tagger else [[]] * len(some)
            for text, own in zip(some, tagged):
                spans = pattern_spans(text)[0]
                added = [("tagged", a, b) for a, b in own if not any(a < end and start < b for _, start, end in spans)]
                found.append([dict(zip(("kind", "start", "end"), x)) for x in sorted(spans + added, key=lambda s: s[1])])
        return pd.Series(found, dtype=object)

    return lambda text: F.pandas_udf(scan, "array<struct<kind: string, start: long, end: long>>")(text)


def _parts(texts: list[str], characters: int = 2_000_000) -> Iterator[list[str]]:
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size > characters:
            yield some
            some, size = [], 0
    if some:
        yield some
