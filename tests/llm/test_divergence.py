"""The source audit against a plain version over dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from spreadcast.llm import divergence


def plain_audit(rows, top, least):
    groups, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        own = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        groups[lang or "", source or ""].update(own)
        texts[lang or ""].update(own.keys())
    result = []
    for (lang, source), counts in groups.items():
        kept = [t for t, k in texts[lang].items() if k >= least]
        others = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(others.values(), Counter())

        def share(own):
            size = sum(own[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 1) // (size + len(kept)) for t in kept}

        p, q = share(counts), share(whole)
        gap = lambda a, b: (a - b) * (a - b) // b
        pairs = [(-sum(gap(p[t], r[t]) for t in kept), s.encode()) for s, r in ((s, share(c)) for s, c in others.items()) if s != source]
        terms = [(-gap(p[t], q[t]), t.encode()) for t in kept if counts[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            result += [(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    return sorted(result)


def test_audit_equals_a_plain_version(spark):
    draw = random.Random(3)
    words = ["a", "B", "b", "é", "É", "zz", "🙂", "ﬀ", *(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))]
    rows = []
    for k in range(400):
        source = draw.choice(["s1", "s2", "s3", None, ""])
        some = words[draw.randrange(30):]
        text = draw.choice([" ", "\n", "3", ", "]).join(draw.choices(some, k=draw.choice([0, 1, 5, 40])))
        rows.append((draw.choice(["en", "de", None]), source, text if k % 50 else None))
    rows += [("la", "s1", "lone"), ("la", "s2", None), ("one", "s1", "x x x")] + [("en", "hot", "b b a")] * 200
    # Columns of other names the audit uses play no part.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string").repartition(7)
    for top in (3, 200):
        found = sorted(map(tuple, divergence.source_audit(docs, top=top).collect()))
        assert found == plain_audit(rows, top, 3)


def test_terms_are_counted_in_parts():
    """Arrow batches in and out; both counts stay with their term, also where bytes are no UTF-8."""
    texts = [b"b a b", b"a c", "é É".encode(), b"x\xff b", b""]  # made up for the test, one with a broken byte
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 5), pa.array(["s"] * 5), pa.array(texts)], ["lang", "source", "text"])
    rows = [tuple(r.values()) for part in divergence._counted(iter([batch, batch])) for r in part.to_pylist()]
    counts = {"a": (4, 4), "b": (6, 4), "c": (2, 2), "é": (2, 2), "É": (2, 2), "x\ufffd": (2, 2)}
    assert sorted(rows) == sorted(("en", "s", term, *n) for term, n in counts.items())


def test_skyband_keeps_what_few_dominate():
    draw = np.random.default_rng(2)
    n, total = draw.integers(1, 40, 3000), draw.integers(1, 90, 3000)
    above = [int(((n[:i] >= n[i]) & (total[:i] <= total[i])).sum()) for i in range(3000)]
    assert divergence.skyband(n, total, 7).tolist() == [x < 7 for x in above]


def test_no_documents(spark):
    assert divergence.source_audit(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
