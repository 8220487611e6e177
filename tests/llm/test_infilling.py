"""Fill-in-the-middle texts against a plain version that holds every text whole."""

import hashlib
import re

from spreadcast.llm import infilling

# Made up for the test: odd white space, marks inside texts, other alphabets, one very long text.
TEXTS = [None, "", " ", "\n\t ", "a", "a b", " a  b\n", "x <S> y", "é ñ　z", "\x1ca b", "🙂 " * 7, "one two three four " * 3000]


def plain_version(doc_id, text, seed=42, moved=50, spm=80):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= moved:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < spm:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_texts_and_digests_equal_a_plain_version(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "mine") for k in range(120)]
    rows += [(None, "a b c", "mine"), (None, None, "mine"), (7, "again b c", "mine"), (7, "again b c", "mine"), (7, "other", "mine")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(5)
    expected = [plain_version(k, text) for k, text, _ in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    found = [tuple(r) for r in infilling.infilled_texts(docs, chunk=5).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    found = [tuple(r) for r in infilling.infilled_digests(docs, chunk=5).collect()]
    assert sorted(found, key=str) == sorted(
        [(*own[:5], digest(own[5]), digest(text)) for own, (_, text, _) in zip(expected, rows)], key=str
    )


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert infilling.infilled_digests(docs).collect() == [] == infilling.infilled_texts(docs).collect()
