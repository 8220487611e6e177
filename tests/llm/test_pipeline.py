"""The pipeline's stages, and the jobs over whole tables, on small tables made up for the test."""

import random
import re
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from spreadcast.llm import jobs

WORDS = "river stone garden winter letter music harbour silver morning kitchen forest window teacher market".split()


def prose(draw, n):
    return " ".join(draw.choice(WORDS) + ("." if draw.random() < 0.1 else "") for _ in range(n))


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """600 documents, a third of them junk and some insulting; the last ones are odd."""
    draw, rows, labels = random.Random(11), [], []
    for k in range(600):
        junk, toxic = k % 3 == 0, k % 10 == 1
        text = " | ".join(str(draw.randint(0, 10**6)) for _ in range(60)) if junk else prose(draw, 60)
        if toxic:
            text += " you stupid worthless idiot, " + prose(draw, 5)
        rows.append((k, text, "en", f"s{k % 4}"))
        labels.append((k, int(not junk), int(toxic)))
    passage = prose(draw, 30)
    rows += [
        (1000, f"{passage} {prose(draw, 40)}", "en", "s1"), (1001, rows[4][1], "en", None), (1002, None, None, None),
        (1003, "", "en", "s1"), (None, prose(draw, 50), "en", "s2"), (1004, prose(draw, 50), "en", "s1"),
    ]
    rows.append(rows[-1])
    root = str(tmp_path_factory.mktemp("corpus"))
    # Columns named like those that the stages add must come through.
    spark.createDataFrame(
        [(*r, k, "kept", 0.5) for k, r in enumerate(rows)], "doc_id long, text string, lang string, source string, fp long, found string, evidence double"
    ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, rows, labels


def test_each_stage_drops_what_it_should(spark, tables):
    root, rows, labels = tables
    docs = spark.read.parquet(f"{root}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema == docs.schema
        found = kept.collect()
        assert all(r.found == "kept" and r.evidence == 0.5 for r in found)
        seen[name] = [r.doc_id for r in found]
        assert stage(spark, docs.limit(0), root).collect() == []
    junk, toxic = {k for k, good, _ in labels if not good}, {k for k, _, bad in labels if bad}
    named = {r[0] for r in rows if r[1]} - {None}
    assert junk.isdisjoint(seen["quality classifier"]) and named - junk <= set(seen["quality classifier"])
    assert toxic.isdisjoint(seen["toxicity"]) and named - toxic <= set(seen["toxicity"])
    assert 1001 not in seen["near-duplicates"] and seen["near-duplicates"].count(1004) == 1
    assert named - {1001} <= set(seen["near-duplicates"])
    assert len(seen["benchmark decontamination"]) == len(rows) - 1 and 1000 not in seen["benchmark decontamination"]


def test_pipeline_packs_what_is_left(spark, tables):
    root, rows, labels = tables
    packed = corpus_pipeline.run(spark, root).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    found = {r.doc_id: r for r in packed.collect()}
    assert all(r.n == r["all"] for r in found.values())
    clean = {k for k, good, bad in labels if good and not bad}
    assert clean <= set(found) and {1000, 1001}.isdisjoint(found) and {k for k, good, _ in labels if not good}.isdisjoint(found)


def test_fingerprints_equal_a_plain_version(spark, tables):
    root, rows, _ = tables
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        expected.append((str(doc_id), f"{bits:016x}"))
    found = jobs.simhash_groups(spark, root).collect()
    assert sorted((str(r.doc_id), r.fingerprint) for r in found) == sorted(expected)


def test_url_verdicts_equal_a_plain_version(spark, tmp_path):
    draw = random.Random(6)
    hosts = ["example.org", "www.Example.org", "badexample.org", "a.com", "x.a.com", "com", "org", "b.net", "org.com"]
    urls = [None, "", "no scheme", "http://"]
    urls += [f"{draw.choice(['http', 'https'])}://{draw.choice(hosts)}{draw.choice(['', '/', '/es/x', '/en/1', '/en/12', '/en/2', '/fr/', '/de/y?q=/fr/', '?a', '#b'])}" for _ in range(400)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    for r in jobs.url_verdicts(spark, str(tmp_path)).collect():
        m = re.match(r".*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "", re.S)
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = []
        for rule, verdict in jobs.URL_RULES:
            name, start = rule.split("/", 1)
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


@pytest.mark.parametrize("job,label,result", [
    (jobs.toxicity_scores, "toxic", "predicted"), (jobs.site_quality, "quality", "good")])
def test_held_out_labels_teach_nothing_and_are_found(spark, tables, tmp_path, job, label, result):
    root, rows, labels = tables
    found = {r.doc_id: r for r in job(spark, root).collect()}
    truth = {k: good if label == "quality" else bad for k, good, bad in labels}
    tested = [k for k in truth if held_out(k)]
    assert len(tested) > 80 and all(found[k].held_out == held_out(k) for k in truth)
    assert sum(int(found[k][result]) == truth[k] for k in tested) > 0.97 * len(tested)
    # The same scores when the labels of held-out documents are turned round.
    spark.read.parquet(f"{root}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    turned = [(k, 1 - good, 1 - bad) if held_out(k) else (k, good, bad) for k, good, bad in labels]
    spark.createDataFrame(turned, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r.doc_id: r[result] for r in job(spark, str(tmp_path)).collect()} == {k: r[result] for k, r in found.items()}
