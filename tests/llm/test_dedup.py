"""Near-duplicate groups against comparisons of all pairs."""

import random

import numpy as np

from spreadcast.llm import components
from spreadcast.llm.embedding_dedup import linked_vectors
from spreadcast.llm.simhash_dedup import covering_masks, fingerprint_links, near_duplicates, one_per_group
from spreadcast.llm.tables import without_broadcast


def groups(ids, close):
    """Smallest id that chains of close pairs reach, for each id."""
    found = {}
    for k in sorted(ids):
        front = [k] if k not in found else []
        while front:
            at = front.pop()
            if at not in found:
                found[at] = k
                front += [x for x in ids if x not in found and close(at, x)]
    return found


def test_masks_cover_all_small_differences():
    masks, draw = covering_masks(4), random.Random(1)
    for _ in range(2000):
        changed = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(mask & changed == 0 for mask in masks)


def test_fingerprint_links_join_what_close_pairs_join(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(20)}
    for _ in range(300):  # chains of fingerprints a few bits apart
        prints.add(draw.choice(sorted(prints)) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))))
    prints = sorted(prints)
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    # Blocks of 4 make buckets meet in parts.
    links = fingerprint_links(spark.createDataFrame(rows, "id long, fp long"), 4, block=4).collect()
    ids = range(len(prints))
    pairs = {frozenset(r) for r in links}
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in map(tuple, links))
    assert groups(ids, lambda a, b: {a, b} in pairs) == groups(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_buckets_are_joined_without_the_driver(spark):
    prints = [k << 8 | bit for k in range(50) for bit in (1, 2)]
    links = fingerprint_links(spark.createDataFrame([(fp, fp) for fp in prints], "id long, fp long"))
    assert len(links.collect()) >= 50
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_large_components_are_joined_without_the_driver(spark, monkeypatch):
    monkeypatch.setattr(components, "_FEW", 0)
    hinted = []
    monkeypatch.setattr(components, "without_broadcast", lambda df: hinted.append(df) or without_broadcast(df))
    links = spark.createDataFrame([(1, 2), (3, 2), (4, 3), (9, 8), (7, 7)], "a long, b long")
    assert sorted(map(tuple, components.connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)]
    assert hinted


def test_documents_without_words_text_or_id(spark):
    text = "one two three four five six seven"
    rows = [(5, text, 0), (3, text.upper(), 0), (9, None, 0), (8, " \n", 0), (7, "", 0), (None, text, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 7, 8: 7, 7: 7, None: None}
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    a, b, c = ("one two three four five six", "red green blue black white grey", "oak elm ash fir yew box")
    rows = [(5, a), (5, b), (3, b), (5, a), (None, c), (None, c), (None, a)]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == [(3, b), (5, a), (None, c)]


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 64))
    near = base[draw.integers(0, 12, 120)] + draw.normal(size=(120, 64)) * draw.uniform(0.1, 0.6, (120, 1))
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:3]]).astype(np.float32)]
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [], [1.0, 0.0], [2.0, 0.0], [None] + [1.0] * 63]
    rows = list(enumerate(vectors + odd))
    result = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    full = np.array(vectors)
    norm = np.linalg.norm(full, axis=1)
    linked = full @ full.T / norm[:, None] / norm >= 0.9
    last = len(vectors)
    pairs = {(a, b) for a, b in zip(*np.nonzero(linked)) if a != b} | {(last + 4, last + 5), (last + 5, last + 4)}
    names = groups(range(len(rows)), lambda a, b: (a, b) in pairs)
    expected = {k: (sum(a == k for a, _ in pairs), names[k], names[k] == k) for k in range(len(rows))}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in result} == expected
