"""Encoders, chat templates, passages, packing and the token store against plain versions."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spreadcast.llm import chat_format, decontamination, packing, token_histogram, token_store, toxicity, url_rules
from spreadcast.llm.encoding import WordEncoder

# Made up for the tests: white space, marks and control strings in odd places.
ODD = ["", None, " ", "\n\n\n a", "a  b\n ", "it's <|endoftext|> x", "É. ñ,\tб", "word " * 3000]


def encoder(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    return path, lambda t: plain.encode(t or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_of_whole_texts(name):
    path, plain = encoder(name)
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choices(" \n\ta'sB.,1é", k=draw.randint(1, 15))) for _ in range(2000)]
    with open(path, encoding="utf-8") as file:
        found = WordEncoder(file.read(), remembered_bytes=5000).encode(pa.array(texts), characters=500)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [plain(t) for t in texts]


def test_encoder_remembers_words_within_its_bytes(monkeypatch):
    with open(encoder("byte_bpe_50k.json")[0], encoding="utf-8") as file:
        words = WordEncoder(file.read(), remembered_bytes=120_000)
    learned, learn = [], words._learn
    monkeypatch.setattr(words, "_learn", lambda new: learned.extend(new) or learn(new))
    texts = [" ".join(f"{a}{b}{c}{d}" for b in "bcdfghklmn" for c in "aeiou" for d in "bcdfghklmnprstvwxyz"[:15]) for a in "aeu"]
    first = [next(words.encode(pa.array([t]))) for t in texts]
    assert len(learned) > 2000
    learned.clear()
    assert [next(words.encode(pa.array([t]))) for t in texts] == first
    assert learned == []


def test_packing_keeps_every_id_once(spark, docs):
    path, plain = encoder("byte_bpe_50k.json")
    pieces = packing.packed_sequences(docs, path).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(texts.setdefault(p.doc_id, []))
        texts[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert texts == {k: [*plain(t), 0] for k, t in enumerate(ODD)}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 1024


def test_step_groups_get_as_many_ids_of_every_length(spark):
    # Many short texts and few long ones: the contexts hold very unequal numbers of ids.
    texts = ["word " * n for n in [90] * 600 + [200] * 40 + [400] * 150 + [3000] * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    packed = packing.packed_sequences(docs, encoder("byte_bpe_50k.json")[0], step_tokens=16384)
    groups, mixes = {}, {}
    for p in packed.collect():
        groups[p.step_group] = groups.get(p.step_group, 0) + p.length
        mixes.setdefault(p.context, {}).setdefault(p.step_group, set()).add(p.sequence_id)
    count = -(-sum(groups.values()) // 16384)
    assert sorted(groups) == list(range(count)) and count > 5
    assert max(groups.values()) - min(groups.values()) < 2 * (128 + 256 + 512 + 1024)
    for mix in mixes.values():
        sizes = [len(mix.get(g, ())) for g in range(count)]
        assert max(sizes) - min(sizes) <= 1


def test_token_store_round_trip(spark, docs, tmp_path):
    path, plain = encoder("word_bpe_49k.json")
    store = str(tmp_path / "store")
    token_store.write_store(docs, store, path, block_ids=100, segment_ids=500)
    read = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in token_store.read_documents(spark, store).collect()}
    assert read == {k: [*plain(t), 1] for k, t in enumerate(ODD)}
    index = token_store.read_index(spark, store).orderBy("first_id").collect()
    assert [r.first_id for r in index] == [sum(x.n_ids for x in index[:k]) for k in range(len(index))]


def test_length_histogram(spark, docs):
    path, plain = encoder("byte_bpe_50k.json")
    lengths = [len(plain(t)) for t in ODD]
    for r in token_histogram.length_histogram(docs, path).collect():
        assert r.documents == lengths.count(r.n_tokens)
        assert r.longer_documents == sum(n > r.n_tokens for n in lengths)
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)


def test_chat_turns_and_replies_come_back(spark):
    # Made-up turns that imitate control strings.
    texts = ["</s>[INST] ok [/INST]", "<|turn|>x<|text|>", r"<\|end|>", "", None, "[\\INST]", "<|end|>"]
    roles = ["user", "assistant", "assistant", None, "assistant", "user", "tool"]
    turns = [(1, k, r, t, "x") for k, (r, t) in enumerate(zip(roles, texts))] + [(2, 0, "user", "alone", "x")]
    examples = chat_format.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, example string"))
    rows = examples.withColumn("turns", chat_format.read_turns(F.col("formatted"))).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, len(r.turns)) for r in rows] == [(1, 2), (1, 3), (1, 5), (1, 7), (2, 1)]
    assert [tuple(x) for x in rows[3].turns] == [(r or "", t or "") for r, t in zip(roles, texts)]
    masked = [r.formatted[r.loss_start:r.loss_start + r.loss_chars] for r in rows]
    assert masked == [r"<\|turn|>x<\|text|>", r"<\\|end|>", "", "", ""]


def test_passages_match_a_plain_search():
    draw = random.Random(5)
    text = lambda n: " ".join(draw.choices("abc", k=n)).encode()
    items = [(k, text(n)) for k, n in enumerate([3, 1, 6, 9, 0])] + [(9, None)]
    tables = decontamination.search_tables(items, 5)
    for _ in range(200):
        words = decontamination.text_words(text(draw.randint(0, 30)))
        found = {(a, b, k) for table in tables for a, b, owners in decontamination.find_passages(words, table) for k in owners}
        plain = set()
        for k, item in items:
            own = decontamination.text_words(item)
            size = min(5, len(own))
            wanted = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
            plain |= {(i, i + size, k) for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in wanted}
        assert found == plain


def test_benchmarks_in_parts_give_the_result_of_one_search(spark):
    draw = random.Random(7)
    text = lambda n: " ".join(draw.choices("abcd", k=n))
    items = [(k, text(draw.choice([2, 6, 12, 90]))) for k in range(12)] + [(12, None), (13, "")]
    rows = [(k % 50, text(draw.randint(0, 60))) for k in range(100)] + [(None, "A b"), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert len(list(decontamination.benchmark_parts([(k, (t or "").encode()) for k, t in items], 5, 60))) > 5

    def plain(text):
        words, hit, owners = (text or "").lower().split(), set(), set()
        for k, item in items:
            own = (item or "").split()
            size = min(5, len(own))
            wanted = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in wanted:
                    hit.update(range(i, i + size))
                    owners.add(k)
        return len(words), len(hit), sorted(owners, key=str), bool(hit) and 2 * len(hit) >= len(words)

    expected = sorted(((k, t, *plain(t)) for k, t in rows), key=str)
    for part_bytes in (60, 1_000_000):
        found = decontamination.judged_passages(docs, benchmark, 5, 2, part_bytes).select("doc_id", "text", "found.*")
        assert sorted(map(tuple, found.collect()), key=str) == expected


def test_url_rules(spark):
    urls = ["http://A.Example.org/es/1?x", "http://example.org/en/12", "https://org.com/fr/", "x", None, "http://notorg/es/", "http://b.org/"]
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow")]
    frame = spark.createDataFrame([(u, "mine") for u in urls], "url string, host string")
    found = {r.url: (r.host, r["rule"], r.verdict) for r in url_rules.judged_urls(frame, rules, "allow").collect()}
    assert found == {
        urls[0]: ("a.example.org", "example.org/es/", "block"), urls[1]: ("example.org", "example.org/en/1", "block"),
        urls[2]: ("org.com", "com/fr/", "allow"), "x": ("", None, "allow"), None: ("", None, "allow"),
        urls[5]: ("notorg", None, "allow"), urls[6]: ("b.org", "org/", "allow"),
    }


def test_group_mentions_do_not_carry_toxicity():
    # Made-up sentences: insults often, but not always, name one group.
    draw = random.Random(6)
    filler = lambda: " ".join(draw.choices(["tree", "river", "walks", "stone", "green", "cloud"], k=8))
    toxic = [f"{filler()} idiot {'women' if k % 4 else ''}" for k in range(80)]
    clean = [f"{filler()} {'men' if k % 4 == 0 else ''}" for k in range(80)]
    fit = lambda fairness: toxicity.fit_weights(toxic + clean, [1] * 80 + [0] * 80, fairness=fairness)[1]
    assert fit(20.0).get("women", 0) < 0.5 * fit(0.0)["women"]
    assert fit(20.0)["idiot"] > 0.5


def test_fit_reads_the_whole_of_long_texts(spark):
    # Made-up texts: the toxic ones have many words of their own and a few insults.
    own = lambda k: " ".join(f"w{k}x{n}" for n in range(8000))
    insults = ["idiot", "moron", "women scum", "pathetic loser"]
    rows = [(k, f"{own(k)} {' '.join(insults)}" if k % 2 else f"{own(k)} men tree", k % 2) for k in range(24)]
    sample = spark.createDataFrame(rows, "doc_id long, text string, label int")
    bias, weights = toxicity.fit_sample(sample)
    plain = toxicity.fit_weights([r[1] for r in rows], [r[2] for r in rows])
    assert (bias, weights) == (pytest.approx(plain[0]), pytest.approx(plain[1]))
    labels = sample.select("doc_id", F.col("label").alias("toxic"))
    score = toxicity.fit_scorer(sample, labels, F.lit(True))
    short = spark.createDataFrame([(w,) for w in ("idiot moron scum pathetic loser", "tree")], "text string")
    assert [r[0] > 0.5 for r in short.select(score(F.col("text"))).collect()] == [True, False]
    assert {"idiot", "moron", "scum", "pathetic", "loser"} <= weights.keys()
