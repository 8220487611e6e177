"""The corpus jobs over a folder of Parquet tables.

Each function takes the session and the folder that holds ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``pages``.  Jobs that encode text take the folder of the
encoders' files too, which the environment variable TOKENIZER_DIR names otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadcast.llm import (
    decontamination,
    divergence,
    embedding_dedup,
    infilling,
    packing,
    quality,
    secrets,
    simhash_dedup,
    token_histogram,
    token_store,
    toxicity,
    url_rules,
)
from spreadcast.runtime import load, work_path

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def encoder_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """One document in five, which no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and its group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(load(spark, root, "documents"))
    return groups.select("doc_id", simhash_dedup.fingerprint_text(F.col("fp")).alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near-duplicates and its group."""
    return embedding_dedup.linked_vectors(load(spark, root, "embeddings"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page, by the longest rule that fits its URL."""
    return url_rules.judged_urls(load(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from four labelled ones in five."""
    docs = load(spark, root, "documents")
    score = toxicity.fit_scorer(docs, load(spark, root, "labels"), ~held_out(F.col("doc_id")))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, from its text and from the source and language it is from."""
    docs = load(spark, root, "documents")
    evidence = quality.fit_evidence(docs, load(spark, root, "labels"), ~held_out(F.col("doc_id")))
    scores = quality.quality_scores(docs, evidence, F.col("source"), F.col("lang"))
    return scores.select(
        "doc_id", "source", "lang", held_out(F.col("doc_id")).alias("held_out"),
        "evidence", "host_share", "site_share", "quality_score", "good",
    )


def packed_documents(spark: SparkSession, root: str, encoders: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    packed = packing.packed_sequences(load(spark, root, "documents"), encoder_path("byte_bpe_50k.json", encoders))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context", "step_group",
    )


def stored_tokens(spark: SparkSession, root: str, encoders: str | None = None) -> DataFrame:
    """Write all documents to a new token store and list what it holds, read back."""
    path = work_path(spark, "token-store")
    token_store.write_store(load(spark, root, "documents"), path, encoder_path("word_bpe_49k.json", encoders))
    read = token_store.read_documents(spark, path).select(
        "doc_id", "shard", "segment", "in_segment", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return read.join(token_store.read_index(spark, path), ["shard", "segment"]).select(
        "doc_id", (F.col("first_id") + F.col("in_segment")).alias("start"), "n_tokens", "ids_crc32"
    )


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark texts, and in which."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    found = decontamination.judged_passages(docs, load(spark, root, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.col("found.items").cast("array<string>"), ",").cast("binary"), 256).alias("items_sha256"),
        "found.contaminated",
    )


def token_lengths(spark: SparkSession, root: str, encoders: str | None = None) -> DataFrame:
    """Exact histogram of encoded document lengths, with what each context limit keeps."""
    return token_histogram.length_histogram(load(spark, root, "documents"), encoder_path("byte_bpe_50k.json", encoders))


def infilled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form and hashes of every document's fill-in-the-middle text, and of the text restored from it."""
    return infilling.infilled_digests(load(spark, root, "documents"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets: those of fixed patterns, and all with those that a model adds."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    scan = secrets.fit_scanner(docs)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    found = docs.select("doc_id", scan(F.col("text")).alias("found"))
    base = F.filter("found", lambda x: x.kind != "tagged")
    counts = [F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """How far the word use of every source is from that of others, and the terms that set it apart."""
    return divergence.source_audit(load(spark, root, "documents"))
