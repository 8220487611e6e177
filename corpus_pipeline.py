"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and the folder
of the other tables.  All but the last return documents with the columns they came with, whatever
their names.  Stages judge rows by ``doc_id`` and ``text``, the first also by ``source`` and ``lang``;
nulls in these and in other columns are allowed, and no documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadcast.llm import decontamination, packing, quality, simhash_dedup, toxicity
from spreadcast.llm.jobs import encoder_path
from spreadcast.llm.tables import short_batches, stored
from spreadcast.runtime import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text and site speak against them.

    Null and empty texts count as texts without words.  A null source or language is a site of its
    own.  Repeated rows fare alike.  Without labels of both kinds all documents stay.
    """
    short_batches(spark)
    evidence = quality.fit_evidence(docs, load(spark, root, "labels"), F.lit(True))
    return quality.good_documents(docs, evidence, "source", "lang")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity.

    Texts without words score lowest, repeated rows alike.  Without toxic labels all documents stay.
    """
    short_batches(spark)
    score = toxicity.fit_scorer(docs, load(spark, root, "labels"), F.lit(True))
    return docs.where(score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    Of rows that repeat one stays.  Texts without words are alike and form one group.
    """
    short_batches(spark)
    return simhash_dedup.one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of.

    Texts without words are clean, repeated rows fare alike, and an empty benchmark drops nothing.
    """
    short_batches(spark)
    # Longer than all other names, so it can be none of them.
    name = "_" * (max(map(len, docs.columns)) + 1)
    found = decontamination.judged_passages(docs, load(spark, root, "benchmark"), into=name)
    return found.where(~F.col(name)["contaminated"]).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the documents and pack them into training sequences.

    Null and empty texts are packed as their end mark alone; repeated rows are packed each time.
    """
    short_batches(spark)
    return packing.packed_sequences(docs, encoder_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = load(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
