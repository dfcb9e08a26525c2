"""From raw documents to packed training sequences, one stage after the other.

Each stage works on all that the one before it kept. ``run`` writes every
stage's result to the shared checkpoint folder before the next one reads it, so
a lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.llm import line_dedup, near_dedup, packing, toxicity
from centsible.llm.staging import read_table, stage
from centsible.llm.tokens import read_ranks


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model, learnt from the labels, rejects."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that occurred before out of the texts; a document with nothing else goes."""
    shorter = line_dedup.drop_repeated_chunks(docs)
    return shorter.where((F.col("removed_lines") == 0) | (F.col("text") != "")).drop("removed_lines")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2048."""
    return packing.pack(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, work in STAGES:
        docs = stage(work(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
