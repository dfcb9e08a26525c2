"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A ledger folder holds one folder per committed batch. A batch takes document
changes (new text, changed text, deletion), looks up what each document last
contributed, and writes signed rows: minus the old count, plus the new one.
Totals are sums of the signed rows and never need a second look at a text. A
batch's rows and its totals appear together with its commit marker; running the
batch again then changes nothing, and an interrupted one is written anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.staging import read_table
from centsible.llm.tokens import encoder, read_ranks
from centsible.session import job_folder
from centsible.sources.markers import writing, written_tables

KEYS = ["source", "lang", "tokenizer_version"]
ENTRY = "doc_id long, source string, lang string, tokenizer_version string, tokens long, documents long, batch long"
TOTAL = "source string, lang string, tokenizer_version string, documents long, tokens long, batch long"


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` (with a column text) with the token count of each whole text as tokens, without the text."""
    others = [c for c in docs.columns if c not in ("text", "tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(ranks)
        for batch in batches:
            counts = pa.array([len(ids_of(t or "")) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.record_batch([*(batch[c] for c in others), counts], names=[*others, "tokens"])

    schema = docs.select(*others).withColumn("tokens", F.lit(0).cast("long")).schema
    return docs.select(*others, F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def _committed(spark: SparkSession, ledger: str) -> list[int]:
    """Numbers of the batches whose write is complete."""
    return sorted(int(name) for name in written_tables(spark, f"{ledger}/totals"))


def _read(spark: SparkSession, ledger: str, kind: str, batches: list[int]) -> DataFrame:
    schema = ENTRY if kind == "entries" else TOTAL
    return spark.read.schema(schema).parquet(*(f"{ledger}/{kind}/{b}" for b in batches)) if batches else spark.createDataFrame([], schema)


def commit_batch(changes: DataFrame, ledger: str, batch: int, tokenizer_version: str, ranks: bytes) -> bool:
    """Apply one batch of changes; returns False if it was committed before.

    ``changes`` has doc_id, text, source, lang and change_type: "delete" takes the
    document out, anything else (null included) sets its current text. A document
    appears once in a batch; of repeated rows, the first by text counts. Rows
    without a doc_id can't be told apart later: each is an insert of its own.
    Batches of one ledger are committed one after the other, by rising number.
    Counts of other tokenizer versions stay as they are.
    """
    spark = changes.sparkSession
    done = _committed(spark, ledger)
    if batch in done:
        return False
    if done and batch < done[-1]:
        raise ValueError(f"batch {batch} comes after batch {done[-1]}")
    gone = F.coalesce(F.lower("change_type") == "delete", F.lit(False))
    counted = count_tokens(changes.select("doc_id", "source", "lang", gone.alias("gone"), F.when(~gone, F.col("text").cast("string")).alias("text")), ranks)
    first = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())).orderBy("gone", "tokens", "source", "lang")
    current = counted.withColumn("nth", F.row_number().over(first)).where("nth = 1")
    new = current.where("NOT gone").select(
        "doc_id", "source", "lang", F.lit(tokenizer_version).alias("tokenizer_version"), "tokens", F.lit(1).alias("documents")
    )
    # What these documents contributed so far: their signed rows, added up, with the sign turned.
    before = _read(spark, ledger, "entries", done).where(F.col("tokenizer_version") == tokenizer_version)
    undone = before.join(changes.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("doc_id", *KEYS)
    undone = undone.agg((-F.sum("tokens")).alias("tokens"), (-F.sum("documents")).alias("documents")).where("documents <> 0")
    signed = new.unionByName(undone) if done else new
    signed.withColumn("batch", F.lit(batch)).select(*[c.split()[0] for c in ENTRY.split(", ")]).write.mode("overwrite").parquet(f"{ledger}/entries/{batch}")
    totals = _read(spark, ledger, "entries", [batch]).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    # The marker of its totals commits the batch.
    with writing(spark, f"{ledger}/totals/{batch}", replace=True):
        totals.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{ledger}/totals/{batch}")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """source, lang, tokenizer_version, documents and tokens now; groups without documents are left out.

    Null sources and languages form groups of their own.
    """
    added = _read(spark, ledger, "totals", _committed(spark, ledger)).groupBy(*KEYS)
    return added.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the whole corpus, from a new ledger with the corpus as its first batch."""
    ledger = job_folder(spark, "token-ledger")
    changes = read_table(spark, folder, "documents").withColumn("change_type", F.lit("insert"))
    commit_batch(changes, ledger, 1, "byte_bpe_50k", read_ranks())
    return totals(spark, ledger)
