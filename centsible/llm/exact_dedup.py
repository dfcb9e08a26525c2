"""Exact duplicates of whole texts, found with counting quotient filters and confirmed on the bytes.

A text's 64-bit fingerprint splits into a quotient (its high bits, the filter's
range) and a remainder (the rest). Each task builds filters from the rows it
reads: per range, the sorted remainders with their counts. A hot text is one
entry of one filter there, however many copies a task holds. Filters of a range
merge by their sorted remainders and add up counts, which loses nothing: the
merged filter equals the filter of all rows. Fingerprints counted more than once
send their rows to be grouped by the text itself, byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.staging import read_table, stage

BLANKS = r"[\x20\x09-\x0D]+"
ROWS_PER_RANGE = 1 << 20  # fingerprints that a merged filter holds on average
ROWS_PER_FILTER = 1 << 18  # fingerprints that a task gathers before it hands filters on


def build_filters(prints: DataFrame, quotient_bits: int) -> DataFrame:
    """Filters of the rows each task reads: quotient, sorted remainders and counts as packed arrays."""
    shift = np.uint64(64 - quotient_bits)

    def filters(values: list[np.ndarray]) -> pd.DataFrame:
        value, count = np.unique(np.concatenate(values), return_counts=True)
        quotient = (value >> shift).astype(np.int64) if quotient_bits else np.zeros(len(value), np.int64)
        at = np.flatnonzero(np.diff(quotient, prepend=-1))
        remainder = value - (quotient.astype(np.uint64) << shift if quotient_bits else np.uint64(0))
        ends = [*at[1:], len(value)]
        return pd.DataFrame(
            {
                "quotient": quotient[at],
                "remainders": [remainder[a:b].tobytes() for a, b in zip(at, ends)],
                "counts": [count[a:b].astype(np.int64).tobytes() for a, b in zip(at, ends)],
            }
        )

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch["print"].to_numpy(np.int64).view(np.uint64))
            rows += len(batch)
            if rows >= ROWS_PER_FILTER:
                yield filters(waiting)
                waiting, rows = [], 0
        if rows:
            yield filters(waiting)

    return prints.select("print").mapInPandas(build, "quotient long, remainders binary, counts binary")


def merge_filters(filters: DataFrame, quotient_bits: int) -> DataFrame:
    """Merge the filters of each range; returns print and count of the fingerprints counted more than once."""
    shift = np.uint64(64 - quotient_bits)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        remainders = np.concatenate([np.frombuffer(x, np.uint64) for x in group["remainders"]])
        counts = np.concatenate([np.frombuffer(x, np.int64) for x in group["counts"]])
        order = np.argsort(remainders, kind="stable")  # merges the sorted runs
        remainders, counts = remainders[order], counts[order]
        at = np.flatnonzero(np.concatenate([[True], remainders[1:] != remainders[:-1]]))
        total = np.add.reduceat(counts, at)
        high = np.uint64(group["quotient"].iloc[0]) << shift if quotient_bits else np.uint64(0)
        return pd.DataFrame({"print": (remainders[at] + high).view(np.int64), "count": total})[total > 1]

    return filters.groupBy("quotient").applyInPandas(merge, "print long, count long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, the one that stays of those with the same text.

    Texts are compared after each run of blanks becomes one space; a null text
    counts as empty. Returns doc_id, keep_id (the smallest doc_id with the
    text), group_size, kept and text_sha256 (of the compared text, in hex).

    Of rows that repeat both doc_id and text, one is kept. A null doc_id is kept
    only where no document with the text has an id, and then keep_id is null. An
    empty table gives no rows; other columns are ignored.
    """
    plain = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), BLANKS, " ")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain.alias("plain"))
    prints = texts.select("doc_id", F.xxhash64("plain").alias("print"), F.sha2("plain", 256).alias("text_sha256"))
    prints = stage(prints, "exact-prints")

    bits = max(0, (prints.count() // ROWS_PER_RANGE).bit_length())
    repeated = stage(merge_filters(build_filters(prints, bits), bits), "exact-repeated").select("print")

    # Partial aggregation leaves one row per text and task, so a hot text never meets in one place.
    suspects = texts.withColumn("print", F.xxhash64("plain")).join(repeated, "print", "left_semi")
    groups = suspects.groupBy("print", "plain").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select(F.sha2("plain", 256).alias("text_sha256"), "keep_id", "group_size", F.lit(True).alias("copied"))

    same_row = Window.partitionBy("doc_id", "text_sha256").orderBy("print")
    numbered = prints.withColumn("copy", F.row_number().over(same_row))
    keep_id = F.when(F.col("copied"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return numbered.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over the whole corpus."""
    return exact_duplicates(read_table(spark, folder, "documents"))


# What exact_duplicate_documents returns, for documents with distinct ids.
EXACT_DUPLICATES_SQL = """
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS plain FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, sha256(plain) AS text_sha256
FROM t WINDOW g AS (PARTITION BY plain)
"""
