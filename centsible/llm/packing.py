"""Best-fit packing of token sequences: documents fill fixed-length training sequences.

The packing is bulk-synchronous. Documents are counted into order of length (a
distributed counting sort gives each its rank), sequences into order of the gap
they have left. Each sweep takes the longest waiting length, finds its successor
among the gaps (the smallest that still holds it), and gives the lowest ranks to
the first sequences with that gap; the rest wait for the next sweep, which sees
the updated gaps. Documents of one length are interchangeable, and so are
sequences with one gap, so a sweep moves whole runs of ranks: the plan's size
depends on the sequence length alone, never on the number of documents. Every
document then reads its place from the plan by its rank, on the executors.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.staging import read_table, stage
from centsible.llm.tokens import encoder, read_ranks

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task long, local_rank long"


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of each document's ids, numbered per (task, length).

    A document is its text's ids and then ``end_id``. Only documents longer
    than ``capacity`` are cut; their first piece takes what is left over.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(ranks)
        task = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = np.array([*ids_of(text or ""), end_id], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((row, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), task, seen[b - a]))
                    seen[b - a] += 1
            row, piece, *longs = np.array(rows, np.int64).reshape(-1, 7).T
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(row)), piece.astype(np.int32), *longs], names=[c.split()[0] for c in PIECES.split(", ")]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, PIECES)


def best_fit_plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Place ``counts[length]`` documents of each length; returns the plan and the number of sequences.

    A plan row (length, first rank, first sequence, offset) holds from its first
    rank up to the next row's: consecutive ranks go to consecutive sequences.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of sequences (first, count)
    gaps: list[int] = []  # the gaps that have runs, ascending
    plan, used = [], 0

    def put(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in runs:
                bisect.insort(gaps, gap)
            runs.setdefault(gap, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, count = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:  # no gap holds it: open as many sequences as this length needs
                gap, first, count = capacity, used, -(-waiting // (capacity // length))
                used += count
            deep = min(gap // length, waiting)  # the sequence just filled is the tightest gap for the next one
            wide = min(count, waiting // deep)
            for k in range(deep):
                plan.append((length, rank, first, capacity - gap + k * length))
                rank += wide
            waiting -= deep * wide
            put(gap - deep * length, first, wide)
            put(gap, first + wide, count - wide)
    return np.array(plan, np.int64).reshape(-1, 4), used


def pack(docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start (its document's ids before
    it), length, ids_crc32 (of its little-endian 32-bit ids), sequence_id and
    offset (its first place in the sequence; sequences have no holes).

    A null or empty text is the end id alone. Repeated rows are packed each on
    their own, a null doc_id stays null, an empty table gives no rows, and
    columns other than doc_id and text are ignored.
    """
    pieces = stage(token_pieces(docs, ranks, capacity, end_id), "pack-pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    # At most ``capacity`` rows reach the driver.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = best_fit_plan(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"])
    # Plan rows in one ascending order: all ranks of the longest length, then of the next.
    base, total = np.zeros(capacity + 1, np.int64), 0
    for length in sorted(counts, reverse=True):
        base[length] = total
        total += counts[length]
    keys = base[plan[:, 0]] + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = base[batch["length"].to_numpy()] + batch["rank"].to_numpy()
            row = np.searchsorted(keys, at, "right") - 1
            kept = [batch[c] for c in columns]
            yield pa.record_batch([*kept, plan[row, 2] + at - keys[row], plan[row, 3]], names=[*columns, "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, (F.col("before") + F.col("local_rank")).alias("rank")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), read_ranks())
