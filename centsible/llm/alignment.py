"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes.

Vocabulary A is a byte-level BPE, vocabulary B a SentencePiece model. Both encode
the same bytes (a space and the text), so a text is cut wherever tokens of both end
together, and the tokens between two cuts form a group. Most groups hold one token of each
side: there the two lists of ends agree at a constant shift of their indexes. The
search doubles its steps along such a stretch and halves them once it breaks off;
a group with more tokens is walked through on its own and gives the next shift.

Tokens of one group are linked. How many documents hold an id pair linked is a
corpus count. Documents are worked off in chunks, and a chunk asks once for each
id pair that occurs in it, not once for each document.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.pieces import piece_model, read_model
from centsible.llm.staging import read_table, stage
from centsible.llm.tokens import encoder, read_ranks

CHUNK_PAIRS = 2_000_000  # id pairs of documents that a chunk holds before it is written
WIDE_GROUP = 4096  # links of a group from which its pairs are counted by distinct ids


class Alignment(NamedTuple):
    """Ids of both sides; group k ends before a_ids[a_ends[k]] and b_ids[b_ends[k]]."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """Places after which both ascending lists of byte ends (32-bit) agree; their last ends are equal."""
    a, b = ends_a.tolist(), ends_b.tolist()
    raw_a, raw_b = ends_a.tobytes(), ends_b.tobytes()  # slices of these are compared in one go
    out_a: list[int] = []
    out_b: list[int] = []
    i, j, size = 0, 0, len(a)
    while i < size:
        end_a, end_b = a[i], b[j]
        if end_a == end_b:
            # One token each: double the steps while the ends agree at this shift, then halve them.
            p, q, step = 4 * i, 4 * j, 4
            while (part := raw_a[p : p + step]) == raw_b[q : q + step] and part:
                p, q, step = p + step, q + step, 2 * step
            while step > 4:
                step //= 2
                if raw_a[p : p + step] == raw_b[q : q + step]:
                    p, q = p + step, q + step
            run = min(p // 4, size) - i
            out_a.extend(range(i + 1, i + run + 1))
            out_b.extend(range(j + 1, j + run + 1))
            i += run
            j += run
        else:
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = a[i]
                else:
                    j += 1
                    end_b = b[j]
            i += 1
            j += 1
            out_a.append(i)
            out_b.append(j)
    return out_a, out_b


class Aligner:
    """Both vocabularies with the lengths of their tokens in bytes."""

    def __init__(self, ranks: bytes, model: bytes):
        self.encode_a, self.encode_b = encoder(ranks), piece_model(model).encode
        rows = [line.split() for line in ranks.splitlines() if line]
        self.length_a = self._lengths({int(rank): base64.b64decode(token) for token, rank in rows})
        self.length_b = self._lengths(piece_model(model).bytes_of)
        # An id in decimals, followed by a comma, a bar (end of A's ids in a group) or a semicolon (end of the group).
        ids = range(max(len(self.length_a), len(self.length_b)))
        marked = np.array([f"{i}{mark}" for i in ids for mark in ",|;"], "S")
        self.marked = marked.view(np.uint8).reshape(len(marked), -1)

    @staticmethod
    def _lengths(table: dict[int, bytes]) -> np.ndarray:
        out = np.zeros(max(table) + 1, np.int32)
        for i, token in table.items():
            out[i] = len(token)
        return out

    def align(self, text: str | None) -> Alignment | None:
        """The alignment of a text; none for null or empty texts, or where B does not give back the text's bytes.

        Tokens are the text's own bytes, but for B's sign for a blank: in a text it
        comes back as a blank, which is two bytes shorter.
        """
        if not text:
            return None
        a_ids, b_ids = np.frombuffer(array("i", self.encode_a(" " + text)), np.int32), self.encode_b(text)
        a_bytes, b_bytes = np.cumsum(self.length_a[a_ids], dtype=np.int32), np.cumsum(self.length_b[b_ids], dtype=np.int32)
        if not a_bytes[-1] == b_bytes[-1] == 1 + len(text.encode()):
            return None
        a_ends, b_ends = common_ends(a_bytes, b_bytes)
        return Alignment(a_ids, b_ids, np.frombuffer(array("i", a_ends), np.int32), np.frombuffer(array("i", b_ends), np.int32))

    def written(self, own: Alignment) -> bytes:
        """The groups as text, such as ``5,6|7;8|9,10``: ids of A, a bar, ids of B."""
        a_ids, b_ids, a_ends, b_ends = own
        a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        marks = np.empty(len(a_ids) + len(b_ids), np.int32)
        a_marks, b_marks = a_ids * 3, b_ids * 3
        a_marks[a_ends - 1] += 1
        b_marks[b_ends - 1] += 2
        marks[np.arange(len(a_ids)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_marks
        marks[np.arange(len(b_ids)) + np.repeat(a_ends, b_sizes)] = b_marks
        signs = self.marked[marks].ravel()
        return signs[signs != 0][:-1].tobytes()


@functools.lru_cache(maxsize=1)
def aligner(ranks: bytes, model: bytes) -> Aligner:
    """Both vocabularies, built once per Python worker."""
    return Aligner(ranks, model)


def id_pairs(own: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs (A's id in the upper 32 bits, B's in the lower) and how many links each has."""
    a_ids, b_ids, a_ends, b_ends = own
    a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    links = a_sizes.astype(np.int64) * b_sizes
    single, wide = links == 1, np.flatnonzero(links > WIDE_GROUP)
    few = np.flatnonzero(~single & (links <= WIDE_GROUP))
    group = np.repeat(few, links[few])
    at = np.arange(len(group)) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
    a = np.concatenate([a_ids[a_ends[single] - 1], a_ids[(a_ends - a_sizes)[group] + at // b_sizes[group]]]).astype(np.int64)
    b = np.concatenate([b_ids[b_ends[single] - 1], b_ids[(b_ends - b_sizes)[group] + at % b_sizes[group]]])
    pairs, times = np.unique(a << 32 | b, return_counts=True)
    for k in wide:  # a long run of few ids has many links but few pairs
        (a, a_times), (b, b_times) = (
            np.unique(ids[ends[k] - sizes[k] : ends[k]], return_counts=True)
            for ids, ends, sizes in ((a_ids, a_ends, a_sizes), (b_ids, b_ends, b_sizes))
        )
        pairs = np.concatenate([pairs, (a[:, None].astype(np.int64) << 32 | b).ravel()])
        times = np.concatenate([times, (a_times[:, None] * b_times).ravel()])
    if len(wide):
        pairs, where = np.unique(pairs, return_inverse=True)
        summed = np.zeros(len(pairs), np.int64)
        np.add.at(summed, where, times)
        times = summed
    return pairs, times


ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>"


def align_documents(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Ids of both vocabularies for every row, and the places where their groups end.

    Group k holds a_ids from a_ends[k - 1] up to a_ends[k], and b_ids likewise. All
    arrays are empty for a null or empty text, and for one whose bytes a side does not
    give back (one that holds the sign for a blank in vocabulary B). Repeated rows are
    aligned each, a null doc_id stays null, an empty table gives no rows, and columns
    other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(ranks, model)
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                rows = [both.align(text) or ((),) * 4 for text in batch["text"].to_pylist()]
                arrays = [pa.array([np.asarray(row[k], np.int32) for row in rows], pa.list_(pa.int32())) for k in range(4)]
                yield pa.record_batch([batch["doc_id"], *arrays], names=["doc_id", *Alignment._fields])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


CHUNKS = (
    "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, n_pairs array<long>, pair array<int>, times array<long>, own_pair array<long>, own_documents array<long>"
)
DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def linked_chunks(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Documents in chunks of about CHUNK_PAIRS id pairs, one row each.

    own_pair lists the chunk's distinct id pairs and own_documents how many of its documents
    link them. ``pair`` holds places in that list: for each document in turn, its
    n_pairs distinct pairs, linked ``times`` times.
    """

    def packed(chunk: int, rows: list[tuple], pairs: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
        own, where, documents = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
        lists = [*map(list, zip(*rows)), [len(p) for p in pairs], where.astype(np.int32), np.concatenate(times), own, documents]
        types = [pa.int64()] * 5 + [pa.string(), pa.int64(), pa.int32()] + [pa.int64()] * 3
        arrays = [pa.array([column], pa.list_(kind)) for column, kind in zip(lists, types)]
        return pa.record_batch([pa.array([chunk], pa.int64()), *arrays], names=[c.split()[0] for c in CHUNKS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(ranks, model)
        chunk = TaskContext.get().partitionId() << 32
        rows, pairs, times, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                own = both.align(text.as_py())
                if own is None:
                    rows.append((doc_id, 0, 0, 0, 0, ""))
                    own_pairs = own_times = np.zeros(0, np.int64)
                else:
                    own_pairs, own_times = id_pairs(own)
                    digest = hashlib.sha256(both.written(own)).hexdigest()
                    rows.append((doc_id, len(own.a_ids), len(own.b_ids), len(own.a_ends), int(own_times.sum()), digest))
                pairs.append(own_pairs)
                times.append(own_times)
                held += len(own_pairs) + 50
                if held >= CHUNK_PAIRS:
                    yield packed(chunk, rows, pairs, times)
                    chunk += 1
                    rows, pairs, times, held = [], [], [], 0
        if rows:
            yield packed(chunk, rows, pairs, times)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, CHUNKS)


def chunk_pairs(chunks: DataFrame) -> DataFrame:
    """chunk, place, id_pair and documents: the distinct id pairs of every chunk."""
    listed = F.posexplode(F.arrays_zip("own_pair", "own_documents")).alias("place", "own")
    return chunks.select("chunk", listed).select("chunk", "place", F.col("own.own_pair").alias("id_pair"), F.col("own.own_documents").alias("documents"))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """id_pair, documents (of the whole corpus that link it) and best (no pair with the same id of A has more).

    An id of A meets at most the whole of vocabulary B, which bounds the window.
    """
    counts = pairs.groupBy("id_pair").agg(F.sum("documents").alias("documents"))
    same_a = Window.partitionBy(F.shiftright("id_pair", 32))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(same_a))


def token_links(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """A dictionary between the vocabularies: a_id, b_id, documents that link them, and whether that is a_id's best."""
    counts = pair_counts(chunk_pairs(stage(linked_chunks(docs, ranks, model), "alignment-chunks", rows_at_once=1)))
    a_id, b_id = F.shiftright("id_pair", 32), F.col("id_pair").bitwiseAND(F.lit(0xFFFFFFFF))
    return counts.select(a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "documents", "best")


REPORT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def alignment_report(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """How well the two vocabularies agree on each document.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links (token pairs within groups),
    n_best (links whose id pair is the best of its id of A in the corpus), count_sum (documents that
    link the pair, summed over links) and groups_sha256 (of the groups as
    written by :meth:`Aligner.written`). Odd rows are treated as in
    :func:`align_documents`: without tokens there are zeros and an empty text.
    """
    chunks = stage(linked_chunks(docs, ranks, model), "alignment-chunks", rows_at_once=1)
    pairs = chunk_pairs(chunks)
    answers = pairs.drop("documents").join(pair_counts(pairs), "id_pair").select(F.col("chunk").alias("asked_by"), "place", "documents", "best")

    def finish(chunk: pa.Table, answer: pa.Table) -> pa.Table:
        one = {name: chunk[name].combine_chunks().flatten() for name in [*DOCUMENT, "n_pairs", "pair", "times"]}
        documents, best = np.zeros(len(answer), np.int64), np.zeros(len(answer), np.int64)
        place = answer["place"].to_numpy()
        documents[place], best[place] = answer["documents"].to_numpy(), answer["best"].to_numpy().astype(np.int64)
        pair, times = one["pair"].to_numpy(), one["times"].to_numpy()
        ends = np.cumsum(one["n_pairs"].to_numpy())
        for name, value in (("n_best", best), ("count_sum", documents)):
            sums = np.concatenate([[0], np.cumsum(value[pair] * times)])[np.concatenate([[0], ends])]
            one[name] = pa.array(np.diff(sums))
        return pa.table({c.split()[0]: one[c.split()[0]] for c in REPORT.split(", ")})

    kept = chunks.select("chunk", *DOCUMENT, "n_pairs", "pair", "times")
    return kept.groupBy("chunk").cogroup(answers.groupBy("asked_by")).applyInArrow(finish, REPORT)


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The agreement of both vocabularies on every document of the corpus."""
    return alignment_report(read_table(spark, folder, "documents"), read_ranks(), read_model())
