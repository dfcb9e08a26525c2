"""Exact top-k inner products with the threshold algorithm over sorted per-dimension lists.

Vectors are dealt to blocks. A block keeps one list per dimension, its vectors
in order of that component. For a query, the lists are read from their best end
(the largest component for a positive weight, the smallest for a negative one),
the same depth in each; every vector met gets its full score. No vector still
unseen can beat the sum of the query's weights times the components at the
current depth, so reading stops once the k-th score is above that bound. The
best k of a query over all blocks are the best k overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.staging import read_table, stage

BLOCK = 4096  # vectors of a block, on average
QUERIES = 512  # queries that travel together, on average


def packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Blocks of about ``rows`` vectors, spread by hash: block number, ids and integer components in one binary each."""
    blocks = max(1, -(-vectors.count() // rows))

    def pack(keys: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values = table["vector"].combine_chunks()
        lengths = np.diff(values.offsets.to_numpy())
        flat = values.flatten().to_numpy().astype("<i8").tobytes()
        ids = table["vec_id"].to_numpy().astype("<i8").tobytes()
        kinds = [pa.array([keys[0].as_py()], pa.int64()), pa.array([int(lengths[0])], pa.int32()), *(pa.array([x], pa.binary()) for x in (ids, flat))]
        return pa.table(kinds, names=[name, "width", f"{name}_ids", f"{name}_data"])

    block = F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(blocks)).alias(name)
    return vectors.select(block, F.size("vector").alias("width"), "vec_id", "vector").groupBy(name, "width").applyInArrow(
        pack, f"{name} long, width int, {name}_ids binary, {name}_data binary"
    )


def best_in_block(query: np.ndarray, own_id: int, ids: np.ndarray, data: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The threshold algorithm for one query; ``order[j]`` sorts the block by component j, ascending.

    Returns (ids, scores) of the k best, ties to the smaller id. The query's own row takes no part.
    """
    n, used = len(ids), np.flatnonzero(query)
    seen = np.zeros(n, bool)
    seen[ids == own_id] = True
    found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Best first: from the end of the list for a positive weight, from its start for a negative one.
    step, at = np.where(query[used] > 0, -1, 1), np.where(query[used] > 0, n - 1, 0)
    depth, more = 0, 16
    while depth < n:
        reach = min(n, depth + more)
        rows = order[used[:, None], at[:, None] + step[:, None] * np.arange(depth, reach)[None, :]] if len(used) else np.arange(n)[None, :]
        new = np.unique(rows[~seen[rows]])
        seen[new] = True
        found, scores = np.concatenate([found, new]), np.concatenate([scores, data[new] @ query])
        best = np.lexsort((ids[found], -scores))[:k]
        found, scores = found[best], scores[best]
        if not len(used):
            break
        bound = int(np.sum(query[used] * data[rows[:, -1], used]))
        if len(scores) == k and scores[-1] > bound:
            break
        depth, more = reach, more * 2
    return ids[found], scores


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both inputs have vec_id and vector (array of whole numbers, small enough
    that an inner product fits a long). A query is compared with the vectors of
    its own width, but not with rows of its own id. Ties go to the smaller vec_id. A query
    with fewer candidates returns them all; one without any, nothing. Rows
    without an id take no part. Repeated query rows count once; repeated vectors
    are candidates each on their own.

    Each query block is copied once for every vector block and meets it by the block's number, so the
    work spreads over as many keys as there are blocks. A task holds one block of
    each at a time, and only k rows per query and block are shuffled.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0)
    base = stage(packed(vectors.where(usable), BLOCK, "block"), "topk-vectors")
    asked = packed(queries.where(usable).dropDuplicates(["vec_id"]), QUERIES, "part")
    last = base.agg(F.max("block")).first()[0] or 0
    dealt = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    # Blocks are far larger in memory than in their files, so none may be broadcast by file size.
    pairs = dealt.join(base.hint("merge"), ["block", "width"]).sortWithinPartitions("block", "width")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, order = None, None
        for batch in batches:
            for row in range(len(batch)):
                block, width, part_ids, part_data, ids, data = (batch[c][row].as_py() for c in columns)
                ids, data = np.frombuffer(ids, "<i8"), np.frombuffer(data, "<i8").reshape(-1, width)
                if last != (block, width):
                    last, order = (block, width), np.argsort(data, axis=0, kind="stable").T
                out: list[list[np.ndarray]] = [[], [], []]
                for own, query in zip(np.frombuffer(part_ids, "<i8"), np.frombuffer(part_data, "<i8").reshape(-1, width)):
                    found, scores = best_in_block(query, own, ids, data, order, k)
                    for column, value in zip(out, (np.full(len(found), own), found, scores)):
                        column.append(value)
                yield pa.record_batch([np.concatenate(c) for c in out], names=["query_id", "vec_id", "score"])

    columns = ["block", "width", "part_ids", "part_data", "block_ids", "block_data"]
    found = pairs.select(*columns).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and vector, with every component x as floor(scale * x); vectors with a null or non-finite component are left out."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all embeddings."""
    vectors = fixed_point(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)


# What nearest_embeddings returns.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), s AS (
  SELECT q.vec_id AS query_id, v.vec_id, CAST(list_dot_product(CAST(q.e AS DOUBLE[]), CAST(v.e AS DOUBLE[])) AS BIGINT) AS score
  FROM v AS q JOIN v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM s QUALIFY rank <= 10
"""
