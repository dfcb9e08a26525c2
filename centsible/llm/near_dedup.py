"""Near-duplicate documents: fast similarity sketches, banding, exact confirmation, components.

A document's set holds its distinct five-word shingles as 64-bit hashes. Its
sketch has one coordinate per bin. In each of the first ``BINS`` rounds every
shingle is hashed to one bin and a value; in each of the next ``BINS`` rounds
every shingle goes to the round's own bin. A bin keeps its smallest (round,
value), and a document stops as soon as all its bins are filled, which is
certain after the last round. Two coordinates agree with a probability equal to
the Jaccard similarity, and their number is as concentrated as with independent
hash functions, for about ``n + BINS * log(BINS)`` hashes instead of ``n * BINS``.

Documents whose sketches agree on a whole band meet in a bucket. There the full
sets are compared and each bucket hands on a spanning forest of its true links,
so a bucket of any make-up gives fewer rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.components import connected
from centsible.llm.staging import read_table, stage

WIDTH = 5  # words in a shingle
SIMILAR = 75  # percent of the union that two documents share at least
BINS, BAND = 128, 4  # 32 bands of 4: a pair at 0.75 goes unseen with a chance of 5 in a million
BLOCK = 1024  # members of a bucket compared by one task at a time

# One fixed random 64-bit number per byte value, with A-Z mapped to a-z; blanks end a word.
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd multipliers


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Finalising hash of 64-bit numbers (the splitmix64 constants)."""
    x = x + np.uint64((seed * _BASE + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; of the whole sequence when there are fewer words."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edge = np.diff(np.concatenate([[True], _BLANK[raw], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A word's hash: its bytes' numbers times rising powers, from one running sum over the text.
    power = _powers(_BASE, len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[:-1], out=total[1:])
    inverse = _powers(pow(_BASE, -1, 2**64), len(raw) + 1)
    words = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(_STEP) + words[k : len(words) - width + 1 + k]
    return np.unique(mix(out))


def sketch(items: np.ndarray, owner: np.ndarray, owners: int, bins: int = BINS) -> np.ndarray:
    """Fast similarity sketches of many sets at once: ``items[i]`` belongs to set ``owner[i]``.

    Returns an array of shape (owners, bins); a set without items keeps the largest value.
    """
    unset = np.uint64(2**64 - 1)
    out = np.full((owners, bins), unset, np.uint64)
    open_ = np.unique(owner)  # sets that still have an empty bin
    for round_ in range(2 * bins):
        h = mix(items, round_ + 1)
        to = (h % np.uint64(bins)).astype(np.int64) if round_ < bins else round_ - bins
        np.minimum.at(out.ravel(), owner * bins + to, np.uint64(round_ << 55) | (h >> np.uint64(9)))
        still = (out[open_] == unset).any(axis=1)
        if not still.all():
            waits = np.zeros(owners, bool)
            waits[open_[still]] = True
            items, owner, open_ = items[waits[owner]], owner[waits[owner]], open_[still]
        if not len(open_):
            break
    return out


def fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_key (128 bits over the whole set; null if empty) and the band keys of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                sets = [shingle_set(t, width) for t in batch["text"].to_pylist()]
                sizes = np.array([len(s) for s in sets], np.int64)
                sketches = sketch(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
                bands = np.zeros((len(sets), BINS // BAND), np.uint64)
                for k in range(BAND):
                    bands = mix(bands * np.uint64(_STEP) + sketches[:, k::BAND])
                bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
                keys = [mix(s, 1).sum(dtype=np.uint64).tobytes() + mix(s, 2).sum(dtype=np.uint64).tobytes() if len(s) else None for s in sets]
                offsets = np.arange(len(sets) + 1, dtype=np.int32) * bands.shape[1]
                yield pa.record_batch(
                    [batch["doc_id"], batch["text_hash"], sizes, pa.array(keys, pa.binary()), pa.ListArray.from_arrays(offsets, bands.ravel())],
                    names=["doc_id", "text_hash", "n_shingles", "set_key", "bands"],
                )

    text = F.col("text").cast("string")
    columns = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    return columns.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_key binary, bands array<long>")


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links within ``left``, or between ``left`` and ``right``, by full intersections.

    Intersection sizes come from products of 0/1 matrices over the shingles
    that occur more than once, taken a slice of columns at a time.
    """
    sets = left + (right or [])
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    shingle, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.where(shared[column], np.cumsum(shared)[column] - 1, -1)
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0) :]
    common = np.zeros((len(left), len(right) if right else len(left)), np.float32)
    for lo in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column[order], [lo, lo + 4096])
        grid = np.zeros((len(sets), min(4096, int(shared.sum()) - lo)), np.float32)
        grid[owner[order[a:b]], column[order[a:b]] - lo] = 1
        common += grid[: len(left)] @ (grid[len(left) :] if right else grid).T
    other = np.arange(len(left), len(sets)) if right else np.arange(len(sets))
    union = size[: len(left), None] + size[other][None, :] - common
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, j in np.argwhere(100 * common >= percent * union):
        a, b = find(int(i)), find(int(other[j]))
        if a != b:
            root[max(a, b)] = min(a, b)
            yield a, b


def similar_links(docs: DataFrame, nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (a, b) between set keys that connect every two similar sets, directly or through others.

    ``nodes`` has one row per distinct set: set_key, doc_id (of one of its
    documents) and bands. Buckets with the same members count once. A bucket of
    more than ``BLOCK`` members is dealt out as pairs of blocks, each a group of
    its own, so no task ever holds a whole hot bucket.
    """
    entries = nodes.select("set_key", "doc_id", F.explode("bands").alias("band"))
    size = F.count("*").alias("members")
    buckets = entries.groupBy("band").agg(size, F.sum(F.xxhash64("set_key").cast("decimal(38,0)")).alias("who")).where("members > 1")
    distinct = buckets.groupBy("members", "who").agg(F.min("band").alias("band"))
    met = stage(entries.join(distinct, "band"), "near-buckets")

    # Full sets of the documents that met another one, computed once from their texts.
    wanted = met.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"].to_pylist()]
            own = [mix(s, 1).sum(dtype=np.uint64).tobytes() + mix(s, 2).sum(dtype=np.uint64).tobytes() == k for s, k in zip(sets, batch["set_key"].to_pylist())]
            yield pa.record_batch([batch["set_key"], pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_key", "items"]).filter(pa.array(own))

    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string").alias("text"))
    found = wanted.join(texts, wanted["doc_id"].eqNullSafe(texts["_id"])).select("set_key", "text")
    # A repeated doc_id may bring the same text twice.
    sets = found.mapInArrow(full_sets, "set_key binary, items binary").dropDuplicates(["set_key"])

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own_block = F.pmod(F.xxhash64("set_key", F.lit(7)), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, F.col("block")).alias("i"), F.greatest(k, F.col("block")).alias("j"))
    )
    dealt = (
        met.withColumn("blocks", blocks)
        .withColumn("block", own_block)
        .select("band", "set_key", "block", F.explode(pairs).alias("pair"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        group = group.sort_values(["block", "set_key"])
        items = [np.frombuffer(x, np.uint64) for x in group["items"]]
        n = int((group["block"] == i).sum())
        links = linked_pairs(items[:n], items[n:] if i != j else None, percent)
        keys = group["set_key"].tolist()
        return pd.DataFrame([(keys[a], keys[b]) for a, b in links], columns=["a", "b"])

    members = dealt.join(sets, "set_key").select("band", "pair.i", "pair.j", "block", "set_key", "items")
    return members.groupBy("band", "i", "j").applyInPandas(compare, "a binary, b binary").distinct()


def near_duplicates(docs: DataFrame, percent: int = SIMILAR, width: int = WIDTH) -> DataFrame:
    """Group documents that share at least ``percent`` of the union of their shingle sets.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links), kept (doc_id = component_id) and text_hash.
    Words are runs of non-blank characters, A-Z in lower case. A document with
    fewer words than ``width`` has its whole sequence as one shingle; one without
    words, or with a null text, has an empty set and links with nothing.

    Repeated rows get the same answer each. A document without an id takes the
    smallest id of its group and is not kept; where no document of a group has
    one, component_id is null and all are kept. An empty table gives no rows;
    columns other than doc_id and text are ignored.
    """
    prints = stage(fingerprints(docs, width), "near-prints")
    nodes = (
        prints.where(F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    )
    groups = connected(similar_links(docs, nodes, percent, width)).withColumnRenamed("node", "set_key")
    first = nodes.select("set_key", F.col("doc_id").alias("first_id"))
    grouped = stage(groups.join(first, "set_key"), "near-groups")
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = first.join(grouped.join(smallest, "root").select("set_key", "component_id"), "set_key", "left")
    joined = prints.drop("bands").join(ids, "set_key", "left")
    component = F.coalesce("component_id", "first_id", "doc_id")
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_hash"
    )


def keep_one_of_each(docs: DataFrame, percent: int = SIMILAR, width: int = WIDTH) -> DataFrame:
    """``docs`` with one document of each near-duplicate group left.

    Rows that repeat doc_id and text count as one document, of which one row stays.
    """
    keys = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), "_hash": F.xxhash64(F.col("text").cast("string"))}
    dropped = near_duplicates(docs, percent, width).where("NOT kept").select(keys["_id"].alias("_id"), F.col("text_hash").alias("_hash"))
    left = docs.withColumns(keys).join(dropped.distinct(), ["_id", "_hash"], "left_anti")
    nth = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_id"))
    return left.withColumn("_nth", nth).where("_nth = 1").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole corpus."""
    return near_duplicates(read_table(spark, folder, "documents"))
