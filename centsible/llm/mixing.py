"""Mixing sources to target weights: every source gives as many words as its share of the mix asks for.

Each document draws a key from a hash, which is its place in the random order of
its source. The rows are range-sorted by (source, key), so a large source spreads
over many tasks, and running totals of words say where each document lies in its
source. A source whose budget is larger than itself is read whole several times;
the last reading is cut at the exact budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.staging import read_table, stage

WORD = r"[^\x20\x09-\x0D]+"


def source_key(source: Column) -> Column:
    """The source as a key that is never null and sorts by code point, a null source last."""
    return F.coalesce(F.concat(F.lit("a"), source.cast("string")), F.lit("b"))


def totals_before(rows: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add ``before_<value>``: the sum of a value over the earlier rows of the row's group.

    The rows are range-partitioned by (group, order) and written with the number of
    their range. Sums run within each (range, group) piece; a piece starts from the
    totals of the group's earlier pieces, one row for each. Rows tied in ``order``
    follow each other in any order.
    """
    ranged = rows.repartitionByRange(*group, *order).withColumn("piece", F.spark_partition_id())
    ranged = stage(ranged, "mixing-ranges")
    keys = ["piece", *group]
    totals = ranged.groupBy(*keys).agg(*[F.sum(v).alias(f"all_{v}") for v in values])
    pieces = Window.partitionBy(*group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, *[F.coalesce(F.sum(f"all_{v}").over(pieces), F.lit(0)).alias(f"start_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumns({f"before_{v}": F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in values})
    summed = within.join(starts, keys).withColumns({f"before_{v}": F.col(f"before_{v}") + F.col(f"start_{v}") for v in values})
    return summed.select(*rows.columns, *[f"before_{v}" for v in values])


def source_targets(totals: DataFrame, most: float = 3.0) -> DataFrame:
    """Add ``target``, the words that each source gives to a mix as large as all sources together.

    ``totals`` has one row per source: source_key, source_size and weight. Sources
    share the mix by weight, but none gives more than ``most`` times its size; what
    is above that goes to the others by weight. Of a source without a positive
    weight nothing is taken.

    There is one level, words for each unit of weight, at which the sources fill the
    mix. Ordered by the level at which they reach their limits, those below it are
    the ones that stop at their limits.
    """
    limit = F.col("source_size") * F.lit(float(most))
    weighted = totals.where("weight > 0").select("source_key", F.col("weight").cast("double"), limit.alias("limit"))
    ordered = totals_before(weighted.withColumn("level", F.col("limit") / F.col("weight")), [], ["level", "source_key"], ["limit", "weight"])
    mix, weights = totals.agg(F.sum("source_size"), F.sum(F.when(F.col("weight") > 0, F.col("weight").cast("double")))).first()
    # What the mix would hold at this source's own level: the limits up to it, and a share of each later one.
    held = F.col("before_limit") + F.col("limit") + F.col("level") * (F.lit(weights) - F.col("before_weight") - F.col("weight"))
    full, full_weights = ordered.where(held <= F.lit(mix)).agg(F.sum("limit"), F.sum("weight")).first()
    open_weights = (weights or 0) - (full_weights or 0)
    # Where every source stops at its limit, no level is needed.
    level = (mix - (full or 0)) / open_weights if open_weights > 0 else float("inf")
    return totals.withColumn("target", F.when(F.col("weight") > 0, F.least(limit, F.lit(level) * F.col("weight"))).otherwise(0.0))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, source_key and size (words of the text) of every row, written once."""
    return stage(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            source_key(F.col("source")).alias("source_key"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing-sizes",
    )


def mix(sized: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 0) -> DataFrame:
    """How often each document goes into a mix of all sources, as large as they are together.

    ``sized`` comes from :func:`sized_documents`; ``weights`` has one row (source_key,
    weight) per source. Returns one row per document: doc_id, source, size,
    source_size, target (its source's words in the mix), copies (times that the
    document is taken whole), part (words of it at the end of the source's last
    reading; 0 for most) and taken (copies * size + part). The taken words of a
    source add up to its target, rounded. Another ``seed`` gives another order.

    A null or empty text has no words and is never taken. A null source is a source of
    its own. Repeated rows are counted and taken each. A null doc_id stays null. An
    empty table gives no rows. The same rows give the same mix whatever their order.
    """
    sums = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sums.join(weights.select("source_key", "weight"), "source_key", "left"), most), "mixing-targets")
    keyed = sized.withColumn("hash", F.xxhash64("doc_id", F.lit(seed)))
    ordered = totals_before(keyed, ["source_key"], ["hash", "doc_id", "size"], ["size"])
    # A source without words has the budget 0.
    shares = targets.select("source_key", "source_size", "target", F.round("target").cast("long").alias("budget"))
    shares = shares.withColumn("copies", F.expr("budget div greatest(source_size, 1)"))
    copies = F.col("copies")
    rest = F.col("budget") - copies * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before_size")))
    return ordered.join(shares, "source_key").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        part.cast("long").alias("part"),
        (copies * F.col("size") + part).cast("long").alias("taken"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the corpus, their sources weighing 1, 2, 3, 1, 2, 3, ... in code point order."""
    sized = sized_documents(read_table(spark, folder, "documents"))
    sources = sized.select("source_key").distinct().withColumn("one", F.lit(1))
    weights = totals_before(sources, [], ["source_key"], ["one"]).select("source_key", (F.col("before_one") % 3 + 1).alias("weight"))
    return mix(sized, weights)
