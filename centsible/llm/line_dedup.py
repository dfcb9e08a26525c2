"""Removal of passages that documents share: content-defined windows of lines.

A window is a run of whole lines with just enough words to be a passage, counted
on from its first line or back from its last. It hangs on content alone, so text
around a passage doesn't shift it, and every repeated passage is exactly the
union of the windows in it. (Pairs of lines known from different documents don't
add up to a passage. Cut points at hashes divisible by a number would leave the
ends of each passage in chunks with foreign lines.)

Each window's first occurrence in the corpus stays. The lines of a later one
are compared, byte for byte, with the same lines of the first, and go if they
are equal. The first occurrence of a removed line is always at a smaller
(document, position), so a copy of every line remains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.llm.staging import read_table, stage

MIN_WORDS = 50


def _words(line: Column) -> Column:
    return F.size(F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and not again for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def passage_windows(hashes: Column, words: Column, min_words: int) -> Column:
    """Windows of one text, from the hashes and word counts of its lines.

    Each has its key, the positions of its first line (start), and from and to:
    its lines with the wordless ones around it. A window has ``min_words``
    lines with words at most.
    """
    one = 2**32  # two numbers share a long: words and lines counted, or a window's first and last line
    goal = min_words * one
    reach = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda sum_, n: F.when(sum_ < goal, sum_ + n.cast("long") * one + 1).otherwise(sum_))

    def build(full: Column, at: Column, hashes: Column) -> Column:
        onward = F.transform(
            full, lambda _, i: _once(reach(F.slice(full, i + 1, min_words)), lambda r: F.when(r >= goal, i.cast("long") * one + i + r % one - 1))
        )
        back = F.transform(
            full,
            lambda _, i: _once(
                reach(F.reverse(F.slice(full, F.greatest(i + 2 - min_words, F.lit(1)), F.least(i + 1, F.lit(min_words))))),
                lambda r: F.when(r >= goal, (i - r % one + 1) * one + i),
            ),
        )

        def window(code: Column) -> Column:
            first, last = F.floor(code / one).cast("int"), (code % one).cast("int")
            start, end = F.get(at, first), F.get(at, last)
            return F.struct(
                F.xxhash64(F.slice(hashes, start + 1, end - start + 1)).alias("key"),
                start.alias("start"),
                end.alias("end"),
                (F.coalesce(F.get(at, first - 1), F.lit(-1)) + 1).alias("from"),
                (F.coalesce(F.get(at, last + 1), F.size(hashes)) - 1).alias("to"),
            )

        return F.transform(F.array_distinct(F.array_compact(F.concat(onward, back))), window)

    places_of = lambda words: F.array_compact(F.transform(words, lambda n, i: F.when(n > 0, i)))
    return _once(
        F.struct(words.alias("words"), hashes.alias("hashes")),
        lambda x: _once(F.filter(x["words"], lambda n: n > 0), lambda full: _once(places_of(x["words"]), lambda at: build(full, at, x["hashes"]))),
    )


def repeated_lines(windows: DataFrame) -> DataFrame:
    """Lines (_doc, _row, pos) of repeated passages and where each occurs first (first_doc, first_row, first_pos).

    ``windows`` has one row per document: _doc, _row and _windows. Only hashes
    and places are shuffled here.
    """
    each = windows.select("_doc", "_row", F.inline("_windows"))
    firsts = each.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct("_doc", "_row", "start")).alias("first")).where("n > 1").drop("n")
    later = each.join(firsts, "key").where(F.struct("_doc", "_row", "start") != F.col("first"))
    # Wordless lines around a window go with it if they are the same at its first occurrence.
    covered = later.withColumn("pos", F.explode(F.sequence("from", "to"))).select(
        "_doc",
        "_row",
        "pos",
        F.struct(
            (~F.col("pos").between(F.col("start"), F.col("end"))).alias("around"),
            F.col("first._doc").alias("first_doc"),
            F.col("first._row").alias("first_row"),
            (F.col("first.start") + F.col("pos") - F.col("start")).alias("first_pos"),
        ).alias("first"),
    )
    return covered.groupBy("_doc", "_row", "pos").agg(F.min("first").alias("first")).select("_doc", "_row", "pos", "first.*").drop("around").where("first_pos >= 0")


def drop_repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from every text the chunks of lines that occurred before in the corpus.

    A chunk goes if it has at least ``min_words`` words and an equal one, in one
    piece, comes earlier by (doc_id, position), in another document or the same. Returns the
    columns of ``docs`` with the shortened text, and removed_lines. If there is a
    column n_chars, it is set to the new length where lines were removed. Every
    row stays, with an empty text if all its lines were repeats.

    A null text stays null. Rows without a doc_id come last in the order. Rows
    that repeat both doc_id and text count as one document, so none of them
    loses lines to the other. An empty table gives no rows.
    """
    own = {"_doc", "_row", "_text", "_parts", "_first_text", "_kept", "removed_lines"}
    columns = [c for c in docs.columns if c not in own]
    text = F.col("text").cast("string")
    keyed = docs.select(
        *columns, F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_doc"), F.xxhash64("doc_id", text).alias("_row")
    )
    parts = F.split(text, "\n", -1)
    windows = passage_windows(F.transform(parts, lambda x: F.xxhash64(x)), F.transform(parts, _words), min_words)
    doomed = stage(repeated_lines(stage(keyed.where("text IS NOT NULL").select("_doc", "_row", windows.alias("_windows")), "line-windows")), "line-repeats")

    # Both joins below read the texts from this one exchange; all other columns join them at the end.
    texts = keyed.select("_doc", "_row", text.alias("_text")).repartition("_doc", "_row")
    texts = texts.groupBy("_doc", "_row").agg(F.max("_text").alias("_text"))

    # Fetch the text of each first occurrence once, then hand it to the documents that repeat it.
    wanted = doomed.groupBy(F.col("first_doc").alias("_doc"), F.col("first_row").alias("_row")).agg(F.collect_set("first_pos").alias("places"))
    parts = F.split("_text", "\n", -1)
    first_text = (
        texts.join(wanted, ["_doc", "_row"])
        .withColumn("_parts", parts)
        .select(F.col("_doc").alias("first_doc"), F.col("_row").alias("first_row"), F.explode("places").alias("first_pos"), "_parts")
        .select("first_doc", "first_row", "first_pos", F.get("_parts", F.col("first_pos")).alias("line"))
    )
    repeats = doomed.join(first_text, ["first_doc", "first_row", "first_pos"]).groupBy("_doc", "_row")
    repeats = repeats.agg(F.map_from_entries(F.collect_list(F.struct("pos", "line"))).alias("_first_text"))

    kept = F.filter(parts, lambda line, i: ~F.coalesce(F.element_at("_first_text", i) == line, F.lit(False)))
    cut = texts.join(repeats, ["_doc", "_row"], "left").withColumn("_kept", F.when(F.col("_first_text").isNotNull(), kept))
    cut = cut.select(
        "_doc",
        "_row",
        F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col("_text")).alias("_text"),
        F.when(F.col("_kept").isNotNull(), F.size(parts) - F.size("_kept")).otherwise(F.lit(0)).alias("removed_lines"),
    )
    changed = {"text": F.col("_text")}
    if "n_chars" in columns:
        length = F.length("_text").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("removed_lines") > 0, length).otherwise(F.col("n_chars"))
    rows = keyed.drop("text").join(cut, ["_doc", "_row"])
    return rows.select(*[changed.get(c, F.col(c)).alias(c) for c in columns], "removed_lines")


def documents_without_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus without the passages that occurred before."""
    return drop_repeated_chunks(read_table(spark, folder, "documents"))
