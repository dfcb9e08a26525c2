"""Incremental state for the streaming anomaly list: exact group sums and each group's extreme debits.

A debit's z-score is measured against its (household, category) group. Per
household, the list holds the n debits with the largest |z|, ties broken by
the smaller transaction_id. Within one group, |z| grows with the distance
from the group mean, so the group's members of that list are always among
its n lowest debits (amount ascending, id ascending) or its n highest
(amount descending, id ascending). The state therefore keeps, per group:

* exact mergeable sums: count, sum of amounts and sum of squared amounts,
  as decimals, changed by +1 row for each new debit version and -1 row for
  each superseded one, so the mean and sample deviation never need a rescan;
* the group's n lowest and n highest debits (at most 2n rows).

Lists of the households a batch touches are rebuilt from the stored
extremes alone. The only rescan is for a group that lost a stored row to a
correction while holding more rows than its store; it is read back from the
current-state table, restricted to those groups.

Each batch writes a new snapshot (sums, extremes, list) into its own folder
and records it in a log before the current-state merge runs, and every
snapshot is computed from the previous one and the state before the merge.
A batch re-run after a crash finds its snapshot recorded and only repeats
the idempotent merge and the copy of its list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centsible import schemas
from centsible.operators import anomalies as anom
from centsible.operators.postings import debits, latest_postings
from centsible.sources.markers import is_written
from centsible.streaming import state

GROUP = ["household_id", "category_id"]
SUM_COLUMNS = [*GROUP, "n", "s1", "s2"]
ROW_COLUMNS = [*GROUP, "transaction_id", "transaction_date", "amount", "merchant"]
LIST_COLUMNS = [
    "transaction_id", "household_id", "transaction_date", "category_name", "amount", "merchant", "category_avg", "z_score"
]
_S1 = "decimal(38,2)"
_S2 = "decimal(38,4)"


def _empty(spark: SparkSession, columns: list[str], like: T.StructType) -> DataFrame:
    return spark.createDataFrame([], T.StructType([like[c] for c in columns]))


def _sum_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("household_id", T.LongType()),
            T.StructField("category_id", T.LongType()),
            T.StructField("n", T.LongType()),
            T.StructField("s1", T.DecimalType(38, 2)),
            T.StructField("s2", T.DecimalType(38, 4)),
        ]
    )


def _sums(changes: DataFrame) -> DataFrame:
    """What each added (``n`` 1) or superseded (``n`` -1) debit changes in the sums of its group."""
    a, n = F.col("amount"), F.col("n")
    return changes.select(*GROUP, "n", (a * n).cast(_S1).alias("s1"), (a * a * n).cast(_S2).alias("s2"))


def group_stats(sums: DataFrame) -> DataFrame:
    """Mean (double) and sample deviation per group from the exact sums; groups with no spread drop out."""
    n = F.col("n")
    deviation = anom.sample_deviation(n, F.col("s1"), F.col("s2"))
    return sums.where(n > 1).select(*GROUP, (F.col("s1").cast("double") / n).alias("category_avg"), deviation.alias("_sd")).where("_sd > 0")


def _extremes(rows: DataFrame, k: int) -> DataFrame:
    """Per group the k lowest and k highest debits, ordered with the id tie-break; one shuffle serves both orders."""
    group = Window.partitionBy(*GROUP)
    low = F.row_number().over(group.orderBy(F.col("amount").asc(), F.col("transaction_id").asc()))
    high = F.row_number().over(group.orderBy(F.col("amount").desc(), F.col("transaction_id").asc()))
    return rows.withColumns({"_low": low, "_high": high}).where((F.col("_low") <= k) | (F.col("_high") <= k)).drop("_low", "_high")


def advance(
    spark: SparkSession,
    batch: DataFrame,
    current: str,
    previous: str | None,
    target: str,
    categories: DataFrame,
    threshold: float,
    k: int,
) -> None:
    """Write the snapshot after ``batch`` into ``target`` from the ``previous`` snapshot and the state before the merge."""
    cols = [*ROW_COLUMNS, "transaction_type", "updated_at"]
    newest = latest_postings(batch.select(*cols))
    if is_written(spark, current):
        earlier = state._earlier_versions(state.read_current(spark, current).select(*cols), batch)
    else:
        earlier = _empty(spark, cols, schemas.TRANSACTIONS)
    # A batch version counts only when it is newer than the stored one; copies and older versions change nothing.
    stamps = earlier.select("transaction_id", F.col("updated_at").alias("_stored_at"))
    effective = newest.join(stamps, "transaction_id", "left").where(
        F.col("_stored_at").isNull() | (F.col("updated_at") > F.col("_stored_at"))
    )
    superseded = earlier.join(effective.select("transaction_id"), "transaction_id", "left_semi")
    signed = lambda rows, n: rows.select(*cols, F.lit(n).cast("long").alias("n"))
    changed = signed(effective, 1).unionByName(signed(superseded, -1))
    # All later steps start from these rows, so the versions are sorted out once.
    debits(changed).where(F.col("category_id").isNotNull()).select(*ROW_COLUMNS, "n").write.mode("overwrite").parquet(f"{target}/_delta")
    delta = spark.read.parquet(f"{target}/_delta")
    adds = delta.where(F.col("n") == 1).select(*ROW_COLUMNS)
    gone = delta.where(F.col("n") == -1).select("transaction_id")

    prev_sums = spark.read.parquet(f"{previous}/sums") if previous else spark.createDataFrame([], _sum_schema())
    prev_rows = spark.read.parquet(f"{previous}/extremes") if previous else _empty(spark, ROW_COLUMNS, schemas.TRANSACTIONS)
    prev_list = spark.read.parquet(f"{previous}/list") if previous else None

    sums = (
        prev_sums.unionByName(_sums(delta))
        .groupBy(*GROUP)
        .agg(F.sum("n").alias("n"), F.sum("s1").cast(_S1).alias("s1"), F.sum("s2").cast(_S2).alias("s2"))
        .where(F.col("n") > 0)
    )
    sums.write.mode("overwrite").parquet(f"{target}/sums")
    sums = spark.read.parquet(f"{target}/sums")

    candidates = prev_rows.join(gone, "transaction_id", "left_anti").unionByName(adds)
    # Groups that lost a stored row and hold rows outside their store are read back in full.
    lost = prev_rows.join(gone, "transaction_id", "left_semi").select(*GROUP).distinct()
    held = candidates.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_held"))
    refill = lost.join(sums, GROUP).join(held, GROUP, "left").where(
        F.col("n") > F.coalesce(F.col("_held"), F.lit(0))
    ).select(*GROUP)
    refill.write.mode("overwrite").parquet(f"{target}/_refill")
    refill = spark.read.parquet(f"{target}/_refill")
    if refill.limit(1).count() > 0:
        stored = debits(state.read_current(spark, current)).where(F.col("category_id").isNotNull())
        reread = stored.join(refill, GROUP, "left_semi").join(gone, "transaction_id", "left_anti").select(*ROW_COLUMNS)
        refilled = reread.unionByName(adds.join(refill, GROUP, "left_semi"))
        candidates = candidates.join(refill, GROUP, "left_anti").unionByName(refilled)
    _extremes(candidates, k).write.mode("overwrite").parquet(f"{target}/extremes")
    rows = spark.read.parquet(f"{target}/extremes")

    households = delta.select("household_id").distinct()
    scoped = rows.join(households, "household_id", "left_semi")
    stats = group_stats(sums.join(households, "household_id", "left_semi"))
    scored = scoped.join(stats, GROUP).withColumn("_z", (F.col("amount").cast("double") - F.col("category_avg")) / F.col("_sd"))
    rebuilt = anom.top_anomalies(scored, categories, threshold, k).select(*LIST_COLUMNS)
    if prev_list is not None:
        rebuilt = prev_list.join(households, "household_id", "left_anti").unionByName(rebuilt)
    rebuilt.select(*LIST_COLUMNS).write.mode("overwrite").parquet(f"{target}/list")


def latest_snapshot(spark: SparkSession, log: str) -> str | None:
    """The id of the newest recorded snapshot, or None before the first batch."""
    if not is_written(spark, log):
        return None
    return spark.read.parquet(log).agg(F.max("batch_id")).first()[0]
