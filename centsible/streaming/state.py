"""Current-state tables kept right under repeated, partial and late input.

The posting table has two parts. Its base is Parquet partitioned by booking month and id
block (``floor(transaction_id / ID_BLOCK_SIZE)``), range-split and sorted by id within
each partition, so month filters prune directories. Beside it lies a log of changes: the
versions that came in since the base was last rewritten.

A merge writes in proportion to its batch, however old the postings it corrects. Its rows move
once: they meet the ids and stamps that the table holds within the batch's id range (row-group
statistics of the id-sorted files skip the rest). The newest version of each id stays if it is
newer than the table's, so a batch applied again changes nothing, and is appended to the log.

The log keeps new postings apart from corrections, which replace a version in the table. New
postings are read as they are, like the base. Only corrections cost readers something: their ids
are taken out of the rest, and the newest version of each is put in.

Once the corrections outgrow a share of the other rows, or the log outgrows the base many times,
:func:`compact` folds the log in: touched (month, block) partitions are staged and swapped in with a
dynamic partition overwrite, and the log starts a new generation. From the start of that until its
end is noted, rows may lie in both base and log, so readers treat the whole log as corrections; a stop
at any point loses nothing.

A touched partition left with no posting keeps one placeholder row with a NULL id, so that it
is replaced and not left stale; readers drop it. One job at a time writes to a table.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centsible import schemas
from centsible.functions.dates import month_start
from centsible.operators.postings import latest_postings
from centsible.sources.markers import exists, is_begun, is_written, mark_begun, mark_written, scratch_folder, stored_bytes, writing
from centsible.sources.markers import written_tables
from centsible.sources.tables import month_clustered

PART = "month"
BLOCK = "id_block"
# Ids per block: a block of one month is a partition of its own, so compaction
# rewrites only the (month, block) partitions holding ids that have changed.
ID_BLOCK_SIZE = 1 << 24
# The log of changes is folded into the base once its corrections are larger than this share of the other rows,
LOG_SHARE = 0.5
# or once the whole log is this many times larger than the base: a posting is rewritten once per such growth.
LOG_GROWTH = 10
# Partition column of the log: whether the row replaces a version that the table held before.
REPLACES = "replaces"
STORED = T.StructType(
    list(schemas.TRANSACTIONS.fields) + [T.StructField(PART, T.DateType(), True), T.StructField(BLOCK, T.LongType(), True)]
)
LOGGED = T.StructType([*STORED.fields, T.StructField(REPLACES, T.BooleanType(), True)])


def with_layout(postings: DataFrame) -> DataFrame:
    """Add the partition columns of the current-state table: booking month and id block."""
    return postings.withColumn(PART, month_start(F.col("transaction_date"))).withColumn(
        BLOCK, F.floor(F.col("transaction_id") / F.lit(ID_BLOCK_SIZE)).cast("long")
    )


def write_state(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows carrying the partition columns as a current-state table (or replace touched partitions).

    With ``mode="dynamic"`` only the (month, block) partitions present in
    ``rows`` are replaced; other partitions are left as they are.
    """
    out = month_clustered(rows, month=PART).write.partitionBy(PART, BLOCK)
    if mode == "dynamic":
        out = out.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        out = out.mode(mode)
    spark = rows.sparkSession
    if mode == "overwrite" and (log := _open_log(spark, path)):
        mark_written(spark, log)  # changes to the rows that are given up
    with writing(spark, path, replace=mode == "overwrite"):
        out.parquet(path)


def _log_generation(spark: SparkSession, path: str) -> str:
    """Folder for new changes: the first generation of the log that is not folded into the base."""
    log = f"{path.rstrip('/')}_changes"
    return f"{log}/{len(written_tables(spark, log))}"


def _open_log(spark: SparkSession, path: str) -> str | None:
    """The folder of changes that the base lacks, if there are any."""
    log = _log_generation(spark, path)
    return log if exists(spark, log) else None


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Every posting of the table once, with its partition columns."""
    base = spark.read.schema(STORED).parquet(path).where(F.col("transaction_id").isNotNull())
    log = _open_log(spark, path)
    if log is None:
        return base
    changes = spark.read.schema(LOGGED).parquet(log)
    replaces = F.lit(True) if is_begun(spark, log) else F.col(REPLACES)
    corrections = latest_postings(changes.where(replaces).select(*STORED.names))
    others = base.select(*STORED.names).unionByName(changes.where(~replaces).select(*STORED.names))
    return others.join(corrections.select("transaction_id"), "transaction_id", "left_anti").select(*STORED.names).unionByName(corrections)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current-state posting table in its declared column order."""
    return _read_stored(spark, path).select(*schemas.TRANSACTIONS.names)


def read_current_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The current-state table with its ``month`` partition column, for analysis."""
    return _read_stored(spark, path).drop(BLOCK)


def read_months(spark: SparkSession, path: str, months: list[dt.date]) -> DataFrame:
    """Current-state postings of the given booking months only (partition pruning)."""
    return _read_stored(spark, path).where(F.col(PART).isin(months)).select(*schemas.TRANSACTIONS.names)


def _stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """All that base and log hold, versions that have been replaced since included."""
    base = spark.read.schema(STORED).parquet(path).select(*STORED.names)
    log = _open_log(spark, path)
    return base.unionByName(spark.read.schema(LOGGED).parquet(log).select(*STORED.names)) if log else base


def _placeholders(touched: DataFrame, cols: list[str]) -> DataFrame:
    keep = {PART, BLOCK}
    nulls = [F.col(f.name) if f.name in keep else F.lit(None).cast(f.dataType).alias(f.name) for f in STORED.fields]
    return touched.select(*nulls).select(*cols)


def _earlier_versions(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """Stored rows holding an id that ``newest`` carries, read within the batch's id range."""
    bounds = newest.agg(F.min("transaction_id").alias("lo"), F.max("transaction_id").alias("hi")).first()
    if bounds["lo"] is None:
        return stored.limit(0)
    in_range = stored.where(F.col("transaction_id").between(bounds["lo"], bounds["hi"]))
    return in_range.join(newest.select("transaction_id"), "transaction_id", "left_semi")


def _newer_versions(batch: DataFrame, path: str) -> DataFrame:
    """The newest version of each of the batch's ids, where the table has none or an older one.

    REPLACES tells the two apart. One shuffle by id range brings the batch together with
    the ids and stamps of all stored versions; older ones among them change nothing.
    """
    key = ["transaction_id", "updated_at"]
    rest = F.struct(*[c for c in schemas.TRANSACTIONS.names if c not in key])
    rows = batch.select(*key, rest.alias("_rest"), F.lit(False).alias("_held"))
    lo, hi = batch.agg(F.min("transaction_id"), F.max("transaction_id")).first()
    stored = _stored_versions(batch.sparkSession, path).where(F.col("transaction_id").between(lo, hi))
    rows = rows.unionByName(stored.select(*key, F.lit(None).cast(rows.schema["_rest"].dataType).alias("_rest"), F.lit(True).alias("_held")))
    versions = Window.partitionBy("transaction_id")
    newest_first = versions.orderBy(F.col("updated_at").desc(), F.col("_held").desc())
    ranked = rows.repartitionByRange("transaction_id").withColumns(
        {"_v": F.row_number().over(newest_first), REPLACES: F.max("_held").over(versions)}
    )
    return with_layout(ranked.where((F.col("_v") == 1) & ~F.col("_held")).select(*key, "_rest.*", REPLACES)).select(*LOGGED.names)


def merge_postings(batch: DataFrame, path: str, log_share: float | None = None) -> None:
    """Merge feed rows into the current-state table at ``path``.

    The first merge writes the base; later ones append to the log of changes what is newer than the
    table. The log is folded in once its corrections exceed ``log_share`` (by default LOG_SHARE) of the other rows.
    """
    spark = batch.sparkSession
    batch = batch.select(*schemas.TRANSACTIONS.names)
    if not is_written(spark, path):
        # What an interrupted first write left behind is replaced.
        write_state(with_layout(latest_postings(batch)), path, mode="overwrite")
        return
    log = _log_generation(spark, path)
    fresh = _newer_versions(batch, path).sortWithinPartitions(REPLACES, PART, "transaction_id")
    fresh.write.mode("append").partitionBy(REPLACES).parquet(log)
    base, changes, corrections = (stored_bytes(spark, p) for p in (path, log, f"{log}/{REPLACES}=true"))
    share = LOG_SHARE if log_share is None else log_share
    if corrections > share * (base + changes - corrections) or changes > max(share, LOG_GROWTH) * base or is_begun(spark, log):
        compact(spark, path)


def compact(spark: SparkSession, path: str) -> None:
    """Fold the log of changes into the base, rewriting only the (month, block) partitions that it touches."""
    log = _open_log(spark, path)
    if log is None:
        return
    keys = [PART, BLOCK]
    base = spark.read.schema(STORED).parquet(path)
    changes = latest_postings(spark.read.schema(LOGGED).parquet(log).select(*STORED.names))
    mark_begun(spark, log)
    with scratch_folder(spark, f"{path.rstrip('/')}_staging") as staging:
        # Partitions that gain a row and those that hold an earlier version of one: at most one row each.
        earlier = _earlier_versions(base, changes)
        changes.select(*keys).union(earlier.select(*keys)).distinct().write.parquet(f"{staging}/touched")
        touched = spark.read.parquet(f"{staging}/touched")
        months = [r[0] for r in touched.select(PART).distinct().collect()]
        # The month list prunes directories statically; the join keeps only touched blocks.
        before = base.where(F.col(PART).isin(months) & F.col("transaction_id").isNotNull()).join(touched, keys, "left_semi")
        kept = before.join(changes.select("transaction_id"), "transaction_id", "left_anti")
        merged = kept.select(*STORED.names).unionByName(changes)
        merged.write.parquet(f"{staging}/rows")
        merged = spark.read.schema(STORED).parquet(f"{staging}/rows")
        empty = touched.join(merged.select(*keys).distinct(), keys, "left_anti")
        write_state(merged.unionByName(_placeholders(empty, STORED.names)), path, mode="dynamic")
    mark_written(spark, log)


def batch_applied(spark: SparkSession, log_path: str, batch_id: str) -> bool:
    """Whether ``batch_id`` is recorded in the applied-batch log (one filtered probe, not the whole log)."""
    if not is_written(spark, log_path):
        return False
    return spark.read.parquet(log_path).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def record_batch(spark: SparkSession, log_path: str, batch_id: str) -> None:
    """Append a batch id to the applied-batch log after its writes committed."""
    entry = spark.createDataFrame([(batch_id, dt.datetime.now())], "batch_id string, applied_at timestamp_ntz")
    with writing(spark, log_path):
        entry.write.mode("append").parquet(log_path)


def _same_keys(keys: list[str], left: DataFrame, right: DataFrame):
    # Null-safe key equality: a NULL category forms a group of its own.
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_months(rows: DataFrame, path: str, months: list[dt.date], first: bool, keys: list[str] | None = None) -> None:
    """Swap in new content for whole month partitions of a derived table.

    A month left with no rows gets one placeholder row (``_placeholder``
    true) so its old partition is replaced; :func:`read_derived` drops it.
    """
    spark = rows.sparkSession
    with scratch_folder(spark, f"{path.rstrip('/')}_staging") as staging:
        # Written before anything is asked of them, so the rows are computed once.
        rows = rows.withColumn("_placeholder", F.lit(False))
        rows.write.parquet(staging)
        rows = spark.read.schema(rows.schema).parquet(staging)
        filled = {r[0] for r in rows.select(PART).distinct().collect()}
        empty = spark.createDataFrame([(m, True) for m in months if m not in filled], f"{PART} date, _placeholder boolean")
        rows = rows.unionByName(empty, allowMissingColumns=True)
        out = month_clustered(rows, [k for k in (keys or []) if k != PART] or ["_placeholder"], month=PART)
        out = out.write.partitionBy(PART).mode("overwrite")
        if not first:
            out = out.option("partitionOverwriteMode", "dynamic")
        with writing(spark, path, replace=first):
            out.parquet(path)


def read_derived(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A month-partitioned derived table without its placeholder rows."""
    return spark.read.parquet(path).where(~F.col("_placeholder")).select(*columns)


def refresh_keyed(
    batch: DataFrame,
    batch_id: str,
    current: str,
    table: str,
    keys: list[str],
    group_of: dict[str, F.Column],
    compute,
    columns: list[str],
) -> None:
    """Apply one feed batch to the current state and to a derived table keyed by ``keys``.

    ``group_of`` maps each key to its expression over a posting; a group is
    touched when any version of one of the batch's postings, in the batch or
    stored, belongs to it. Touched groups are recomputed with ``compute`` over
    their own current postings (``compute`` must derive each group's rows from
    that group's postings alone); other rows of the touched months are carried
    over unchanged and other months are not rewritten. A batch id already in
    the table's applied-batch log is skipped.
    """
    spark = batch.sparkSession
    log = f"{table.rstrip('/')}_batches"
    if batch_applied(spark, log, batch_id):
        return
    first = not is_written(spark, table)
    # The touched groups are kept under the batch's id before the merge changes the
    # current state: a batch run again after a stop still knows which groups it left.
    groups_path = f"{table.rstrip('/')}_staging/groups-{hashlib.sha256(batch_id.encode()).hexdigest()[:32]}"
    if not is_written(spark, groups_path):
        # Versions need no sorting out: a group named only by a replaced one is recomputed to the same rows.
        named = lambda versions: versions.select(*[v.alias(k) for k, v in group_of.items()])
        groups = named(batch)
        if is_written(spark, current):
            groups = groups.unionByName(named(_earlier_versions(_stored_versions(spark, current), batch)))
        with writing(spark, groups_path, replace=True):
            groups.distinct().write.mode("overwrite").parquet(groups_path)
    touched = spark.read.parquet(groups_path)
    merge_postings(batch, current)
    months = sorted(r[0] for r in touched.select(PART).distinct().collect() if r[0] is not None)
    if not months:
        record_batch(spark, log, batch_id)
        return
    # A group's rows depend only on its own postings, so only the postings of touched groups are read into compute.
    postings = read_months(spark, current, months)
    tagged = postings.select("*", *[v.alias(f"_g_{k}") for k, v in group_of.items()])
    in_scope = tagged.join(
        touched.select(*[F.col(k).alias(f"_t_{k}") for k in group_of]),
        [F.col(f"_g_{k}").eqNullSafe(F.col(f"_t_{k}")) for k in group_of],
        "left_semi",
    ).select(*postings.columns)
    recomputed = compute(in_scope)
    if first:
        kept = recomputed
    else:
        before = read_derived(spark, table, columns).where(F.col(PART).isin(months))
        carried = before.join(touched, _same_keys(keys, before, touched), "left_anti")
        kept = carried.unionByName(recomputed.select(*columns))
    replace_months(kept.select(*columns), table, months, first, keys)
    record_batch(spark, log, batch_id)
