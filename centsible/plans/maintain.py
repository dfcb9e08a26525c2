"""Table maintenance jobs: upsert, partitioned append, incremental refresh, budget append.

These jobs write. Every table they keep is Parquet partitioned by month, and
every rewrite goes through a staging folder beside the table and a dynamic
partition overwrite of only the months concerned, so a re-run after a crash
converges to the same table. Output folders come from the caller; the
``*_job`` wrappers place theirs under the session's checkpoint folder.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible import schemas
from centsible.functions.dates import month_start
from centsible.operators import budgets as bud
from centsible.operators import savings as sav
from centsible.session import job_folder, stage
from centsible.sources.tables import month_clustered, read_ledger
from centsible.streaming import state

# ---------------------------------------------------------------- upsert


def upsert_postings(feed: DataFrame, target: str, batches: list[DataFrame] | None = None) -> DataFrame:
    """Merge the feed (or the given batches, in order) into a current-state table keyed by transaction_id."""
    for batch in batches if batches is not None else [feed]:
        state.merge_postings(batch, target)
    return state.read_current(feed.sparkSession, target)


def arrival_batches(feed: DataFrame, n: int) -> list[DataFrame]:
    """Split the feed into ``n`` consecutive created_at ranges (arrival order).

    Range bounds come from an approximate quantile sketch of created_at, so
    only ``n - 1`` timestamps reach the driver.
    """
    secs = F.unix_micros(F.col("created_at").cast("timestamp"))
    cuts = feed.select(secs.alias("_t")).approxQuantile("_t", [i / n for i in range(1, n)], 0.001)
    bounds = [None, *sorted(set(int(c) for c in cuts)), None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (secs >= lo)
        if hi is not None:
            cond = cond & (secs < hi)
        out.append(feed.where(cond))
    return out


def ledger_upsert_job(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Merge the posting feed in arrival-ordered batches into a fresh current-state table."""
    feed = read_ledger(spark, folder).transactions
    target = f"{job_folder(spark, 'ledger_upsert')}/transactions"
    return upsert_postings(feed, target, arrival_batches(feed, batches))


# ------------------------------------------------------ partitioned write


def append_by_month(postings: DataFrame, path: str) -> DataFrame:
    """Append postings to a table partitioned by booking month; returns rows written per month.

    Appending adds files to the months present in the data and touches no
    other partition. The rows are written to a job folder first, so the counts
    are those of exactly the rows appended.
    """
    rows = stage(postings.withColumn("month", month_start(F.col("transaction_date"))), "append_by_month")
    month_clustered(rows).write.mode("append").partitionBy("month").parquet(path)
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows_written"))


# Reference SQL: current postings per booking month.
PARTITIONED_LEDGER_WRITE_SQL = """
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS rows_written
FROM (SELECT * FROM ledger_transactions
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1)
GROUP BY 1
"""


def partitioned_ledger_write_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append current postings to a month-partitioned table and report rows per month."""
    postings = read_ledger(spark, folder).postings
    return append_by_month(postings, f"{job_folder(spark, 'partitioned_ledger_write')}/transactions")


# -------------------------------------------------- incremental refresh


SUMMARY_COLUMNS = ["household_id", "month", "expense", "income", "transfer", "savings", "savings_rate"]


def refresh_monthly_summary(
    batch: DataFrame, batch_id: str, categories: DataFrame, current: str, summary: str
) -> None:
    """Apply one feed batch: merge postings, then recompute only the touched household-months.

    A household-month is touched when the batch holds a version of one of its
    postings, new or superseded; its row is recomputed from the current
    state and other rows are kept as stored. The applied-batch log makes a
    second application of a batch a no-op.
    """
    state.refresh_keyed(
        batch,
        batch_id,
        current,
        summary,
        ["household_id", "month"],
        {"household_id": F.col("household_id"), "month": month_start(F.col("transaction_date"))},
        lambda postings: sav.monthly_summary(postings, categories),
        SUMMARY_COLUMNS,
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return state.read_derived(spark, path, SUMMARY_COLUMNS)


def incremental_month_refresh_job(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Keep monthly_summary current over arrival-ordered batches; one batch is applied twice."""
    L = read_ledger(spark, folder)
    base = job_folder(spark, "incremental_month_refresh")
    current, summary = f"{base}/transactions", f"{base}/monthly_summary"
    parts = arrival_batches(L.transactions, batches)
    for i, b in enumerate(parts):
        refresh_monthly_summary(b, f"batch-{i}", L.categories, current, summary)
    # A replayed batch (as after a crash) is recognised and skipped.
    refresh_monthly_summary(parts[-1], f"batch-{len(parts) - 1}", L.categories, current, summary)
    return read_summary(spark, summary)


# ------------------------------------------------------------ budgets


def append_budgets(new: DataFrame, path: str) -> None:
    """Append budgets to a budgets table stored as Parquet."""
    cols = [f.name for f in schemas.BUDGETS.fields]
    new.withColumn("created_at", F.localtimestamp()).select(*cols).write.mode("append").parquet(path)


def budgets_from_names_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Turn budget requests into monthly budgets and append them to a copy of the budgets table."""
    L = read_ledger(spark, folder)
    table = f"{job_folder(spark, 'budgets_from_names')}/budgets"
    L.budgets.write.mode("overwrite").parquet(table)
    current = spark.read.schema(schemas.BUDGETS).parquet(table)
    new = bud.budgets_from_names(L.budget_requests, L.categories, current, as_of)
    staged = f"{table}_new"
    new.write.mode("overwrite").parquet(staged)
    new = spark.read.parquet(staged)
    append_budgets(new, table)
    return new
