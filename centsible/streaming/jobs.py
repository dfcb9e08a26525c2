"""Structured Streaming jobs over the posting feed.

The feed is a folder of Parquet files read as a file stream under the
declared schema, in arrival order, ``max_files`` files per micro-batch.
Progress lives in the query's checkpoint folder, so a stopped job resumes
where it left off. Each micro-batch is applied with ``foreachBatch`` through
idempotent merges (newest ``updated_at`` wins, touched partitions replaced
whole), so a micro-batch replayed after a failure changes nothing twice.

* :func:`ingest` keeps the current-state posting table.
* :func:`monthly_category_totals` also keeps debit totals per household,
  month and category, amending past months for late and corrected postings.
* :func:`budget_alert_stream` also keeps the as_of month's budget alerts.
* :func:`anomaly_stream` also keeps exact per-category sums, each
  category's extreme debits and the per-household anomaly list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible import schemas
from centsible.functions.dates import month_bounds, month_start
from centsible.functions.sqlref import POSTINGS_CTE
from centsible.operators import budgets as bud
from centsible.operators import report as rep
from centsible.operators.postings import debits
from centsible.streaming import extremes, state


def feed_stream(spark: SparkSession, feed: str, max_files: int = 1) -> DataFrame:
    """The posting feed folder as a stream under the declared schema."""
    return spark.readStream.schema(schemas.TRANSACTIONS).option("maxFilesPerTrigger", max_files).parquet(feed)


def run_stream(
    spark: SparkSession, feed: str, checkpoint: str, apply: Callable[[DataFrame, int], None], max_files: int = 1
) -> None:
    """Consume everything available in the feed, one micro-batch at a time, then stop."""
    query = (
        feed_stream(spark, feed, max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest(spark: SparkSession, feed: str, current: str, checkpoint: str, max_files: int = 1) -> DataFrame:
    """Keep the current-state posting table right under re-deliveries, corrections and late rows."""
    run_stream(spark, feed, checkpoint, lambda df, _: state.merge_postings(df, current), max_files)
    return state.read_current(spark, current)


TOTALS_COLUMNS = ["household_id", "month", "category_id", "total_amount", "transaction_count"]


def _totals(postings: DataFrame) -> DataFrame:
    return (
        debits(postings)
        .groupBy("household_id", month_start(F.col("transaction_date")).alias("month"), "category_id")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
    )


def monthly_category_totals(
    spark: SparkSession, feed: str, current: str, totals: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Debit totals per household, month and category kept current from the stream."""
    group_of = {
        "household_id": F.col("household_id"),
        "month": month_start(F.col("transaction_date")),
        "category_id": F.col("category_id"),
    }

    def apply(df: DataFrame, batch_id: int) -> None:
        state.refresh_keyed(
            df, str(batch_id), current, totals, ["household_id", "month", "category_id"], group_of, _totals, TOTALS_COLUMNS
        )

    run_stream(spark, feed, checkpoint, apply, max_files)
    return state.read_derived(spark, totals, TOTALS_COLUMNS)


def _replace_table(df: DataFrame, path: str) -> None:
    staging = f"{path.rstrip('/')}_staging"
    df.write.mode("overwrite").parquet(staging)
    df.sparkSession.read.parquet(staging).write.mode("overwrite").parquet(path)


ALERT_COLUMNS = ["household_id", "position", "budget_id", "type", "severity", "message"]


def budget_alert_stream(
    spark: SparkSession,
    feed: str,
    categories: DataFrame,
    budgets: DataFrame,
    current: str,
    alerts: str,
    checkpoint: str,
    as_of=None,
    max_files: int = 1,
) -> DataFrame:
    """The as_of month's budget alerts, replaced after every micro-batch.

    Alerts depend only on the as_of month's postings, so each batch re-reads
    that one month partition of the current state and joins it with the
    current budgets.
    """
    month = month_bounds(as_of)[0]

    def apply(df: DataFrame, _: int) -> None:
        state.merge_postings(df, current)
        postings = state.read_months(spark, current, [month])
        report = bud.budget_report(postings, categories, budgets, as_of)
        _replace_table(rep.budget_alerts(report).select(*ALERT_COLUMNS), alerts)

    run_stream(spark, feed, checkpoint, apply, max_files)
    return spark.read.parquet(alerts)


def anomaly_stream(
    spark: SparkSession,
    feed: str,
    categories: DataFrame,
    current: str,
    stats: str,
    anomalies: str,
    checkpoint: str,
    threshold: float = 2.0,
    n: int = 50,
    max_files: int = 1,
) -> DataFrame:
    """The per-household anomaly list kept current while statistics shift.

    Per (household, category) the job keeps exact sums and the n lowest and
    n highest debits (``streaming.extremes``), one snapshot per micro-batch
    under ``stats``. A batch changes the sums by its new and superseded debit
    versions and rebuilds the lists of the households it touches from the
    stored extremes, without reading their postings again. ``anomalies``
    holds the latest list.
    """
    log = f"{stats.rstrip('/')}_snapshots"

    def apply(df: DataFrame, batch_id: int) -> None:
        sid = f"{batch_id:012d}"
        target = f"{stats.rstrip('/')}/snapshot={sid}"
        if not state.batch_applied(spark, log, sid):
            previous = extremes.latest_snapshot(spark, log)
            prev_path = f"{stats.rstrip('/')}/snapshot={previous}" if previous else None
            extremes.advance(spark, df, current, prev_path, target, categories, threshold, n)
            state.record_batch(spark, log, sid)
        state.merge_postings(df, current)
        _replace_table(spark.read.parquet(f"{target}/list").select(*extremes.LIST_COLUMNS), anomalies)

    run_stream(spark, feed, checkpoint, apply, max_files)
    return spark.read.parquet(anomalies)


# Reference SQL: debit totals per household, month and category over the current state.
STREAM_MONTHLY_CATEGORY_TOTALS_SQL = f"""WITH {POSTINGS_CTE}
SELECT household_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, category_id,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount, count(*) AS transaction_count
FROM p WHERE transaction_type = 'debit' GROUP BY ALL
"""
