"""The posting feed and its current state.

The feed carries re-deliveries (exact copies) and corrected versions of a
posting. Every analysis works on the current state: for each
``transaction_id`` the row with the greatest ``updated_at``. Rows equal in
(``transaction_id``, ``updated_at``) are copies, so the choice among them
cannot change a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Reference SQL (DuckDB) for the current state of the feed, reused by the
# reference queries of the operators built on it.
LATEST_POSTINGS_SQL = """
SELECT * FROM ledger_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC) = 1
"""


def latest_postings(feed: DataFrame) -> DataFrame:
    """One row per transaction_id: the version with the greatest updated_at.

    One hash shuffle on transaction_id (a near-unique key, so no skew); rows
    are sorted by (id, updated_at) inside each task and the first kept.
    Columns a caller does not use are pruned before the shuffle by Catalyst.
    """
    w = Window.partitionBy("transaction_id").orderBy(F.col("updated_at").desc())
    return feed.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")


# Partition column of month-partitioned posting tables (first day of the booking month).
MONTH_PARTITION = "month"


def booked_between(postings: DataFrame, lo: dt.date, hi: dt.date | None = None) -> DataFrame:
    """Postings booked in ``[lo, hi)`` (``hi`` None: no upper bound).

    On a month-partitioned current-state table (one that still carries its
    ``month`` partition column) the same bounds are also put on the
    partition column, so the scan reads only the months concerned.
    """
    d = F.col("transaction_date")
    cond = d >= F.lit(lo)
    if hi is not None:
        cond = cond & (d < F.lit(hi))
    if MONTH_PARTITION in postings.columns:
        m = F.col(MONTH_PARTITION)
        cond = cond & (m >= F.lit(lo.replace(day=1)))
        if hi is not None:
            cond = cond & (m < F.lit(hi))
    return postings.where(cond)


def latest_between(feed: DataFrame, lo: dt.date, hi: dt.date | None = None) -> DataFrame:
    """Current postings booked in ``[lo, hi)``, without sorting out the versions of all history.

    Only the rows booked then are reduced to their newest versions; the dates are filtered
    in the scan. A posting may have been corrected to a date outside since. Such a version is newer
    than the oldest row found, so just the id and stamp of rows that arrived after it are read
    from the rest of the feed, and what they supersede drops out.
    """
    inside = booked_between(feed, lo, hi)
    booked_then = F.col("transaction_date") >= F.lit(lo)
    if hi is not None:
        booked_then = booked_then & (F.col("transaction_date") < F.lit(hi))
    oldest = inside.agg(F.min("updated_at")).scalar()
    moved = feed.where((F.col("updated_at") > oldest) & ~F.coalesce(booked_then, F.lit(False)))
    moved = moved.select(F.col("transaction_id").alias("_id"), F.col("updated_at").alias("_at"))
    return latest_postings(inside).join(moved, (F.col("transaction_id") == F.col("_id")) & (F.col("_at") > F.col("updated_at")), "left_anti")


def is_debit(c: Column | None = None) -> Column:
    """transaction_type is exactly 'debit' (case and blanks count)."""
    return (c if c is not None else F.col("transaction_type")) == F.lit("debit")


def signed_amount() -> Column:
    """Credits add; every other type subtracts, transfer, NULL and off-list ones included."""
    return F.when(F.col("transaction_type") == "credit", F.col("amount")).otherwise(-F.col("amount"))


def debits(postings: DataFrame) -> DataFrame:
    """Postings whose transaction_type is exactly 'debit'."""
    return postings.where(is_debit())
