"""Account balances from postings: activity, reconciliation and daily history.

Postings are aggregated per account (and per day for the history) before
they meet the account table, so the join and the running-balance window work
on one row per account-day at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centsible.functions.sqlref import POSTINGS_CTE
from centsible.operators.postings import signed_amount


def _per_account(postings: DataFrame) -> DataFrame:
    return (
        postings.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.sum(signed_amount()).alias("_net"),
            F.count(F.lit(1)).alias("_n"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )


def account_activity(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Per account, the signed net of its postings, their count and the last booking date."""
    return accounts.join(_per_account(postings), "account_id", "left").select(
        "account_id",
        "household_id",
        "account_name",
        "account_type",
        "current_balance",
        F.coalesce(F.col("_net"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("total_transactions"),
        F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("transaction_count"),
        "last_transaction_date",
    )


def balance_reconciliation(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Stored balance against the signed net of postings; flags accounts that disagree."""
    rows = accounts.join(_per_account(postings), "account_id", "left").select(
        "account_id",
        "household_id",
        "current_balance",
        F.coalesce(F.col("_net"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("posted_net"),
    )
    diff = F.col("current_balance") - F.col("posted_net")
    return rows.select("*", diff.alias("difference"), (diff == 0).alias("matches"))


def account_daily_balances(postings: DataFrame) -> DataFrame:
    """Per account and booking day: the day's signed net and the running balance."""
    days = (
        postings.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "transaction_date")
        .agg(F.sum(signed_amount()).alias("day_net"), F.count(F.lit(1)).alias("posting_count"))
    )
    w = Window.partitionBy("account_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "account_id",
        "transaction_date",
        "day_net",
        F.sum("day_net").over(w).cast("decimal(32,2)").alias("running_balance"),
        "posting_count",
    )


_SIGNED = "CASE WHEN transaction_type = 'credit' THEN amount ELSE -amount END"

_PER_ACCOUNT_SQL = f"""WITH {POSTINGS_CTE},
t AS (
  SELECT account_id, sum({_SIGNED}) AS net, count(*) AS n, max(transaction_date) AS last_date
  FROM p WHERE account_id IS NOT NULL GROUP BY account_id
)"""

# Reference SQL: account activity.
ACCOUNT_ACTIVITY_SQL = f"""{_PER_ACCOUNT_SQL}
SELECT a.account_id, a.household_id, a.account_name, a.account_type, a.current_balance,
       CAST(coalesce(t.net, 0) AS DECIMAL(22,2)) AS total_transactions, coalesce(t.n, 0) AS transaction_count,
       t.last_date AS last_transaction_date
FROM accounts a LEFT JOIN t USING (account_id)
"""

# Reference SQL: balance reconciliation.
BALANCE_RECONCILIATION_SQL = f"""{_PER_ACCOUNT_SQL}
SELECT a.account_id, a.household_id, a.current_balance, CAST(coalesce(t.net, 0) AS DECIMAL(22,2)) AS posted_net,
       CAST(a.current_balance - coalesce(t.net, 0) AS DECIMAL(23,2)) AS difference,
       a.current_balance - coalesce(t.net, 0) = 0 AS matches
FROM accounts a LEFT JOIN t USING (account_id)
"""

# Reference SQL: daily balance history.
ACCOUNT_DAILY_BALANCES_SQL = f"""WITH {POSTINGS_CTE},
d AS (
  SELECT account_id, transaction_date, CAST(sum({_SIGNED}) AS DECIMAL(22,2)) AS day_net, count(*) AS posting_count
  FROM p WHERE account_id IS NOT NULL GROUP BY ALL
)
SELECT account_id, transaction_date, day_net,
       CAST(sum(day_net) OVER (PARTITION BY account_id ORDER BY transaction_date) AS DECIMAL(32,2)) AS running_balance,
       posting_count
FROM d
"""
