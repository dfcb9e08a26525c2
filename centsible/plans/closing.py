"""Closing the books: each month's figures as they were known at closing time, and how they have changed since.

A version of a posting holds from its ``updated_at`` until that of the next version. So one
pass over the feed, ordered within each transaction_id, tells for every version whether
it was the valid one at its month's closing time and whether it is now; the feed is not read again as of
each closing time. Closed figures are written once, month by month, and never changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.functions.dates import month_start
from centsible.functions.sqlref import POSTINGS_CTE
from centsible.session import job_folder, stage
from centsible.sources.markers import is_written, writing
from centsible.sources.tables import read_ledger

CLOSED = "household_id bigint, closed_income decimal(22,2), closed_expenses decimal(22,2), month date"


def closing_time(month, close_days: int):
    """The midnight that ends day ``close_days`` of the month after ``month``."""
    return F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")


def monthly_figures(feed: DataFrame, categories: DataFrame, close_days: int = 5) -> DataFrame:
    """Income and expenses of each household and booking month, at closing time and now.

    A figure is NULL if no posting counted towards it then. Re-delivered versions count once.
    """
    version = Window.partitionBy("transaction_id").orderBy("updated_at")
    versions = feed.select("transaction_id", "household_id", "category_id", "transaction_date", "amount", "transaction_type", "updated_at")
    # Of copies of one version, all but the last are followed by an equal updated_at and so hold for no time.
    versions = versions.withColumn("until", F.lead("updated_at").over(version)).withColumn("month", month_start(F.col("transaction_date")))
    close = closing_time(F.col("month"), close_days)
    kept = versions.withColumns(
        {"at_close": (F.col("updated_at") < close) & (F.col("until").isNull() | (F.col("until") >= close)), "now": F.col("until").isNull()}
    ).where("at_close OR now")
    typed = kept.join(categories.select("category_id", "category_type"), "category_id")
    income = F.col("category_type") == "income"
    expense = (F.col("category_type") == "expense") & (F.col("transaction_type") == "debit")
    total = lambda view, what: F.sum(F.when(F.col(view), F.when(what, F.col("amount")).otherwise(0))).cast("decimal(22,2)")
    return typed.groupBy("household_id", "month").agg(
        total("at_close", income).alias("closed_income"),
        total("at_close", expense).alias("closed_expenses"),
        total("now", income).alias("current_income"),
        total("now", expense).alias("current_expenses"),
    )


def closed_months(spark: SparkSession, table: str) -> list[dt.date]:
    """Months whose figures are written (at most one for each month of the ledger)."""
    log = f"{table}_months"
    return sorted(r[0] for r in spark.read.parquet(log).distinct().collect()) if is_written(spark, log) else []


def close_months(figures: DataFrame, table: str, known_until: dt.datetime, close_days: int = 5) -> list[dt.date]:
    """Write the closed figures of every month due by ``known_until`` that has none yet; returns those months.

    A month is logged after its figures are written. If the job stops in between, the next run writes the same months again,
    each in place of what is there; logged months are never touched.
    """
    spark = figures.sparkSession
    due = figures.where(closing_time(F.col("month"), close_days) <= F.lit(known_until)).select("month").distinct().collect()
    months = sorted({r[0] for r in due} - set(closed_months(spark, table)))
    if months:
        rows = figures.where(F.col("month").isin(months) & F.col("closed_income").isNotNull())
        with writing(spark, table):
            rows.select("household_id", "closed_income", "closed_expenses", "month").repartitionByRange("month", "household_id").write.partitionBy(
                "month"
            ).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
        with writing(spark, f"{table}_months"):
            spark.createDataFrame([(m,) for m in months], "month date").write.mode("append").parquet(f"{table}_months")
    return months


def month_close(feed: DataFrame, categories: DataFrame, table: str, close_days: int = 5) -> DataFrame:
    """Close what is due in ``table``, then compare every closed month with the figures of today.

    ``feed`` holds all versions of the postings. What it has newer than the last closing time shows as a change.
    """
    spark = feed.sparkSession
    figures = stage(monthly_figures(feed, categories, close_days), "month-close")
    known_until = feed.agg(F.max("updated_at")).first()[0]
    if known_until is not None:
        close_months(figures, table, known_until, close_days)
    months = closed_months(spark, table)
    closed = spark.read.schema(CLOSED).parquet(table) if is_written(spark, table) else spark.createDataFrame([], CLOSED)
    current = figures.where(F.col("month").isin(months) & F.col("current_income").isNotNull())
    joined = closed.join(current.select("household_id", "month", "current_income", "current_expenses"), ["household_id", "month"], "full")
    figure = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(22,2)")
    out = joined.select("household_id", "month", *[figure(f"{view}_{what}").alias(f"{view}_{what}") for view in ("closed", "current") for what in ("income", "expenses")])
    return out.withColumns({f"{what}_change": (F.col(f"current_{what}") - F.col(f"closed_{what}")).cast("decimal(23,2)") for what in ("income", "expenses")})


def month_close_job(spark: SparkSession, folder: str) -> DataFrame:
    """Close all months of a ledger in a new table."""
    L = read_ledger(spark, folder)
    return month_close(L.transactions, L.categories, f"{job_folder(spark, 'month_close')}/closed")


_VIEW_SQL = """SELECT household_id, v.month, sum(CASE WHEN category_type = 'income' THEN amount ELSE 0 END) AS income,
         sum(CASE WHEN category_type = 'expense' AND transaction_type = 'debit' THEN amount ELSE 0 END) AS expenses
  FROM {} v JOIN categories c USING (category_id) GROUP BY ALL"""

# Reference SQL: the feed is cut at each month's closing time and reduced to latest versions there.
MONTH_CLOSE_SQL = f"""WITH {POSTINGS_CTE},
m AS (
  SELECT DISTINCT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closing FROM ledger_transactions
),
due AS (SELECT * FROM m WHERE closing <= (SELECT max(updated_at) FROM ledger_transactions)),
known AS (
  SELECT t.*, due.month FROM due JOIN ledger_transactions t ON t.updated_at < due.closing
  QUALIFY row_number() OVER (PARTITION BY due.month, transaction_id ORDER BY updated_at DESC) = 1
),
then_ AS (SELECT * FROM known WHERE date_trunc('month', transaction_date) = month),
now_ AS (SELECT p.*, due.month FROM p JOIN due ON date_trunc('month', transaction_date) = due.month),
a AS ({_VIEW_SQL.format('then_')}),
b AS ({_VIEW_SQL.format('now_')})
SELECT household_id, month, coalesce(a.income, 0) AS closed_income, coalesce(a.expenses, 0) AS closed_expenses,
       coalesce(b.income, 0) AS current_income, coalesce(b.expenses, 0) AS current_expenses,
       coalesce(b.income, 0) - coalesce(a.income, 0) AS income_change, coalesce(b.expenses, 0) - coalesce(a.expenses, 0) AS expenses_change
FROM a FULL JOIN b USING (household_id, month)
"""
