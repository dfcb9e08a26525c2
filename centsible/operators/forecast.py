"""Next-month expense forecast per household and category from monthly history.

Monthly expense debits are reduced to one row per (household, category,
month); months without spend inside a group's observed span are filled with
zero from a calendar ``sequence``, so a group never holds more rows than the
ledger has months. The forecast blends two estimates over the trailing
``window`` months:

* the trailing mean of the last three months, and
* a least-squares trend (``regr_slope`` / ``regr_intercept``) evaluated at
  the next month,

averaged and floored at zero. Everything is an aggregate or a bounded window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.functions.dates import month_start
from centsible.operators.postings import debits
from centsible.sources.tables import read_ledger


def monthly_expense_history(postings: DataFrame, categories: DataFrame, last_month=None) -> DataFrame:
    """Expense debits per household, category and month, zero-filled from first spend to ``last_month``."""
    expense = categories.where(F.col("category_type") == "expense").select("category_id", "category_name")
    monthly = (
        debits(postings)
        .join(expense, "category_id")
        .groupBy("household_id", "category_id", "category_name", month_start(F.col("transaction_date")).alias("month"))
        .agg(F.sum("amount").alias("spend"))
    )
    end = F.lit(last_month) if last_month is not None else month_start(postings.select(F.max("transaction_date")).scalar())
    monthly = monthly.where(F.col("month") <= end)
    spans = monthly.groupBy("household_id", "category_id", "category_name").agg(F.min("month").alias("_first"))
    grid = spans.select(
        "household_id",
        "category_id",
        "category_name",
        F.explode(F.sequence(F.col("_first"), end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return grid.join(monthly, ["household_id", "category_id", "category_name", "month"], "left").select(
        "household_id",
        "category_id",
        "category_name",
        "month",
        F.coalesce(F.col("spend"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("spend"),
    )


def spend_forecast(postings: DataFrame, categories: DataFrame, last_month=None, half_life: int = 6) -> DataFrame:
    """Forecast of next month's expense spend per household and category.

    The mean of the last three months' average and a linear trend over the whole
    history, in which a month counts half as much as one ``half_life`` months later.
    """
    hist = monthly_expense_history(postings, categories, last_month)
    w = Window.partitionBy("household_id", "category_id").orderBy(F.col("month").desc())
    aged = hist.withColumn("_age", F.row_number().over(w))
    x = (-F.col("_age")).cast("double")
    y = F.col("spend").cast("double")
    weight = F.pow(F.lit(0.5), F.col("_age") / half_life)
    g = aged.groupBy("household_id", "category_id", "category_name").agg(
        F.max("month").alias("_last"),
        F.count(F.lit(1)).alias("months_used"),
        F.avg(F.when(F.col("_age") <= 3, y)).alias("trailing_mean"),
        F.sum(weight).alias("_w"),
        F.sum(weight * x).alias("_x"),
        F.sum(weight * y).alias("_y"),
        F.sum(weight * x * x).alias("_xx"),
        F.sum(weight * x * y).alias("_xy"),
    )
    spread = F.col("_w") * F.col("_xx") - F.col("_x") * F.col("_x")
    slope = F.when(F.col("months_used") > 1, (F.col("_w") * F.col("_xy") - F.col("_x") * F.col("_y")) / spread)
    # Next month is at x = 0.
    trend = F.coalesce((F.col("_y") - slope * F.col("_x")) / F.col("_w"), F.col("trailing_mean"))
    blended = F.greatest(F.lit(0.0), (F.col("trailing_mean") + trend) / 2)
    return g.select(
        "household_id",
        "category_id",
        "category_name",
        F.add_months(F.col("_last"), 1).alias("forecast_month"),
        F.round(blended, 2).cast("decimal(22,2)").alias("forecast_spend"),
        F.round(F.col("trailing_mean"), 2).alias("trailing_mean"),
        F.round(F.greatest(F.lit(0.0), trend), 2).alias("trend_estimate"),
        "months_used",
    )


def spend_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return spend_forecast(L.postings, L.categories)
