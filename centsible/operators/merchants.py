"""Merchant analysis: top merchants, visit cadence and subscription detection.

Merchants are compared exactly as stored: case, blanks and accent encodings
make different merchants. One merchant may carry a large share of all rows,
so every statistic is a mergeable aggregate (partial aggregation collapses
the hot merchant map-side); the only ordered pass runs over distinct booking
days of a group, bounded by the calendar, never over its raw postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.sqlref import POSTINGS_CTE
from centsible.operators.postings import debits
from centsible.operators.spending import mean_double


def merchant_debits(postings: DataFrame) -> DataFrame:
    return debits(postings).where(F.col("merchant").isNotNull())


def top_merchants(postings: DataFrame, min_count: int = 3, n: int = 20) -> DataFrame:
    """Per household, the n merchants with the largest debit totals among those with min_count debits."""
    stats = (
        merchant_debits(postings)
        .groupBy("household_id", "merchant")
        .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_spent"))
        .where(F.col("transaction_count") >= min_count)
    )
    avg = (money.round_div(money.cents(F.col("total_spent")), F.col("transaction_count")) / F.lit(100)).cast(
        "decimal(16,2)"
    )
    w = Window.partitionBy("household_id").orderBy(F.col("total_spent").desc(), F.col("merchant").asc())
    return (
        stats.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select("household_id", "merchant", "transaction_count", "total_spent", avg.alias("avg_transaction"))
    )


def merchant_profile(postings: DataFrame, min_count: int = 2) -> DataFrame:
    """Debit statistics and visit cadence per household and merchant."""
    stats = (
        merchant_debits(postings)
        .groupBy("household_id", "merchant")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").alias("total_spent"),
            mean_double("amount").alias("avg_transaction"),
            F.min("transaction_date").alias("first_transaction"),
            F.max("transaction_date").alias("last_transaction"),
            F.stddev_samp(F.col("amount").cast("double")).alias("amount_stddev"),
        )
        .where(F.col("transaction_count") >= min_count)
    )
    days = F.datediff("last_transaction", "first_transaction")
    return stats.select(
        "*",
        days.cast("int").alias("days_active"),
        F.try_divide(days.cast("double"), (F.col("transaction_count") - 1).cast("double")).alias("avg_days_between"),
    )


def detect_subscriptions(
    postings: DataFrame, min_count: int = 3, gap_tolerance: float = 0.2, amount_tolerance: float = 0.1
) -> DataFrame:
    """Merchants paid at a steady interval and a steady amount, with their monthly cost.

    Debits are first reduced to one row per (household, merchant, booking
    day) with the day's count, amount sum and sum of squares, so the postings
    are read once and no ordered pass ever sees a raw posting. Gaps are day
    differences between neighbouring debits in booking order: same-day debits
    give zero gaps, so a group's n - 1 gaps sum to (last - first) and their
    squares to the squared steps between neighbouring distinct days. Both
    variances are computed from exact sums (integers for gaps, decimals for
    amounts) and only the final ratio is a double.
    """
    days = (
        merchant_debits(postings)
        .groupBy("household_id", "merchant", "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("_k"),
            F.sum("amount").alias("_a1"),
            F.sum(F.col("amount") * F.col("amount")).alias("_a2"),
        )
    )
    w = Window.partitionBy("household_id", "merchant").orderBy("transaction_date")
    step = F.datediff(F.col("transaction_date"), F.lag("transaction_date").over(w)).cast("long")
    groups = (
        days.withColumn("_g", step)
        .groupBy("household_id", "merchant")
        .agg(
            F.sum("_k").alias("debit_count"),
            F.sum("_a1").alias("_a1"),
            F.sum("_a2").alias("_a2"),
            F.sum(F.coalesce(F.col("_g"), F.lit(0))).alias("_s1"),
            F.sum(F.coalesce(F.col("_g") * F.col("_g"), F.lit(0))).alias("_s2"),
        )
        .where(F.col("debit_count") >= min_count)
    )
    n = F.col("debit_count")
    m = (n - 1).cast("double")
    gap_var = F.when(n >= 3, ((n - 1) * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double") / (m * (m - 1)))
    amount_var = F.when(
        n >= 2, (F.col("_a2") * n - F.col("_a1") * F.col("_a1")).cast("double") / (n.cast("double") * m)
    )
    rows = groups.select(
        "household_id",
        "merchant",
        "debit_count",
        (F.col("_s1").cast("double") / m).alias("mean_gap_days"),
        F.when(gap_var.isNotNull(), F.sqrt(F.greatest(gap_var, F.lit(0.0)))).alias("gap_stddev"),
        (F.col("_a1").cast("double") / n).alias("mean_amount"),
        F.sqrt(F.greatest(amount_var, F.lit(0.0))).alias("amount_stddev"),
    )
    return rows.where(
        (F.col("mean_gap_days") > 0)
        & (F.col("gap_stddev") <= gap_tolerance * F.col("mean_gap_days"))
        & (F.col("amount_stddev") <= amount_tolerance * F.col("mean_amount"))
    ).withColumn("monthly_cost", F.col("mean_amount") * 365 / 12 / F.col("mean_gap_days"))


_DEBITS_SQL = f"""WITH {POSTINGS_CTE},
d AS (SELECT * FROM p WHERE transaction_type = 'debit' AND merchant IS NOT NULL)"""

# Reference SQL: top merchants per household.
TOP_MERCHANTS_SQL = f"""{_DEBITS_SQL},
s AS (
  SELECT household_id, merchant, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spent
  FROM d GROUP BY ALL HAVING count(*) >= 3
)
SELECT household_id, merchant, transaction_count, total_spent,
       CAST(CAST(sign(total_spent) * ((2 * abs(CAST(total_spent * 100 AS HUGEINT)) + transaction_count)
            // (2 * transaction_count)) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) AS avg_transaction
FROM s
QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY total_spent DESC, merchant) <= 20
"""

# Reference SQL: merchant profile with visit cadence.
MERCHANT_PROFILE_SQL = f"""{_DEBITS_SQL}
SELECT household_id, merchant, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spent,
       avg(CAST(amount AS DOUBLE)) AS avg_transaction, min(transaction_date) AS first_transaction,
       max(transaction_date) AS last_transaction, stddev_samp(CAST(amount AS DOUBLE)) AS amount_stddev,
       CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS days_active,
       CAST(max(transaction_date) - min(transaction_date) AS DOUBLE) / (count(*) - 1) AS avg_days_between
FROM d GROUP BY ALL HAVING count(*) >= 2
"""

# Reference SQL: subscription detection from sorted gaps.
DETECT_SUBSCRIPTIONS_SQL = f"""{_DEBITS_SQL},
g AS (
  SELECT household_id, merchant, amount,
         CAST(transaction_date - lag(transaction_date) OVER (PARTITION BY household_id, merchant
              ORDER BY transaction_date) AS DOUBLE) AS gap
  FROM d
),
s AS (
  SELECT household_id, merchant, count(*) AS debit_count, avg(gap) AS mean_gap_days,
         stddev_samp(gap) AS gap_stddev, avg(CAST(amount AS DOUBLE)) AS mean_amount,
         stddev_samp(CAST(amount AS DOUBLE)) AS amount_stddev
  FROM g GROUP BY ALL
)
SELECT *, mean_amount * 365 / 12 / mean_gap_days AS monthly_cost FROM s
WHERE debit_count >= 3 AND mean_gap_days > 0 AND gap_stddev <= 0.2 * mean_gap_days
  AND amount_stddev <= 0.1 * mean_amount
"""
