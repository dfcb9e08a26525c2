"""Sketch-based statistics for large ledgers.

All three use mergeable sketches or counts, so partial aggregation bounds
what any task holds, whatever the skew: a quantile sketch per group, a
HyperLogLog sketch per household-month, and per-merchant counts that
collapse map-side.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centsible.operators.anomalies import DEFAULT_PS
from centsible.operators.merchants import merchant_debits
from centsible.operators.postings import debits
from centsible.functions.dates import month_start

# Quantile sketch accuracy: relative rank error about 1 / ACCURACY.
ACCURACY = 10000


def approx_amount_percentiles(postings: DataFrame, categories: DataFrame, ps=DEFAULT_PS, accuracy: int = ACCURACY) -> DataFrame:
    """Debit-amount percentiles per household and category from a quantile sketch.

    The returned amount is one of the group's amounts, within a rank error of
    about n / accuracy; the debit count is exact.
    """
    d = debits(postings).join(categories.select("category_id"), "category_id")
    arr = F.array(*[F.lit(float(p)) for p in ps])
    g = d.groupBy("household_id", "category_id").agg(
        F.count(F.lit(1)).alias("debit_count"),
        F.percentile_approx("amount", arr, accuracy).alias("_q"),
    )
    return g.select(
        "household_id", "category_id", F.inline(F.arrays_zip(arr.alias("p"), F.col("_q").alias("amount_at"))), "debit_count"
    ).select("household_id", "category_id", "p", F.col("amount_at").cast("decimal(12,2)"), "debit_count")


def approx_distinct_merchants(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact debit count and HyperLogLog estimate of distinct merchants per household-month.

    A sketch lists what it has seen until that takes more room than its registers, so the
    many household-months with few merchants take some bytes each, and not ``(1.04 / rsd) ** 2`` registers.
    """
    precision = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    # Sketches pass over empty texts, which are merchants too; hence the sign before each.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "merchant"), precision)
    return (
        debits(postings)
        .groupBy("household_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("debit_count"), F.hll_sketch_estimate(sketch).alias("merchant_estimate"))
    )


def approx_top_merchants(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants taking at least ``share`` of all debits, across households.

    Counts per merchant are combined map-side, so the hot merchant costs one
    row per task; the total N is a scalar subquery over those counts. The
    counts are exact, which is within any approximation bound.
    """
    counts = merchant_debits(postings).groupBy("merchant").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.select(F.sum("est_count")).scalar()
    shares = counts.select("merchant", "est_count", (F.col("est_count") / total).cast("double").alias("est_share"))
    return shares.where(F.col("est_share") >= F.lit(share))
