"""Typical amounts over trailing months, answered from stored monthly summaries.

The summary of a category's month is a quantile sketch of its debit amounts and their exact
count. Sketches merge, so any run of months is answered without reading a posting again, and a
correction costs the summaries of the months it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.functions.dates import month_start
from centsible.functions.money import cents
from centsible.functions.sqlref import POSTINGS_CTE
from centsible.operators.anomalies import DEFAULT_PS
from centsible.operators.postings import debits
from centsible.session import job_folder
from centsible.sources.markers import is_written
from centsible.sources.tables import read_ledger
from centsible.streaming.state import read_derived, replace_months

# Size of a sketch: ranks are off by 0.1 % of the amounts or less, 99 times in 100; up to about this many amounts are kept as they are.
SKETCH_SIZE = 4096
COLUMNS = ["category_id", "month", "debit_count", "sketch"]


def monthly_summaries(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """category_id, month, debit_count and sketch (of amounts in cents) over all households."""
    known = debits(postings).join(categories.select("category_id"), "category_id")
    return known.groupBy("category_id", month_start(F.col("transaction_date")).alias("month")).agg(
        F.count("*").alias("debit_count"), F.kll_sketch_agg_bigint(cents(F.col("amount")).cast("long"), SKETCH_SIZE).alias("sketch")
    )


def store_summaries(postings: DataFrame, categories: DataFrame, table: str, months: list[dt.date] | None = None) -> None:
    """Write the summaries of all months, or replace those of the given months, whose postings are read alone."""
    if months is None:
        months = sorted(r[0] for r in postings.select(month_start(F.col("transaction_date"))).distinct().collect())
    else:
        postings = postings.where(month_start(F.col("transaction_date")).isin(months))
    first = not is_written(postings.sparkSession, table)
    replace_months(monthly_summaries(postings, categories).select(*COLUMNS), table, months, first, ["category_id"])


def rolling_percentiles(summaries: DataFrame, windows=(1, 3, 12), ps=DEFAULT_PS) -> DataFrame:
    """Percentiles of debit amounts per category over the ``windows`` months up to each month.

    Each is the amount of one of the debits. Months run from the first to the last with a
    debit; a category has rows for those whose window holds a debit of it.
    """
    last = summaries.agg(F.max("month")).scalar()
    # A summary counts in the windows that end in its own month and up to window - 1 months later.
    reach = F.explode(F.array(*[F.struct(F.lit(w).alias("w"), F.lit(k).alias("k")) for w in windows for k in range(w)]))
    spread = summaries.withColumn("_to", reach).withColumn("month", F.add_months("month", F.col("_to.k"))).where(F.col("month") <= last)
    merged = spread.groupBy("category_id", "month", F.col("_to.w").alias("window_months")).agg(
        F.sum("debit_count").alias("debit_count"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")
    )
    amount = lambda p: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(p))) / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,2)")
    answers = F.inline(F.array(*[F.struct(F.lit(float(p)).alias("p"), amount(p).alias("amount_at")) for p in ps]))
    return merged.select("category_id", "month", "window_months", answers, "debit_count")


def rolling_amount_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the summaries of a ledger, then answer every window from them."""
    L = read_ledger(spark, folder)
    table = f"{job_folder(spark, 'rolling_percentiles')}/summaries"
    store_summaries(L.postings, L.categories, table)
    return rolling_percentiles(read_derived(spark, table, COLUMNS))


# Reference SQL: every debit of each window, with the ranks that its amount covers. An answer's amount must cover a rank near ceil(p * n).
ROLLING_RANKS_SQL = f"""WITH {POSTINGS_CTE},
d AS (
  SELECT category_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m, amount FROM p JOIN categories USING (category_id)
  WHERE transaction_type = 'debit'
),
months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS month FROM d),
w AS (
  SELECT category_id, month, window_months, amount, count(*) AS c
  FROM months CROSS JOIN (VALUES (1), (3), (12)) v(window_months) JOIN d ON m <= month AND m > month - window_months * INTERVAL 1 MONTH GROUP BY ALL
)
SELECT category_id, month, window_months, amount, sum(c) OVER own - c + 1 AS low, sum(c) OVER own AS high,
       sum(c) OVER (PARTITION BY category_id, month, window_months) AS debit_count
FROM w WINDOW own AS (PARTITION BY category_id, month, window_months ORDER BY amount)
"""
