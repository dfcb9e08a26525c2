"""Budgets against actual spending.

One core serves four views of a budget month. Spend is aggregated per
(household, category) *before* it meets the budgets, so the fact table is
reduced map-side and the budget join works on aggregates only.

* :func:`budget_variance` - every active budget, NULL percent for a zero budget.
* :func:`budget_performance` - monthly budgets only, with a debit count.
* :func:`budget_report` - percent 0 for non-positive budgets, numbered per household.
* :func:`budget_forecast` - month-end projection from spend to date.

All four ignore start and end dates, leave out budgets on root or unknown
categories, and give one row per budget (a category budgeted twice gets two
rows with the same spend).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.dates import as_date, month_bounds, month_start
from centsible.functions.sqlref import MONTH_HI, MONTH_LO, POSTINGS_CTE, round_ratio_sql
from centsible.session import stage
from centsible.operators.postings import booked_between, is_debit

_SPEND = "decimal(22,2)"


def active_child_budgets(budgets: DataFrame, categories: DataFrame) -> DataFrame:
    """Budgets with is_active true on a category that has a parent, with its name."""
    child = categories.where(F.col("parent_category_id").isNotNull()).select("category_id", "category_name")
    return budgets.where(F.col("is_active") == F.lit(True)).join(child, "category_id")


def debit_spend(postings: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Debit total and count per (household, category) booked in ``[lo, hi)``."""
    return (
        booked_between(postings, lo, hi)
        .where(is_debit())
        .groupBy("household_id", "category_id")
        .agg(F.sum("amount").alias("actual_spend"), F.count(F.lit(1)).alias("num_transactions"))
    )


def _budget_core(postings, categories, budgets, as_of, monthly_only=False, through=None) -> DataFrame:
    lo, hi = month_bounds(as_of)
    if through is not None:
        hi = through
    b = active_child_budgets(budgets, categories)
    if monthly_only:
        b = b.where(F.col("budget_period") == "monthly")
    spend = debit_spend(postings, lo, hi)
    return b.join(spend, ["household_id", "category_id"], "left").select(
        "budget_id",
        "household_id",
        "category_name",
        "budget_amount",
        F.coalesce(F.col("actual_spend"), F.lit(0).cast(_SPEND)).cast(_SPEND).alias("actual_spend"),
        F.coalesce(F.col("num_transactions"), F.lit(0).cast("long")).alias("num_transactions"),
    )


def budget_variance(postings: DataFrame, categories: DataFrame, budgets: DataFrame, as_of=None) -> DataFrame:
    """Each active budget against its household's debit spend in as_of's month."""
    core = _budget_core(postings, categories, budgets, as_of)
    return core.select(
        "budget_id",
        "household_id",
        "category_name",
        "budget_amount",
        "actual_spend",
        (F.col("budget_amount") - F.col("actual_spend")).alias("variance"),
        money.pct(F.col("actual_spend"), F.col("budget_amount"), 1).alias("pct_used"),
    )


def budget_performance(postings: DataFrame, categories: DataFrame, budgets: DataFrame, as_of=None) -> DataFrame:
    """Active budgets with period exactly 'monthly', with the number of debits."""
    core = _budget_core(postings, categories, budgets, as_of, monthly_only=True)
    return core.select(
        "budget_id",
        "household_id",
        "category_name",
        "budget_amount",
        "actual_spend",
        (F.col("budget_amount") - F.col("actual_spend")).alias("variance"),
        money.pct(F.col("actual_spend"), F.col("budget_amount"), 1).alias("pct_used"),
        "num_transactions",
    )


def budget_report(postings: DataFrame, categories: DataFrame, budgets: DataFrame, as_of=None) -> DataFrame:
    """Budget rows of the monthly report, numbered per household by percent used."""
    core = _budget_core(postings, categories, budgets, as_of)
    pct_used = F.when(F.col("budget_amount") > 0, money.pct(F.col("actual_spend"), F.col("budget_amount"), 1)).otherwise(
        F.lit(0).cast("decimal(10,1)")
    )
    rows = core.select(
        "budget_id",
        "household_id",
        "category_name",
        F.col("budget_amount").alias("budget"),
        "actual_spend",
        (F.col("budget_amount") - F.col("actual_spend")).alias("variance"),
        pct_used.alias("pct_used"),
    )
    w = Window.partitionBy("household_id").orderBy(F.col("pct_used").desc(), F.col("budget_id").asc())
    return rows.withColumn("report_position", F.row_number().over(w).cast("int"))


def budget_forecast(postings: DataFrame, categories: DataFrame, budgets: DataFrame, as_of=None) -> DataFrame:
    """Month-end projection: spend to date / days elapsed * days in month."""
    day = as_date(as_of)
    elapsed = day.day
    days = calendar.monthrange(day.year, day.month)[1]
    core = _budget_core(postings, categories, budgets, day, through=day + dt.timedelta(days=1))
    projected = (money.round_div(money.cents(F.col("actual_spend")) * days, F.lit(elapsed)) / F.lit(100)).cast(_SPEND)
    return core.select(
        "budget_id",
        "household_id",
        "category_name",
        "budget_amount",
        F.col("actual_spend").alias("spend_to_date"),
        F.lit(elapsed).cast("int").alias("days_elapsed"),
        F.lit(days).cast("int").alias("days_in_month"),
        projected.alias("projected_spend"),
    ).select(
        "*",
        money.pct(F.col("projected_spend"), F.col("budget_amount"), 1).alias("projected_pct"),
        (F.col("projected_spend") > F.col("budget_amount")).alias("over_budget"),
    )


def budget_variance_history(feed: DataFrame, postings: DataFrame, categories: DataFrame, budgets: DataFrame) -> DataFrame:
    """Budget against actual for every month a monthly budget covers.

    A budget covers the months from its start through its end, or through the
    month of the latest booking date of the feed when it has no end.
    """
    last_month = month_start(feed.select(F.max("transaction_date")).scalar())
    b = active_child_budgets(budgets, categories).where(F.col("budget_period") == "monthly")
    first = month_start(F.col("start_date"))
    final = F.coalesce(month_start(F.col("end_date")), last_month)
    months = b.select(
        "budget_id",
        "household_id",
        "category_id",
        "budget_amount",
        F.explode(
            F.when(final >= first, F.sequence(first, final, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
        ).alias("month"),
    )
    spend = (
        postings.where(is_debit())
        .groupBy("household_id", "category_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(F.sum("amount").alias("actual_spend"))
    )
    return months.join(spend, ["household_id", "category_id", "month"], "left").select(
        "budget_id",
        "month",
        "household_id",
        "budget_amount",
        F.coalesce(F.col("actual_spend"), F.lit(0).cast(_SPEND)).cast(_SPEND).alias("actual_spend"),
    ).select(
        "*",
        (F.col("budget_amount") - F.col("actual_spend")).alias("variance"),
        money.pct(F.col("actual_spend"), F.col("budget_amount"), 1).alias("pct_used"),
    )


def budget_health_overview(report: DataFrame) -> DataFrame:
    """Per household: budgets exceeded, near their limit (90 to 100) and within, with totals."""
    pct = F.col("pct_used")
    return report.groupBy("household_id").agg(
        F.count(F.lit(1)).alias("budget_count"),
        F.count(F.when(pct > 100, 1)).alias("exceeded"),
        F.count(F.when((pct >= 90) & (pct <= 100), 1)).alias("warned"),
        F.count(F.when(~((pct > 100) | ((pct >= 90) & (pct <= 100))), 1)).alias("within"),
        F.sum("budget").cast("decimal(22,2)").alias("total_budget"),
        F.sum("actual_spend").cast("decimal(32,2)").alias("total_actual"),
    )


def budget_listing(budgets: DataFrame, categories: DataFrame) -> DataFrame:
    """Budgets with their category names, roots and inactive budgets included."""
    return budgets.join(categories.select("category_id", "category_name"), "category_id").select(
        "budget_id", "household_id", "category_name", "budget_amount", "budget_period", "start_date", "is_active"
    )


def budgets_from_names(requests: DataFrame, categories: DataFrame, budgets: DataFrame, as_of=None) -> DataFrame:
    """Monthly budgets from requests naming a child category exactly.

    Exact repeated requests count once; a name shared by two child categories
    gives two budgets. New ids continue after the largest existing budget_id
    in (household_id, request_id, category_id) order, computed with a
    distributed sort and per-partition offsets, never in a single task.
    """
    start = month_bounds(as_of)[0]
    child = categories.where(F.col("parent_category_id").isNotNull()).select("category_id", "category_name")
    matched = requests.dropDuplicates().join(child, "category_name").select(
        "household_id", "request_id", "category_id", F.col("amount").alias("budget_amount")
    )
    base = budgets.select(F.max("budget_id")).scalar()
    ranked = dense_ids(matched, ["household_id", "request_id", "category_id"], "_rank")
    return ranked.select(
        (F.coalesce(base, F.lit(0)) + F.col("_rank")).cast("long").alias("budget_id"),
        "household_id",
        "category_id",
        F.lit("monthly").alias("budget_period"),
        "budget_amount",
        F.lit(start).alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_active"),
    )


def dense_ids(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number rows 1..n in ``order`` without a single-partition window.

    Rows are range-partitioned on the order keys and numbered inside each
    partition; each partition's offset is the row count of the partitions
    before it (one small aggregate of per-partition counts). The partitioned
    input is written first, so the range boundaries cannot move between the two
    passes.
    """
    parts = stage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "dense_ids")
    within = parts.withColumn(
        "_i", F.row_number().over(Window.partitionBy("_part").orderBy(*[F.col(c) for c in order]))
    )
    counts = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    return within.join(offsets, "_part").select(
        *[c for c in df.columns], (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_i")).alias(name)
    )


def assign_ids(df: DataFrame, id_col: str, order_by: list[str], start: int = 1) -> DataFrame:
    """Surrogate keys ``start, start + 1, ...`` in ``order_by`` order, computed distributed."""
    return dense_ids(df, order_by, "_rank").withColumn(id_col, (F.col("_rank") + (start - 1)).cast("long")).drop("_rank")


_CORE_SQL = f"""
WITH {POSTINGS_CTE},
spend AS (
  SELECT household_id, category_id, sum(amount) AS actual_spend, count(*) AS num_transactions
  FROM p
  WHERE transaction_type = 'debit' AND transaction_date >= {MONTH_LO} AND transaction_date < {MONTH_HI}
  GROUP BY household_id, category_id
),
core AS (
  SELECT b.budget_id, b.household_id, c.category_name, b.budget_amount, b.budget_period,
         CAST(coalesce(s.actual_spend, 0) AS DECIMAL(22,2)) AS actual_spend,
         CAST(coalesce(s.num_transactions, 0) AS BIGINT) AS num_transactions
  FROM budgets b
  JOIN categories c ON c.category_id = b.category_id AND c.parent_category_id IS NOT NULL
  LEFT JOIN spend s ON s.household_id = b.household_id AND s.category_id = b.category_id
  WHERE b.is_active
)"""

# Reference SQL: budget variance at the default as_of.
BUDGET_VARIANCE_SQL = f"""{_CORE_SQL}
SELECT budget_id, household_id, category_name, budget_amount, actual_spend,
       CAST(budget_amount - actual_spend AS DECIMAL(23,2)) AS variance,
       {round_ratio_sql('actual_spend', 'budget_amount', 1, 100)} AS pct_used
FROM core
"""

# Reference SQL: monthly budget performance at the default as_of.
BUDGET_PERFORMANCE_SQL = f"""{_CORE_SQL}
SELECT budget_id, household_id, category_name, budget_amount, actual_spend,
       CAST(budget_amount - actual_spend AS DECIMAL(23,2)) AS variance,
       {round_ratio_sql('actual_spend', 'budget_amount', 1, 100)} AS pct_used,
       num_transactions
FROM core WHERE budget_period = 'monthly'
"""

_REPORT_SQL = f"""{_CORE_SQL},
report AS (
  SELECT budget_id, household_id, category_name, budget_amount AS budget, actual_spend,
         CAST(budget_amount - actual_spend AS DECIMAL(23,2)) AS variance,
         CASE WHEN budget_amount > 0 THEN {round_ratio_sql('actual_spend', 'budget_amount', 1, 100)}
              ELSE CAST(0 AS DECIMAL(10,1)) END AS pct_used
  FROM core
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY household_id ORDER BY pct_used DESC, budget_id) AS INTEGER)
         AS report_position
  FROM report
)"""

# Reference SQL: budget rows of the monthly report at the default as_of.
BUDGET_REPORT_SQL = f"""{_REPORT_SQL}
SELECT * FROM ranked
"""

# Reference SQL: budget health per household at the default as_of.
BUDGET_HEALTH_OVERVIEW_SQL = f"""{_REPORT_SQL}
SELECT household_id, count(*) AS budget_count,
       count(*) FILTER (WHERE pct_used > 100) AS exceeded,
       count(*) FILTER (WHERE pct_used >= 90 AND pct_used <= 100) AS warned,
       count(*) FILTER (WHERE pct_used < 90) AS within,
       CAST(sum(budget) AS DECIMAL(22,2)) AS total_budget,
       CAST(sum(actual_spend) AS DECIMAL(32,2)) AS total_actual
FROM ranked GROUP BY household_id
"""

# Reference SQL: month-end projection at the default as_of (day 15 of 31).
BUDGET_FORECAST_SQL = f"""
WITH {POSTINGS_CTE},
spend AS (
  SELECT household_id, category_id, sum(amount) AS s FROM p
  WHERE transaction_type = 'debit' AND transaction_date >= {MONTH_LO} AND transaction_date <= DATE '2025-10-15'
  GROUP BY household_id, category_id
),
core AS (
  SELECT b.budget_id, b.household_id, c.category_name, b.budget_amount,
         CAST(coalesce(s.s, 0) AS DECIMAL(22,2)) AS spend_to_date
  FROM budgets b
  JOIN categories c ON c.category_id = b.category_id AND c.parent_category_id IS NOT NULL
  LEFT JOIN spend s ON s.household_id = b.household_id AND s.category_id = b.category_id
  WHERE b.is_active
),
proj AS (
  SELECT *, 15 AS days_elapsed, 31 AS days_in_month,
         CAST({round_ratio_sql('spend_to_date * 31', '15', 2, 1, 'DECIMAL(22,2)')} AS DECIMAL(22,2)) AS projected_spend
  FROM core
)
SELECT budget_id, household_id, category_name, budget_amount, spend_to_date, days_elapsed, days_in_month,
       projected_spend, {round_ratio_sql('projected_spend', 'budget_amount', 1, 100)} AS projected_pct,
       projected_spend > budget_amount AS over_budget
FROM proj
"""

# Reference SQL: budgets with category names.
BUDGET_LISTING_SQL = """
SELECT b.budget_id, b.household_id, c.category_name, b.budget_amount, b.budget_period, b.start_date, b.is_active
FROM budgets b JOIN categories c ON c.category_id = b.category_id
"""

# Reference SQL: budgets made from requests at the default as_of.
BUDGETS_FROM_NAMES_SQL = """
WITH r AS (SELECT DISTINCT * FROM budget_requests),
m AS (
  SELECT r.household_id, r.request_id, c.category_id, r.amount AS budget_amount
  FROM r JOIN categories c ON c.category_name = r.category_name AND c.parent_category_id IS NOT NULL
)
SELECT CAST((SELECT coalesce(max(budget_id), 0) FROM budgets)
            + row_number() OVER (ORDER BY household_id, request_id, category_id) AS BIGINT) AS budget_id,
       household_id, category_id, 'monthly' AS budget_period, budget_amount,
       DATE '2025-10-01' AS start_date, CAST(NULL AS DATE) AS end_date, true AS is_active
FROM m
"""

# Reference SQL: budget against actual for every covered month.
BUDGET_VARIANCE_HISTORY_SQL = f"""
WITH {POSTINGS_CTE},
last AS (SELECT CAST(date_trunc('month', max(transaction_date)) AS DATE) AS m FROM ledger_transactions),
b AS (
  SELECT b.* FROM budgets b
  JOIN categories c ON c.category_id = b.category_id AND c.parent_category_id IS NOT NULL
  WHERE b.is_active AND b.budget_period = 'monthly'
),
months AS (
  SELECT b.budget_id, b.household_id, b.category_id, b.budget_amount, CAST(g.month AS DATE) AS month
  FROM b, last,
       LATERAL (SELECT unnest(generate_series(CAST(date_trunc('month', b.start_date) AS DATE),
                                              coalesce(CAST(date_trunc('month', b.end_date) AS DATE), last.m),
                                              INTERVAL 1 MONTH)) AS month) g
),
spend AS (
  SELECT household_id, category_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         sum(amount) AS s
  FROM p WHERE transaction_type = 'debit' GROUP BY ALL
)
SELECT m.budget_id, m.month, m.household_id, m.budget_amount,
       CAST(coalesce(s.s, 0) AS DECIMAL(22,2)) AS actual_spend,
       CAST(m.budget_amount - coalesce(s.s, 0) AS DECIMAL(23,2)) AS variance,
       {round_ratio_sql('coalesce(s.s, 0)', 'm.budget_amount', 1, 100)} AS pct_used
FROM months m LEFT JOIN spend s
  ON s.household_id = m.household_id AND s.category_id = m.category_id AND s.month = m.month
"""
