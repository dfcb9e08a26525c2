"""Plans for the months ahead: debt payoff month by month, budgets that carry over, and funding of goals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.dates import month_bounds, month_start
from centsible.functions.sqlref import MONTH_LO, POSTINGS_CTE
from centsible.operators.postings import debits
from centsible.operators.savings import SAVINGS_RATE_SQL, savings_rate
from centsible.sources.tables import read_ledger

MAX_FUNDING_MONTHS = 1200


def debt_payoff_timeline(debts: DataFrame, as_of=None, max_months: int = 360) -> DataFrame:
    """One row per month of each active debt, until its minimum payment has cleared it.

    A debt whose payment does not cover the interest grows and ends at ``max_months``.
    """
    start = month_bounds(as_of)[0]
    cents = "decimal(30,0)"
    rate_bp, pay = (F.col("interest_rate") * 10000).cast(cents), money.cents(F.col("minimum_payment"))
    first = F.struct(
        money.cents(F.col("current_balance")).alias("balance"),
        F.array().cast(f"array<struct<opening:{cents},interest:{cents},payment:{cents},closing:{cents}>>").alias("months"),
    )

    def month(state: Column, _: Column) -> Column:
        opening = state["balance"]
        interest = money.round_div(opening * rate_bp, F.lit(120000))
        payment = F.least(pay, opening + interest)
        closing = (opening + interest - payment).cast(cents)
        row = F.struct(
            opening.alias("opening"), interest.alias("interest"), payment.cast(cents).alias("payment"), closing.alias("closing")
        )
        after = F.struct(closing.alias("balance"), F.concat(state["months"], F.array(row)).alias("months"))
        return F.when(opening > 0, after).otherwise(state)

    rows = F.aggregate(F.sequence(F.lit(1), F.lit(max_months)), first, month)["months"]
    active = debts.where((F.col("is_active") == F.lit(True)) & (F.col("current_balance") > 0))
    number = F.col("pos") + 1
    return active.select("debt_id", "household_id", "debt_name", F.posexplode(rows)).select(
        "debt_id",
        number.alias("month_number"),
        "household_id",
        "debt_name",
        F.add_months(F.lit(start), number).alias("month"),
        *((F.col(f"col.{c}") / 100).cast("decimal(22,2)").alias(name) for c, name in (
            ("opening", "opening_balance"), ("interest", "interest"), ("payment", "payment"), ("closing", "closing_balance")
        )),
    )


def budget_rollover(feed: DataFrame, postings: DataFrame, categories: DataFrame, budgets: DataFrame) -> DataFrame:
    """Monthly budgets whose unspent amount carries into the next month; overspending is not carried.

    With X the running sum of (budget - spend), the carried balance is X less
    its lowest value so far (at most 0), so a window gives it without recursion.
    """
    last = month_start(feed.agg(F.max("transaction_date")).scalar())
    months = F.sequence(month_start(F.col("start_date")), F.col("_last"), F.expr("INTERVAL 1 MONTH"))
    plans = (
        budgets.where((F.col("is_active") == F.lit(True)) & (F.col("budget_period") == "monthly"))
        .join(categories.where(F.col("parent_category_id").isNotNull()), "category_id", "left_semi")
        .withColumn("_last", F.least(month_start(F.col("end_date")), last))
        .where(month_start(F.col("start_date")) <= F.col("_last"))
        .select("budget_id", "household_id", "category_id", "budget_amount", F.explode(months).alias("month"))
    )
    spend = (
        debits(postings)
        .groupBy("household_id", "category_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(F.sum("amount").alias("spend"))
    )
    by_month = Window.partitionBy("budget_id").orderBy("month")
    actual = F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(22,2)")
    balance = (
        plans.join(spend, ["household_id", "category_id", "month"], "left")
        .withColumn("actual_spend", actual)
        .withColumn("_x", F.sum(F.col("budget_amount") - F.col("actual_spend")).over(by_month))
        .withColumn("carried_out", (F.col("_x") - F.least(F.lit(0), F.min("_x").over(by_month))).cast("decimal(32,2)"))
        .withColumn("carried_in", F.coalesce(F.lag("carried_out").over(by_month), F.lit(0)).cast("decimal(32,2)"))
    )
    available = (F.col("budget_amount") + F.col("carried_in")).cast("decimal(32,2)").alias("available")
    return balance.select(
        "budget_id", "month", "household_id", "budget_amount", "carried_in", available, "actual_spend", "carried_out"
    )


def goal_funding_plan(postings: DataFrame, categories: DataFrame, goals: DataFrame, as_of=None) -> DataFrame:
    """When each active goal is reached if average monthly savings fund a household's goals one after another."""
    start = month_bounds(as_of)[0]
    saved = savings_rate(postings.where(F.col("transaction_date") < F.lit(start)), categories).groupBy("household_id")
    mean = money.round_div(money.cents(F.sum("net_savings")), F.count("net_savings"))
    savings = saved.agg(mean.alias("_saved"))
    needed = F.greatest(F.col("target_amount") - F.coalesce(F.col("current_amount"), F.lit(0)), F.lit(0)).cast("decimal(13,2)")
    in_turn = Window.partitionBy("household_id").orderBy(
        F.asc_nulls_last("priority"), F.asc_nulls_last("target_date"), F.asc_nulls_last("goal_id")
    )
    plan = (
        goals.where(F.col("is_active") == F.lit(True))
        .withColumn("amount_needed", needed)
        .withColumn("_total", money.cents(F.sum("amount_needed").over(in_turn)))
        .join(savings, "household_id", "left")
        .withColumn("_saved", F.coalesce(F.col("_saved"), F.lit(0)))
        .withColumn("_months", F.when(F.col("_saved") > 0, F.expr("(_total + _saved - 1) div _saved")))
    )
    none_needed = F.col("amount_needed") == 0
    months = F.when(none_needed, 0).when(F.col("_months") <= MAX_FUNDING_MONTHS, F.col("_months").cast("int"))
    in_time = F.coalesce(F.col("reached_month") <= F.col("target_date"), F.lit(False))
    return (
        plan.withColumn("months_to_reach", months)
        .withColumn("reached_month", F.add_months(F.lit(start), F.col("months_to_reach")))
        .select(
            "goal_id",
            "household_id",
            "goal_name",
            (F.col("_saved") / 100).cast("decimal(23,2)").alias("monthly_savings"),
            "amount_needed",
            "months_to_reach",
            "reached_month",
            F.when(none_needed, True).when(F.col("target_date").isNotNull(), in_time).alias("on_track"),
        )
    )


def debt_payoff_timeline_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return debt_payoff_timeline(read_ledger(spark, folder).debts, as_of)


def budget_rollover_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return budget_rollover(L.transactions, L.postings, L.categories, L.budgets)


def goal_funding_plan_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return goal_funding_plan(L.postings, L.categories, L.goals, as_of)


# Reference SQL: payoff timeline at the default as_of, in integer cents.
DEBT_PAYOFF_TIMELINE_SQL = f"""WITH RECURSIVE d AS (
  SELECT debt_id, household_id, debt_name, CAST(current_balance * 100 AS HUGEINT) AS bal,
         CAST(interest_rate * 10000 AS HUGEINT) AS bp, CAST(minimum_payment * 100 AS HUGEINT) AS pay
  FROM debts WHERE is_active AND current_balance > 0
),
s AS (
  SELECT *, 0 AS k, CAST(0 AS HUGEINT) AS opening, CAST(0 AS HUGEINT) AS i, CAST(0 AS HUGEINT) AS paid FROM d
  UNION ALL
  SELECT debt_id, household_id, debt_name, bal + x - least(pay, bal + x), bp, pay, k + 1, bal, x, least(pay, bal + x)
  FROM (SELECT *, (2 * bal * bp + 120000) // 240000 AS x FROM s WHERE k < 360 AND bal > 0)
)
SELECT debt_id, k AS month_number, household_id, debt_name, CAST({MONTH_LO} + to_months(k) AS DATE) AS month,
       CAST(opening AS DECIMAL(38,0)) / 100 AS opening_balance, CAST(i AS DECIMAL(38,0)) / 100 AS interest,
       CAST(paid AS DECIMAL(38,0)) / 100 AS payment, CAST(bal AS DECIMAL(38,0)) / 100 AS closing_balance
FROM s WHERE k > 0
"""

# Reference SQL: the carried balance month after month.
BUDGET_ROLLOVER_SQL = f"""WITH RECURSIVE {POSTINGS_CTE},
s AS (
  SELECT household_id, category_id, date_trunc('month', transaction_date) AS month, sum(amount) AS spend
  FROM p WHERE transaction_type = 'debit' GROUP BY ALL
),
b AS (
  SELECT *, date_trunc('month', start_date) AS lo,
         least(date_trunc('month', end_date), (SELECT date_trunc('month', max(transaction_date)) FROM ledger_transactions)) AS hi
  FROM budgets WHERE is_active AND budget_period = 'monthly'
   AND category_id IN (SELECT category_id FROM categories WHERE parent_category_id IS NOT NULL)
),
m AS (
  SELECT b.budget_id, g.month, b.household_id, b.budget_amount, b.lo, coalesce(s.spend, 0) AS spend
  FROM b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS month) g
  LEFT JOIN s ON s.household_id = b.household_id AND s.category_id = b.category_id AND s.month = g.month
),
r AS (
  SELECT budget_id, month, household_id, budget_amount, CAST(0 AS DECIMAL(32,2)) AS carried_in, spend,
         CAST(greatest(budget_amount - spend, 0) AS DECIMAL(32,2)) AS carried_out
  FROM m WHERE month = lo
  UNION ALL
  SELECT m.budget_id, m.month, m.household_id, m.budget_amount, r.carried_out, m.spend,
         CAST(greatest(m.budget_amount + r.carried_out - m.spend, 0) AS DECIMAL(32,2))
  FROM r JOIN m ON m.budget_id = r.budget_id AND m.month = r.month + INTERVAL 1 MONTH
)
SELECT budget_id, CAST(month AS DATE) AS month, household_id, budget_amount, carried_in,
       budget_amount + carried_in AS available, spend AS actual_spend, carried_out
FROM r
"""

# Reference SQL: goal funding at the default as_of.
GOAL_FUNDING_PLAN_SQL = f"""WITH r AS ({SAVINGS_RATE_SQL}),
a AS (
  SELECT household_id, CAST(sum(net_savings) * 100 AS HUGEINT) AS total, count(*) AS n FROM r WHERE month < {MONTH_LO} GROUP BY ALL
),
g AS (
  SELECT f.*, greatest(target_amount - coalesce(current_amount, 0), 0) AS needed,
         coalesce(sign(a.total) * ((2 * abs(a.total) + a.n) // (2 * a.n)), 0) AS saved
  FROM financial_goals f LEFT JOIN a USING (household_id) WHERE is_active
),
c AS (
  SELECT *, CAST(100 * sum(needed) OVER (PARTITION BY household_id ORDER BY priority NULLS LAST, target_date NULLS LAST, goal_id)
                 AS HUGEINT) AS total FROM g
),
k AS (
  SELECT *, CASE WHEN needed = 0 THEN 0 WHEN saved > 0 AND total <= 1200 * saved
            THEN CAST((total + saved - 1) // saved AS INTEGER) END AS months FROM c
)
SELECT goal_id, household_id, goal_name, CAST(saved AS DECIMAL(38,0)) / 100 AS monthly_savings, needed AS amount_needed,
       months AS months_to_reach, CAST({MONTH_LO} + to_months(months) AS DATE) AS reached_month,
       CASE WHEN needed = 0 THEN true WHEN target_date IS NULL THEN NULL
            ELSE coalesce({MONTH_LO} + to_months(months) <= target_date, false) END AS on_track
FROM k
"""
