"""Goals, debts and scheduled charges.

The debt projection folds month by month over ``sequence(1, max_months)``
with ``aggregate`` inside each row, in integer cents, so it runs distributed
per debt with no recursion and rounds interest exactly at each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.dates import as_date, month_bounds
from centsible.functions.sqlref import AS_OF, round_ratio_sql
from centsible.operators.savings import households


def goal_progress(goals: DataFrame, as_of=None) -> DataFrame:
    """Progress of active goals: remaining, percent complete, days left, monthly saving needed."""
    day = as_date(as_of)
    remaining = F.col("target_amount") - F.col("current_amount")
    days = F.datediff(F.col("target_date"), F.lit(day)).cast("int")
    need = (money.round_div(money.cents(remaining) * 30, days) / F.lit(100)).cast("decimal(16,2)")
    return goals.where(F.col("is_active") == F.lit(True)).select(
        "goal_id",
        "household_id",
        "goal_name",
        "goal_type",
        "target_amount",
        "current_amount",
        "target_date",
        "priority",
        remaining.alias("amount_remaining"),
        money.pct(F.col("current_amount"), F.col("target_amount"), 2).alias("pct_complete"),
        days.alias("days_remaining"),
        F.when(days > 0, need).otherwise(F.lit(0).cast("decimal(16,2)")).alias("monthly_savings_needed"),
    )


def _step(acc: Column, rate_bp: Column, pay: Column) -> Column:
    bal = acc["bal"]
    interest = money.round_div(bal * rate_bp, F.lit(120000))
    grown = bal + interest
    paid = F.least(pay, grown)
    left = grown - paid
    live = ~acc["done"]
    return F.struct(
        F.when(live, left).otherwise(bal).cast("decimal(30,0)").alias("bal"),
        F.when(live, acc["months"] + 1).otherwise(acc["months"]).alias("months"),
        F.when(live, acc["interest"] + interest).otherwise(acc["interest"]).cast("decimal(30,0)").alias("interest"),
        F.when(live, acc["paid"] + paid).otherwise(acc["paid"]).cast("decimal(30,0)").alias("paid"),
        (acc["done"] | (live & (left <= 0))).alias("done"),
    )


def debt_payoff_schedule(debts: DataFrame, as_of=None, max_months: int = 360) -> DataFrame:
    """Month-by-month projection of each active debt under its minimum payment."""
    start = month_bounds(as_of)[0]
    bal0 = money.cents(F.col("current_balance"))
    rate_bp = (F.col("interest_rate") * 10000).cast("decimal(30,0)")
    pay = money.cents(F.col("minimum_payment"))
    init = F.struct(
        bal0.alias("bal"),
        F.lit(0).alias("months"),
        F.lit(0).cast("decimal(30,0)").alias("interest"),
        F.lit(0).cast("decimal(30,0)").alias("paid"),
        (bal0 <= 0).alias("done"),
    )
    folded = F.aggregate(F.sequence(F.lit(1), F.lit(max_months)), init, lambda acc, _: _step(acc, rate_bp, pay))
    active = debts.where(F.col("is_active") == F.lit(True)).select("debt_id", "household_id", "debt_name", folded.alias("_s"))
    clears = F.col("_s.done")
    months = F.when(clears, F.col("_s.months")).cast("int")
    return active.select(
        "debt_id",
        "household_id",
        "debt_name",
        months.alias("months_to_payoff"),
        F.when(clears, F.add_months(F.lit(start), F.col("_s.months"))).alias("payoff_month"),
        (F.col("_s.interest") / 100).cast("decimal(22,2)").alias("total_interest"),
        (F.col("_s.paid") / 100).cast("decimal(22,2)").alias("total_paid"),
        clears.alias("clears"),
    )


def goals_debts_overview(goals: DataFrame, debts: DataFrame, accounts: DataFrame, as_of=None) -> DataFrame:
    """Per household: active goals and remaining amount; active debts, balance, stuck debts, last payoff."""
    g = goal_progress(goals, as_of).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("active_goals"), F.sum("amount_remaining").alias("_rem")
    )
    sched = debt_payoff_schedule(debts, as_of)
    d = (
        debts.where(F.col("is_active") == F.lit(True))
        .select("debt_id", "current_balance")
        .join(sched.select("debt_id", "household_id", "clears", "payoff_month"), "debt_id")
        .groupBy("household_id")
        .agg(
            F.count(F.lit(1)).alias("active_debts"),
            F.sum("current_balance").alias("_bal"),
            F.count(F.when(~F.col("clears"), 1)).alias("stuck_debts"),
            F.max(F.when(F.col("clears"), F.col("payoff_month"))).alias("last_payoff_month"),
        )
    )
    ids = households(accounts, goals, debts)
    return ids.join(g, "household_id", "left").join(d, "household_id", "left").select(
        "household_id",
        F.coalesce(F.col("active_goals"), F.lit(0).cast("long")).alias("active_goals"),
        F.coalesce(F.col("_rem"), F.lit(0)).cast("decimal(23,2)").alias("goal_remaining"),
        F.coalesce(F.col("active_debts"), F.lit(0).cast("long")).alias("active_debts"),
        F.coalesce(F.col("_bal"), F.lit(0)).cast("decimal(22,2)").alias("debt_balance"),
        F.coalesce(F.col("stuck_debts"), F.lit(0).cast("long")).alias("stuck_debts"),
        "last_payoff_month",
    )


# Yearly occurrences of each schedule frequency, compared exactly.
YEARLY_COUNTS = {"daily": 365, "weekly": 52, "biweekly": 26, "monthly": 12, "quarterly": 4, "yearly": 1}


def recurring_cost(recurring: DataFrame, as_of=None) -> DataFrame:
    """Monthly equivalent of each household's recurring charges in effect at as_of."""
    day = F.lit(as_date(as_of))
    live = recurring.where(
        (F.col("is_active") == F.lit(True))
        & (F.col("start_date") <= day)
        & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    )
    per_year = F.create_map(*[x for k, v in YEARLY_COUNTS.items() for x in (F.lit(k), F.lit(v))])[F.col("frequency")]
    agg = live.groupBy("household_id").agg(
        F.sum(F.when(per_year.isNotNull(), F.col("amount") * per_year)).alias("_yearly"),
        F.count(per_year).alias("item_count"),
        F.count(F.when(per_year.isNull(), 1)).alias("skipped_count"),
    )
    monthly = (money.round_div(money.cents(F.coalesce(F.col("_yearly"), F.lit(0))), F.lit(12)) / F.lit(100)).cast(
        "decimal(22,2)"
    )
    return agg.select("household_id", monthly.alias("monthly_cost"), "item_count", "skipped_count")


# Reference SQL: goal progress at the default as_of.
GOAL_PROGRESS_SQL = f"""
SELECT goal_id, household_id, goal_name, goal_type, target_amount, current_amount, target_date, priority,
       CAST(target_amount - current_amount AS DECIMAL(13,2)) AS amount_remaining,
       {round_ratio_sql('current_amount', 'target_amount', 2, 100)} AS pct_complete,
       CAST(target_date - {AS_OF} AS INTEGER) AS days_remaining,
       CASE WHEN target_date - {AS_OF} > 0
            THEN CAST(CAST(sign((target_amount - current_amount))
                 * ((2 * abs(CAST((target_amount - current_amount) * 100 AS HUGEINT)) * 30 + (target_date - {AS_OF}))
                    // (2 * (target_date - {AS_OF}))) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2))
            ELSE CAST(0 AS DECIMAL(16,2)) END AS monthly_savings_needed
FROM financial_goals WHERE is_active
"""

# Reference SQL: recurring cost at the default as_of.
RECURRING_COST_SQL = f"""
WITH r AS (
  SELECT household_id, amount,
         CASE frequency WHEN 'daily' THEN 365 WHEN 'weekly' THEN 52 WHEN 'biweekly' THEN 26
                        WHEN 'monthly' THEN 12 WHEN 'quarterly' THEN 4 WHEN 'yearly' THEN 1 END AS k
  FROM recurring_transactions
  WHERE is_active AND start_date <= {AS_OF} AND (end_date IS NULL OR end_date >= {AS_OF})
),
g AS (
  SELECT household_id, coalesce(sum(amount * k), 0) AS y, count(k) AS item_count,
         count(*) FILTER (WHERE k IS NULL) AS skipped_count
  FROM r GROUP BY household_id
)
SELECT household_id,
       CAST(CAST(sign(y) * ((2 * abs(CAST(y * 100 AS HUGEINT)) + 12) // 24) AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2))
       AS monthly_cost, item_count, skipped_count
FROM g
"""

_SCHEDULE_SQL = """WITH RECURSIVE s(debt_id, k, bal, interest, paid, done, bp, pay) AS (
  SELECT debt_id, 0, CAST(current_balance * 100 AS HUGEINT), CAST(0 AS HUGEINT), CAST(0 AS HUGEINT),
         current_balance <= 0, CAST(interest_rate * 10000 AS HUGEINT), CAST(minimum_payment * 100 AS HUGEINT)
  FROM debts WHERE is_active
  UNION ALL
  SELECT debt_id, k + 1, bal + i - least(pay, bal + i), interest + i, paid + least(pay, bal + i),
         bal + i - least(pay, bal + i) <= 0, bp, pay
  FROM (SELECT *, sign(bal * bp) * ((2 * abs(bal * bp) + 120000) // 240000) AS i FROM s WHERE NOT done AND k < 360)
),
last AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY debt_id ORDER BY k DESC) = 1),
sched AS (
  SELECT d.debt_id, d.household_id, d.debt_name,
         CASE WHEN l.done THEN CAST(l.k AS INTEGER) END AS months_to_payoff,
         CASE WHEN l.done THEN CAST(DATE '2025-10-01' + to_months(CAST(l.k AS INTEGER)) AS DATE) END AS payoff_month,
         CAST(CAST(l.interest AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) AS total_interest,
         CAST(CAST(l.paid AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) AS total_paid,
         l.done AS clears
  FROM debts d JOIN last l USING (debt_id)
)"""

# Reference SQL: debt payoff schedule at the default as_of.
DEBT_PAYOFF_SCHEDULE_SQL = _SCHEDULE_SQL + "\nSELECT * FROM sched\n"

# Reference SQL: goals and debts per household at the default as_of.
GOALS_DEBTS_OVERVIEW_SQL = _SCHEDULE_SQL + f""",
h AS (SELECT household_id FROM accounts UNION SELECT household_id FROM financial_goals
      UNION SELECT household_id FROM debts),
g AS (SELECT household_id, count(*) AS n, sum(target_amount - current_amount) AS rem
      FROM financial_goals WHERE is_active GROUP BY household_id),
d AS (SELECT d.household_id, count(*) AS n, sum(d.current_balance) AS bal,
             count(*) FILTER (WHERE NOT s.clears) AS stuck,
             max(s.payoff_month) FILTER (WHERE s.clears) AS last_payoff
      FROM debts d JOIN sched s USING (debt_id) WHERE d.is_active GROUP BY d.household_id)
SELECT h.household_id, coalesce(g.n, 0) AS active_goals, CAST(coalesce(g.rem, 0) AS DECIMAL(23,2)) AS goal_remaining,
       coalesce(d.n, 0) AS active_debts, CAST(coalesce(d.bal, 0) AS DECIMAL(22,2)) AS debt_balance,
       coalesce(d.stuck, 0) AS stuck_debts, d.last_payoff AS last_payoff_month
FROM h LEFT JOIN g USING (household_id) LEFT JOIN d USING (household_id)
"""
