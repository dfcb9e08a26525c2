"""Ways to pay off all debts of a household with the same money every month."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.dates import month_bounds
from centsible.functions.sqlref import MONTH_LO
from centsible.sources.tables import read_ledger


def _interest(balance: int, rate: int) -> int:
    """A month's interest in cents at a yearly rate in hundredths of a percent, rounded half away from zero."""
    size = (2 * abs(balance * rate) + 120000) // 240000
    return size if balance * rate >= 0 else -size


def clear_debts(balances: list[int], rates: list[int], minimums: list[int], monthly: int, max_months: int) -> tuple[int, int] | None:
    """Months until all debts are paid and the interest on the way, in cents; None if ``max_months`` don't suffice.

    What the minimum payments leave of the month's money goes to the debts in the order given. Whole numbers of any size
    keep this exact, also for debts that grow for decades.
    """
    total = 0
    for month in range(1, max_months + 1):
        interest = [_interest(b, r) if b > 0 else 0 for b, r in zip(balances, rates)]
        total += sum(interest)
        owed = [b + i for b, i in zip(balances, interest)]
        balances = [b - min(b, m) for b, m in zip(owed, minimums)]
        left = monthly - (sum(owed) - sum(balances))
        for i, balance in enumerate(balances):
            extra = min(left, balance)
            balances[i] -= extra
            left -= extra
        if not any(balances):
            return month, total
    return None


def debt_strategies(debts: DataFrame, as_of=None, extra: Decimal = Decimal("100.00"), max_months: int = 360) -> DataFrame:
    """When each household is free of debt, and what interest it pays, by the order in which it pays extra money.

    A household pays ``extra`` beyond its minimum payments. A cleared debt's money goes to the others.
    """
    @F.udf("struct<months:int,interest:bigint>", useArrow=True)
    def cleared(balances, rates, minimums, monthly):
        return clear_debts([int(b) for b in balances], [int(r) for r in rates], [int(m) for m in minimums], int(monthly), max_months)

    debt = F.struct(
        "debt_id",
        money.cents(F.col("current_balance")).cast("long").alias("balance"),
        (F.col("interest_rate") * 10000).cast("long").alias("rate"),
        money.cents(F.col("minimum_payment")).cast("long").alias("minimum"),
    )
    owing = debts.where((F.col("is_active") == F.lit(True)) & (F.col("current_balance") > 0)).groupBy("household_id")
    owed = owing.agg(F.collect_list(debt).alias("debts"), (F.sum("minimum_payment") + F.lit(extra)).cast("decimal(22,2)").alias("monthly_money"))

    def ordered(name: str, first) -> Column:
        keyed = F.transform("debts", lambda d: F.struct(first(d).alias("first"), d["debt_id"].alias("debt_id"), d.alias("debt")))
        return F.struct(F.lit(name).alias("strategy"), F.transform(F.sort_array(keyed), lambda k: k["debt"]).alias("debts"))

    orders = F.array(ordered("highest_rate", lambda d: -d["rate"]), ordered("smallest_balance", lambda d: d["balance"]))
    plans = owed.select("household_id", "monthly_money", F.inline(orders))
    result = cleared("debts.balance", "debts.rate", "debts.minimum", money.cents(F.col("monthly_money")).cast("long"))
    start = month_bounds(as_of)[0]
    return plans.withColumn("_cleared", result).select(
        "household_id",
        "strategy",
        "monthly_money",
        F.col("_cleared.months").alias("months_to_clear"),
        F.add_months(F.lit(start), F.col("_cleared.months")).alias("debt_free_month"),
        (F.col("_cleared.interest") / F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)").alias("total_interest"),
    )


def debt_strategies_job(spark: SparkSession, folder: str) -> DataFrame:
    return debt_strategies(read_ledger(spark, folder).debts)


# Reference SQL: both strategies at the default as_of and extra money, month after month in cents.
DEBT_STRATEGIES_SQL = f"""WITH RECURSIVE d AS (
  SELECT household_id, strategy, debt_id, CAST(current_balance * 100 AS HUGEINT) AS bal, CAST(interest_rate * 10000 AS HUGEINT) AS bp,
         CAST(minimum_payment * 100 AS HUGEINT) AS pay,
         CAST(sum(minimum_payment * 100) OVER (PARTITION BY household_id, strategy) AS HUGEINT) + 10000 AS monthly,
         row_number() OVER (PARTITION BY household_id, strategy
                            ORDER BY CASE WHEN strategy = 'highest_rate' THEN -interest_rate ELSE current_balance END, debt_id) AS turn
  FROM debts, (VALUES ('highest_rate'), ('smallest_balance')) v(strategy) WHERE is_active AND current_balance > 0
),
s AS (
  SELECT household_id, strategy, turn, bal, bp, pay, monthly, 0 AS k, CAST(0 AS HUGEINT) AS interest, bal AS still FROM d
  UNION ALL
  SELECT household_id, strategy, turn, after, bp, pay, monthly, k + 1, interest + x,
         CAST(sum(after) OVER (PARTITION BY household_id, strategy) AS HUGEINT)
  FROM (
    SELECT *, rest - greatest(least(rest, spare - before), 0) AS after FROM (
      SELECT *, owed - least(owed, pay) AS rest,
             monthly - CAST(sum(least(owed, pay)) OVER (PARTITION BY household_id, strategy) AS HUGEINT) AS spare,
             CAST(coalesce(sum(owed - least(owed, pay)) OVER (PARTITION BY household_id, strategy ORDER BY turn
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS HUGEINT) AS before
      FROM (SELECT *, bal + x AS owed FROM (SELECT *, (2 * bal * bp + 120000) // 240000 AS x FROM s WHERE k < 360 AND still > 0))
    )
  )
),
e AS (
  SELECT household_id, strategy, any_value(monthly) AS monthly, max(k) AS k, sum(interest) FILTER (still = 0) AS interest
  FROM s GROUP BY ALL
)
SELECT household_id, strategy, CAST(monthly AS DECIMAL(38,0)) / 100 AS monthly_money, CASE WHEN interest IS NOT NULL THEN k END AS months_to_clear,
       CASE WHEN interest IS NOT NULL THEN CAST({MONTH_LO} + to_months(k) AS DATE) END AS debt_free_month,
       CAST(interest AS DECIMAL(38,0)) / 100 AS total_interest
FROM e
"""
