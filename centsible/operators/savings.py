"""Income, expenses and savings per household and month.

Three variants differ on purpose:

* :func:`savings_rate` - expenses are debits in expense categories; NULL rate without income.
* :func:`monthly_summary` - every transaction type counts, so a refund credit adds
  to expense; totals per category type.
* :func:`month_summary` - the as_of month only, one row for every household, rate 0
  without positive income.

Conditional sums replace a pivot: one hash aggregate, no distinct-values pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.dates import month_bounds, month_start
from centsible.functions.sqlref import MONTH_HI, MONTH_LO, POSTINGS_CTE, round_ratio_sql
from centsible.operators.postings import booked_between, is_debit


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(12,2)")


def _typed(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "category_name", "category_type")


def _income() -> F.Column:
    return F.sum(F.when(F.col("category_type") == "income", F.col("amount")).otherwise(_zero()))


def _expense_debits() -> F.Column:
    return F.sum(F.when((F.col("category_type") == "expense") & is_debit(), F.col("amount")).otherwise(_zero()))


def savings_rate(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly income, expense debits, net savings and savings rate per household."""
    monthly = (
        postings.join(_typed(categories), "category_id")
        .groupBy("household_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(_income().alias("total_income"), _expense_debits().alias("total_expenses"))
    )
    return monthly.select(
        "household_id",
        "month",
        "total_income",
        "total_expenses",
        (F.col("total_income") - F.col("total_expenses")).alias("net_savings"),
    ).withColumn("savings_rate_pct", money.pct(F.col("net_savings"), F.col("total_income"), 2))


def monthly_type_totals(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """Totals, counts and mean amounts per household, month and category type."""
    return (
        postings.join(_typed(categories), "category_id")
        .groupBy("household_id", month_start(F.col("transaction_date")).alias("month"), "category_type")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count(F.lit(1)).alias("transaction_count"),
            (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_amount"),
        )
    )


def monthly_summary(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly expense, income and transfer totals with savings and savings rate."""

    def total(kind: str) -> F.Column:
        return F.sum(F.when(F.col("category_type") == kind, F.col("amount")).otherwise(_zero())).alias(kind)

    kept = postings.join(_typed(categories), "category_id").where(
        F.col("category_type").isin("expense", "income", "transfer")
    )
    monthly = kept.groupBy("household_id", month_start(F.col("transaction_date")).alias("month")).agg(
        total("expense"), total("income"), total("transfer")
    )
    return monthly.withColumn("savings", F.col("income") - F.col("expense")).withColumn(
        "savings_rate", money.pct(F.col("savings"), F.col("income"), 2)
    )


def households(*tables: DataFrame) -> DataFrame:
    """Distinct household ids found in any of the tables (aggregated map-side)."""
    ids = None
    for t in tables:
        part = t.select("household_id").distinct()
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def month_summary(postings: DataFrame, categories: DataFrame, accounts: DataFrame, feed: DataFrame, as_of=None) -> DataFrame:
    """Income, expense debits, savings and rate of the as_of month: one row per household."""
    month = (
        booked_between(postings, *month_bounds(as_of))
        .join(_typed(categories), "category_id")
        .groupBy("household_id")
        .agg(_income().alias("income"), _expense_debits().alias("expenses"))
    )
    zero = F.lit(0).cast("decimal(22,2)")
    rows = households(accounts, feed).join(month, "household_id", "left").select(
        "household_id",
        F.coalesce(F.col("income"), zero).cast("decimal(22,2)").alias("income"),
        F.coalesce(F.col("expenses"), zero).cast("decimal(22,2)").alias("expenses"),
    )
    rows = rows.withColumn("savings", F.col("income") - F.col("expenses"))
    return rows.withColumn(
        "savings_rate",
        F.when(F.col("income") > 0, money.pct(F.col("savings"), F.col("income"), 2)).otherwise(
            F.lit(0).cast("decimal(10,2)")
        ),
    )


def household_month_kpis(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """Income, expenses, rate, debit count and the largest expense category per month.

    One aggregate per (household, month, category name) feeds both the
    monthly totals and the top category, so the postings are read and
    de-duplicated once. The top category is chosen by ``min_by`` over
    (-spend, name): the largest spend wins, ties go to the smaller name.
    """
    expense_debit = (F.col("category_type") == "expense") & is_debit()
    by_name = (
        postings.join(_typed(categories), "category_id")
        .groupBy("household_id", month_start(F.col("transaction_date")).alias("month"), "category_name")
        .agg(
            _income().alias("_income"),
            _expense_debits().alias("_spend"),
            F.count(F.when(expense_debit, 1)).alias("_n_spend"),
            F.count(F.when(is_debit(), 1)).alias("_debits"),
        )
    )
    monthly = by_name.groupBy("household_id", "month").agg(
        F.sum("_income").alias("total_income"),
        F.sum("_spend").alias("total_expenses"),
        F.sum("_debits").alias("debit_count"),
        F.min_by(
            F.when(F.col("_n_spend") > 0, F.col("category_name")),
            F.struct(
                (F.col("_n_spend") == 0).alias("none"), (-F.col("_spend")).alias("s"), F.col("category_name").alias("n")
            ),
        ).alias("top_category"),
    )
    return monthly.select(
        "household_id",
        "month",
        F.col("total_income").cast("decimal(22,2)").alias("total_income"),
        F.col("total_expenses").cast("decimal(22,2)").alias("total_expenses"),
        (F.col("total_income") - F.col("total_expenses")).cast("decimal(23,2)").alias("net_savings"),
        money.pct(F.col("total_income") - F.col("total_expenses"), F.col("total_income"), 2).alias("savings_rate_pct"),
        F.col("debit_count").cast("long").alias("debit_count"),
        "top_category",
    )


_SAVINGS_CTE = f"""WITH {POSTINGS_CTE},
j AS (SELECT p.*, c.category_name, c.category_type,
             CAST(date_trunc('month', p.transaction_date) AS DATE) AS month
      FROM p JOIN categories c ON c.category_id = p.category_id),
m AS (
  SELECT household_id, month,
         CAST(sum(CASE WHEN category_type = 'income' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS total_income,
         CAST(sum(CASE WHEN category_type = 'expense' AND transaction_type = 'debit' THEN amount ELSE 0 END)
              AS DECIMAL(22,2)) AS total_expenses,
         count(*) FILTER (WHERE transaction_type = 'debit') AS debit_count
  FROM j GROUP BY household_id, month
)"""

# Reference SQL: monthly savings rate per household.
SAVINGS_RATE_SQL = f"""{_SAVINGS_CTE}
SELECT household_id, month, total_income, total_expenses,
       CAST(total_income - total_expenses AS DECIMAL(23,2)) AS net_savings,
       {round_ratio_sql('total_income - total_expenses', 'total_income', 2, 100)} AS savings_rate_pct
FROM m
"""

# Reference SQL: headline figures per household and month.
HOUSEHOLD_MONTH_KPIS_SQL = f"""{_SAVINGS_CTE},
names AS (
  SELECT household_id, month, category_name, sum(amount) AS s FROM j
  WHERE category_type = 'expense' AND transaction_type = 'debit' GROUP BY ALL
),
top AS (
  SELECT household_id, month, category_name AS top_category FROM names
  QUALIFY row_number() OVER (PARTITION BY household_id, month ORDER BY s DESC, category_name) = 1
)
SELECT m.household_id, m.month, total_income, total_expenses,
       CAST(total_income - total_expenses AS DECIMAL(23,2)) AS net_savings,
       {round_ratio_sql('total_income - total_expenses', 'total_income', 2, 100)} AS savings_rate_pct,
       debit_count, top.top_category
FROM m LEFT JOIN top USING (household_id, month)
"""

# Reference SQL: totals per household, month and category type.
MONTHLY_TYPE_TOTALS_SQL = f"""{_SAVINGS_CTE}
SELECT household_id, month, category_type, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       count(*) AS transaction_count, avg(CAST(amount AS DOUBLE)) AS avg_amount
FROM j GROUP BY household_id, month, category_type
"""

# Reference SQL: monthly expense / income / transfer pivot with savings.
MONTHLY_SUMMARY_SQL = f"""{_SAVINGS_CTE},
t AS (
  SELECT household_id, month,
         CAST(sum(CASE WHEN category_type = 'expense' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS expense,
         CAST(sum(CASE WHEN category_type = 'income' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS income,
         CAST(sum(CASE WHEN category_type = 'transfer' THEN amount ELSE 0 END) AS DECIMAL(22,2)) AS transfer
  FROM j WHERE category_type IN ('expense', 'income', 'transfer') GROUP BY household_id, month
)
SELECT household_id, month, expense, income, transfer,
       CAST(income - expense AS DECIMAL(23,2)) AS savings,
       {round_ratio_sql('income - expense', 'income', 2, 100)} AS savings_rate
FROM t
"""

# Reference SQL: the as_of month for every household.
MONTH_SUMMARY_SQL = f"""WITH {POSTINGS_CTE},
h AS (SELECT household_id FROM accounts UNION SELECT household_id FROM ledger_transactions),
m AS (
  SELECT p.household_id,
         sum(CASE WHEN c.category_type = 'income' THEN amount ELSE 0 END) AS income,
         sum(CASE WHEN c.category_type = 'expense' AND transaction_type = 'debit' THEN amount ELSE 0 END) AS expenses
  FROM p JOIN categories c ON c.category_id = p.category_id
  WHERE transaction_date >= {MONTH_LO} AND transaction_date < {MONTH_HI}
  GROUP BY p.household_id
),
r AS (
  SELECT h.household_id, CAST(coalesce(income, 0) AS DECIMAL(22,2)) AS income,
         CAST(coalesce(expenses, 0) AS DECIMAL(22,2)) AS expenses
  FROM h LEFT JOIN m USING (household_id)
)
SELECT household_id, income, expenses, CAST(income - expenses AS DECIMAL(23,2)) AS savings,
       CASE WHEN income > 0 THEN {round_ratio_sql('income - expenses', 'income', 2, 100)}
            ELSE CAST(0 AS DECIMAL(10,2)) END AS savings_rate
FROM r
"""
