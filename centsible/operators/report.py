"""Tables of the monthly household report.

Every table is computed for all households at once; limits are per-household
row numbers (Catalyst applies them partially before the shuffle), and the
rule-based text (alerts, statuses, advice) is plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.dates import add_months, month_bounds, month_start
from centsible.functions.sqlref import MONTH_HI, MONTH_LO, POSTINGS_CTE
from centsible.operators.postings import booked_between, debits


def top_expenses(postings: DataFrame, categories: DataFrame, as_of=None, n: int = 10) -> DataFrame:
    """Per household, the n largest debits of the as_of month in any category."""
    month = debits(booked_between(postings, *month_bounds(as_of)))
    month = month.join(categories.select("category_id", "category_name"), "category_id")
    w = Window.partitionBy("household_id").orderBy(F.col("amount").desc(), F.col("transaction_id").asc())
    return (
        month.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("household_id", "rank", "transaction_id", "transaction_date", "merchant", "category_name", "amount")
    )


def spending_trend(postings: DataFrame, categories: DataFrame, as_of=None, months: int = 6) -> DataFrame:
    """Monthly expense debits from ``months`` months before the as_of month onward (no upper bound)."""
    lo = add_months(month_bounds(as_of)[0], -months)
    expense = categories.where(F.col("category_type") == "expense").select("category_id")
    return (
        debits(booked_between(postings, lo))
        .join(expense, "category_id")
        .groupBy("household_id", month_start(F.col("transaction_date")).alias("month"))
        .agg(F.sum("amount").alias("total_spent"))
    )


def budget_alerts(report: DataFrame, warn: float = 90) -> DataFrame:
    """Exceeded budgets (above 100 percent) first, then warnings (warn to 100), in report order."""
    pct = F.col("pct_used")
    exceeded = pct > 100
    warning = (pct >= warn) & (pct <= 100)
    over = F.concat(
        F.col("category_name"),
        F.lit(": $"),
        money.plain_money(F.col("actual_spend")),
        F.lit(" spent ($"),
        money.plain_money(F.abs(F.col("variance"))),
        F.lit(" over budget)"),
    )
    near = F.concat(
        F.col("category_name"), F.lit(": "), pct.cast("decimal(10,1)").cast("string"), F.lit("% of budget used")
    )
    alerts = report.where(exceeded | warning).select(
        "household_id",
        "budget_id",
        "report_position",
        F.when(exceeded, 0).otherwise(1).alias("_group"),
        F.when(exceeded, F.lit("budget_exceeded")).otherwise(F.lit("budget_warning")).alias("type"),
        F.when(exceeded, F.lit("high")).otherwise(F.lit("medium")).alias("severity"),
        F.when(exceeded, over).otherwise(near).alias("message"),
    )
    w = Window.partitionBy("household_id").orderBy("_group", "report_position")
    return alerts.select(
        "household_id",
        F.row_number().over(w).cast("int").alias("position"),
        "budget_id",
        "type",
        "severity",
        "message",
    )


def executive_summary(summary: DataFrame) -> DataFrame:
    """Four formatted headline rows per household, each with a status."""
    savings_status = F.when(F.col("savings") > 0, F.lit("good")).otherwise(F.lit("warning"))
    rate = F.col("savings_rate")
    rate_status = F.when(rate >= 20, F.lit("green")).when(rate >= 10, F.lit("yellow")).otherwise(F.lit("red"))
    null = F.lit(None).cast("string")

    def row(pos, metric, amount, status):
        return F.struct(
            F.lit(pos).cast("int").alias("position"),
            F.lit(metric).alias("metric"),
            amount.alias("amount"),
            status.alias("status"),
        )

    rows = F.array(
        row(1, "Total Income", money.money_text(F.col("income")), null),
        row(2, "Total Expenses", money.money_text(F.col("expenses")), null),
        row(3, "Net Savings", money.money_text(F.col("savings")), savings_status),
        row(4, "Savings Rate", money.percent_text(rate, 1), rate_status),
    )
    return summary.select("household_id", F.inline(rows))


def budget_section(report: DataFrame, n: int = 10) -> DataFrame:
    """The first n budget_report rows per household as currency and percent text."""
    return report.where(F.col("report_position") <= n).select(
        "household_id",
        "report_position",
        F.col("category_name").alias("category"),
        money.money_text(F.col("budget")).alias("budget"),
        money.money_text(F.col("actual_spend")).alias("actual"),
        money.money_text(F.col("variance")).alias("variance"),
        money.percent_text(F.col("pct_used"), 1).alias("pct_used"),
    )


def expense_section(top: DataFrame) -> DataFrame:
    """top_expenses rows as short display text."""
    return top.select(
        "household_id",
        "rank",
        F.date_format("transaction_date", "MM/dd").alias("date"),
        F.coalesce(F.substring("merchant", 1, 25), F.lit("N/A")).alias("merchant"),
        F.col("category_name").alias("category"),
        money.money_text(F.col("amount")).alias("amount"),
    )


def recommendations(summary: DataFrame, report: DataFrame, alerts: DataFrame) -> DataFrame:
    """Ordered advice lines per household from savings rate and budget alerts."""
    alert_flags = alerts.groupBy("household_id").agg(F.count(F.lit(1)).alias("_alerts"))
    worst = (
        report.where(F.col("pct_used") > 100)
        .groupBy("household_id")
        .agg(F.min_by("category_name", "report_position").alias("_worst"))
    )
    base = summary.select("household_id", "savings_rate").join(alert_flags, "household_id", "left").join(
        worst, "household_id", "left"
    )

    def line(code, category, message):
        return F.struct(F.lit(code).alias("code"), category.alias("category"), message.alias("message"))

    null = F.lit(None).cast("string")
    advice = F.array(
        F.when(
            F.col("savings_rate") < 20,
            line(
                "raise_savings_rate",
                null,
                F.concat(F.lit("Savings rate is "), money.percent_text(F.col("savings_rate"), 1),
                         F.lit("; aim to save at least 20% of income.")),
            ),
        ),
        F.when(
            F.coalesce(F.col("_alerts"), F.lit(0)) > 0,
            line("review_budgets", null, F.lit("Some budgets are at or over their limit; review them.")),
        ),
        F.when(
            F.col("_worst").isNotNull(),
            line(
                "reduce_category",
                F.col("_worst"),
                F.concat(F.lit("Cut spending on "), F.col("_worst"), F.lit(", the budget furthest over its limit.")),
            ),
        ),
    )
    praise = F.array(
        line("praise_budget", null, F.lit("All budgets are within their limits.")),
        line("praise_saving", null, F.lit("Savings are on track; keep it up.")),
    )
    chosen = F.filter(advice, lambda x: x.isNotNull())
    lines = F.when(F.size(chosen) > 0, chosen).otherwise(praise)
    return base.select("household_id", F.posexplode(lines).alias("_p", "_l")).select(
        "household_id",
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_l.code").alias("code"),
        F.col("_l.category").alias("category"),
        F.col("_l.message").alias("message"),
    )


# Reference SQL: the ten largest debits of the as_of month per household.
TOP_EXPENSES_SQL = f"""WITH {POSTINGS_CTE}
SELECT p.household_id,
       CAST(row_number() OVER (PARTITION BY p.household_id ORDER BY p.amount DESC, p.transaction_id) AS INTEGER) AS rank,
       p.transaction_id, p.transaction_date, p.merchant, c.category_name, p.amount
FROM p JOIN categories c USING (category_id)
WHERE p.transaction_type = 'debit' AND p.transaction_date >= {MONTH_LO} AND p.transaction_date < {MONTH_HI}
QUALIFY rank <= 10
"""

# Reference SQL: expense debits from six months before the as_of month onward.
SPENDING_TREND_SQL = f"""WITH {POSTINGS_CTE}
SELECT p.household_id, CAST(date_trunc('month', p.transaction_date) AS DATE) AS month,
       CAST(sum(p.amount) AS DECIMAL(22,2)) AS total_spent
FROM p JOIN categories c USING (category_id)
WHERE p.transaction_type = 'debit' AND c.category_type = 'expense' AND p.transaction_date >= DATE '2025-04-01'
GROUP BY ALL
"""


def _report_sql() -> str:
    from centsible.operators.budgets import _REPORT_SQL

    return _REPORT_SQL


_ALERTS_SQL = _report_sql() + """,
alerts AS (
  SELECT household_id, budget_id, report_position, CASE WHEN pct_used > 100 THEN 0 ELSE 1 END AS grp,
         CASE WHEN pct_used > 100 THEN 'budget_exceeded' ELSE 'budget_warning' END AS type,
         CASE WHEN pct_used > 100 THEN 'high' ELSE 'medium' END AS severity,
         CASE WHEN pct_used > 100
              THEN category_name || ': $' || CAST(actual_spend AS VARCHAR) || ' spent ($'
                   || CAST(abs(variance) AS VARCHAR) || ' over budget)'
              ELSE category_name || ': ' || CAST(pct_used AS VARCHAR) || '% of budget used' END AS message
  FROM ranked WHERE pct_used >= 90
)"""

# Reference SQL: budget alerts at the default as_of.
BUDGET_ALERTS_SQL = _ALERTS_SQL + """
SELECT household_id,
       CAST(row_number() OVER (PARTITION BY household_id ORDER BY grp, report_position) AS INTEGER) AS position,
       budget_id, type, severity, message
FROM alerts
"""


def _money_sql(x: str) -> str:
    return f"'$' || format('{{:,.2f}}', CAST({x} AS DOUBLE))"


# Reference SQL: the report's budget table at the default as_of.
BUDGET_SECTION_SQL = _report_sql() + f"""
SELECT household_id, report_position, category_name AS category, {_money_sql('budget')} AS budget,
       {_money_sql('actual_spend')} AS actual, {_money_sql('variance')} AS variance,
       CAST(pct_used AS VARCHAR) || '%' AS pct_used
FROM ranked WHERE report_position <= 10
"""

# Reference SQL: the report's top-expense table at the default as_of.
EXPENSE_SECTION_SQL = f"""WITH t AS ({TOP_EXPENSES_SQL})
SELECT household_id, rank, strftime(transaction_date, '%m/%d') AS date,
       coalesce(substring(merchant, 1, 25), 'N/A') AS merchant, category_name AS category,
       {_money_sql('amount')} AS amount
FROM t
"""


def _summary_sql() -> str:
    from centsible.operators.savings import MONTH_SUMMARY_SQL

    return MONTH_SUMMARY_SQL


# Reference SQL: the four headline rows per household at the default as_of.
EXECUTIVE_SUMMARY_SQL = f"""WITH s AS ({_summary_sql()})
SELECT household_id, 1 AS position, 'Total Income' AS metric, {_money_sql('income')} AS amount,
       CAST(NULL AS VARCHAR) AS status FROM s
UNION ALL
SELECT household_id, 2, 'Total Expenses', {_money_sql('expenses')}, NULL FROM s
UNION ALL
SELECT household_id, 3, 'Net Savings', {_money_sql('savings')},
       CASE WHEN savings > 0 THEN 'good' ELSE 'warning' END FROM s
UNION ALL
SELECT household_id, 4, 'Savings Rate', CAST(CAST(round(savings_rate, 1) AS DECIMAL(10,1)) AS VARCHAR) || '%',
       CASE WHEN savings_rate >= 20 THEN 'green' WHEN savings_rate >= 10 THEN 'yellow' ELSE 'red' END FROM s
"""
