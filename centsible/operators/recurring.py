"""Recurring charges: when they fall due, which postings paid them, and what they do to the coming months' balances."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.functions.dates import as_date
from centsible.functions.sqlref import AS_OF, POSTINGS_CTE
from centsible.functions.text import name_key, plain_name
from centsible.operators.postings import debits
from centsible.sources.tables import read_ledger

# Days or months between the due dates of each schedule frequency, compared exactly.
EVERY_DAYS = {"daily": 1, "weekly": 7, "biweekly": 14}
EVERY_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}


def _step(steps: dict[str, int]) -> Column:
    return F.create_map(*[x for name, n in steps.items() for x in (F.lit(name), F.lit(n))])[F.col("frequency")]


def active_schedules(recurring: DataFrame) -> DataFrame:
    """Active schedules of a known frequency, with ``days`` or ``months`` between their due dates."""
    steps = recurring.withColumns({"days": _step(EVERY_DAYS), "months": _step(EVERY_MONTHS)})
    return steps.where((F.col("is_active") == F.lit(True)) & F.coalesce("days", "months").isNotNull())


def nth_date(first: Column, n: Column) -> Column:
    """The date ``n`` steps after ``first``; a month too short for its day gives that month's last day."""
    return F.when(F.col("days").isNotNull(), F.date_add(first, (n * F.col("days")).cast("int"))).otherwise(
        F.add_months(first, (n * F.col("months")).cast("int"))
    )


def steps_until(first: Column, day: Column) -> Column:
    """The number of the last date from ``first`` on that is not after ``day``; negative if there is none."""
    apart = (F.year(day) - F.year(first)) * 12 + F.month(day) - F.month(first)
    whole = apart - F.when(F.add_months(first, apart) > day, 1).otherwise(0)
    return F.floor(F.when(F.col("days").isNotNull(), F.date_diff(day, first) / F.col("days")).otherwise(whole / F.col("months"))).cast("int")


def dates_between(schedules: DataFrame, first: Column, after: Column, until: Column, name: str) -> DataFrame:
    """One row for each date of a schedule later than ``after`` and not later than ``until``, counted from ``first``."""
    low = F.greatest(steps_until(first, after) + 1, F.lit(0))
    high = steps_until(first, until)
    numbered = schedules.withColumns({"_low": low, "_high": high}).where("_low <= _high")
    return numbered.withColumn("_n", F.explode(F.sequence("_low", "_high"))).withColumn(name, nth_date(first, F.col("_n"))).drop("_n", "_low", "_high")


def recurring_vs_actual(postings: DataFrame, recurring: DataFrame, as_of=None, early_days: int = 2, late_days: int = 3) -> DataFrame:
    """Due dates of scheduled charges with the debits that paid them; missed, late and changed payments are flagged.

    A due date's window opens ``early_days`` before it (on the day for daily
    charges) and lasts until the next one opens, so a schedule's windows leave no gap and a booking
    date names its window by arithmetic: postings meet schedules in an equality join
    on household and name. A payment names the charge by its whole description or by its first
    words. If it suits several schedules, the one with the nearest amount gets it, then
    the smallest recurring_id.
    """
    today = as_date(as_of)
    schedules = active_schedules(recurring).withColumn("early", F.when(F.col("frequency") == "daily", 0).otherwise(early_days))
    last_due = F.least(F.col("end_date"), F.lit(today - dt.timedelta(days=late_days)))
    due = dates_between(schedules, F.col("start_date"), F.date_sub("start_date", 1), last_due, "due_date")

    words = F.split(plain_name(F.col("description")), " ")
    names = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    named = schedules.select(
        "recurring_id", "household_id", "start_date", "end_date", "days", "months", "early", F.col("amount").alias("expected"), F.explode(names).alias("_name")
    ).where("_name <> ''")
    named = named.withColumn("_key", name_key(F.col("_name"))).drop("_name")
    paid = debits(postings).where(F.col("merchant").isNotNull() & (F.col("transaction_date") <= F.lit(today))).select(
        "transaction_id", "household_id", "transaction_date", "amount", name_key(F.col("merchant")).alias("_key")
    )
    window = steps_until(F.col("start_date"), F.date_add("transaction_date", F.col("early")))
    candidates = (
        paid.join(named, ["household_id", "_key"])
        .withColumn("_n", window)
        .where("_n >= 0")
        .withColumn("due_date", nth_date(F.col("start_date"), F.col("_n")))
        .where(F.col("end_date").isNull() | (F.col("due_date") <= F.col("end_date")))
    )
    nearest = F.struct(F.abs(F.col("amount") - F.col("expected")), "recurring_id")
    won = candidates.groupBy("transaction_id").agg(
        F.min_by(F.struct("recurring_id", "due_date", F.struct("transaction_date", "transaction_id", "amount").alias("payment")), nearest).alias("_won")
    )
    first = won.select("_won.*").groupBy("recurring_id", "due_date").agg(F.min("payment").alias("payment"))
    late = F.date_diff(F.col("payment.transaction_date"), F.col("due_date")) > late_days
    return due.join(first, ["recurring_id", "due_date"], "left").select(
        "recurring_id",
        "due_date",
        "household_id",
        "description",
        "amount",
        F.col("payment.transaction_id").alias("transaction_id"),
        F.col("payment.transaction_date").alias("paid_date"),
        F.col("payment.amount").alias("paid_amount"),
        F.col("payment").isNull().alias("missed"),
        F.coalesce(late, F.lit(False)).alias("late"),
        F.coalesce(F.col("payment.amount") != F.col("amount"), F.lit(False)).alias("amount_changed"),
    )


def pay_days(postings: DataFrame, categories: DataFrame, today: dt.date, days: int) -> DataFrame:
    """household_id, projection_date and inflow of the expected salaries in the ``days`` after ``today``.

    The pay of the latest pay date comes again at the household's usual distance: the median of the days
    between its pay dates, or each month where that is 28 to 31. Nothing is expected with
    under three pay dates, or when the latest lies more than two distances back.
    """
    income = categories.where(F.col("category_type") == "income").select("category_id")
    credits = postings.where(
        (F.col("transaction_type") == "credit") & (F.col("is_recurring") == F.lit(True)) & (F.col("transaction_date") <= F.lit(today))
    )
    totals = credits.join(income, "category_id").groupBy("household_id", "transaction_date").agg(F.sum("amount").alias("pay"))
    before = F.lag("transaction_date").over(Window.partitionBy("household_id").orderBy("transaction_date"))
    usual = totals.withColumn("_gap", F.date_diff("transaction_date", before)).groupBy("household_id").agg(
        F.count("*").alias("_dates"),
        F.floor(F.median("_gap") + 0.5).cast("int").alias("gap"),
        F.max("transaction_date").alias("latest"),
        F.max_by("pay", "transaction_date").alias("pay"),
    )
    steady = usual.where((F.col("_dates") >= 3) & (F.date_diff(F.lit(today), "latest") <= 2 * F.col("gap")))
    monthly = F.col("gap").between(28, 31)
    steady = steady.withColumns({"days": F.when(~monthly, F.col("gap")), "months": F.when(monthly, 1)})
    coming = dates_between(steady, F.col("latest"), F.lit(today), F.lit(today + dt.timedelta(days=days)), "projection_date")
    return coming.select("household_id", "projection_date", F.col("pay").alias("inflow"), F.lit(0).cast("decimal(12,2)").alias("outflow"))


def due_charges(recurring: DataFrame, today: dt.date, days: int) -> DataFrame:
    """household_id, projection_date and outflow of every scheduled charge in the ``days`` after ``today``."""
    after = F.greatest(F.lit(today), F.date_sub("start_date", 1))
    until = F.least(F.lit(today + dt.timedelta(days=days)), F.col("end_date"))
    coming = dates_between(active_schedules(recurring), F.col("next_occurrence"), after, until, "projection_date")
    return coming.select("household_id", "projection_date", F.lit(0).cast("decimal(22,2)").alias("inflow"), F.col("amount").alias("outflow"))


def home_accounts(accounts: DataFrame, postings: DataFrame) -> DataFrame:
    """Active accounts with ``home``: whether salaries and charges go over this account of the household.

    That is a checking account if there is one, then the account with most postings.
    """
    used = postings.groupBy("account_id").agg(F.count("*").alias("_used"))
    order = Window.partitionBy("household_id").orderBy(
        F.coalesce(F.col("account_type") == "checking", F.lit(False)).desc(), F.coalesce("_used", F.lit(0)).desc(), "account_id"
    )
    active = accounts.where(F.col("is_active") == F.lit(True)).join(used, "account_id", "left")
    return active.withColumn("home", F.row_number().over(order) == 1).drop("_used")


def cash_flow_projection(accounts: DataFrame, postings: DataFrame, categories: DataFrame, recurring: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Balance of every active account on each of the ``days`` after as_of, from expected salaries and scheduled charges.

    Flows are summed per household and day, and running totals taken, before they
    meet the accounts; the rows of all days come out of that last join.
    """
    today = as_date(as_of)
    owned = home_accounts(accounts, postings)
    every_day = F.explode(F.sequence(F.lit(today + dt.timedelta(days=1)), F.lit(today + dt.timedelta(days=days)))).alias("projection_date")
    none = F.lit(0).cast("decimal(12,2)")
    calendar = owned.where("home").select("household_id", every_day, none.alias("inflow"), none.alias("outflow"))
    flows = calendar.unionByName(pay_days(postings, categories, today, days)).unionByName(due_charges(recurring, today, days))
    # One exchange serves the daily sums and the running totals.
    daily = flows.repartition("household_id").groupBy("household_id", "projection_date").agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    so_far = Window.partitionBy("household_id").orderBy("projection_date")
    daily = daily.withColumn("_change", F.sum(F.col("inflow") - F.col("outflow")).over(so_far))
    moved = lambda c: F.when(F.col("home"), F.col(c)).otherwise(0)
    return owned.join(daily, "household_id").select(
        "account_id",
        "projection_date",
        "household_id",
        moved("inflow").cast("decimal(22,2)").alias("inflow"),
        moved("outflow").cast("decimal(22,2)").alias("outflow"),
        (F.col("current_balance") + moved("_change")).cast("decimal(32,2)").alias("projected_balance"),
    )


def recurring_vs_actual_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return recurring_vs_actual(L.postings, L.recurring)


def cash_flow_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return cash_flow_projection(L.accounts, L.postings, L.categories, L.recurring)


_STEP_SQL = """CASE frequency WHEN 'daily' THEN INTERVAL 1 DAY WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'biweekly' THEN INTERVAL 14 DAY
     WHEN 'monthly' THEN INTERVAL 1 MONTH WHEN 'quarterly' THEN INTERVAL 3 MONTH WHEN 'yearly' THEN INTERVAL 12 MONTH END"""

# Reference SQL: scheduled charges and their payments at the default as_of.
RECURRING_VS_ACTUAL_SQL = f"""WITH {POSTINGS_CTE},
s AS (
  SELECT *, {_STEP_SQL} AS step, CASE WHEN frequency = 'daily' THEN 0 ELSE 2 END AS early,
         nfc_normalize(lower(trim(regexp_replace(description, '\\s+', ' ', 'g')))) AS k
  FROM recurring_transactions WHERE is_active
),
w AS (
  SELECT s.*, CAST(start_date + n * step AS DATE) AS due_date, CAST(start_date + n * step AS DATE) - early AS opens,
         CAST(start_date + (n + 1) * step AS DATE) - early AS closes
  FROM s, range(0, 6000) r(n)
  WHERE step IS NOT NULL AND start_date + n * step <= coalesce(end_date, DATE '9999-01-01') AND start_date + n * step <= {AS_OF} + 10
),
pay AS (
  SELECT *, nfc_normalize(lower(trim(regexp_replace(merchant, '\\s+', ' ', 'g')))) AS k
  FROM p WHERE transaction_type = 'debit' AND transaction_date <= {AS_OF}
),
won AS (
  SELECT pay.transaction_id, pay.transaction_date, pay.amount AS paid, w.recurring_id, w.due_date
  FROM pay JOIN w ON w.household_id = pay.household_id AND pay.transaction_date >= opens AND pay.transaction_date < closes
       AND pay.k <> '' AND starts_with(w.k || ' ', pay.k || ' ')
  QUALIFY row_number() OVER (PARTITION BY pay.transaction_id ORDER BY abs(pay.amount - w.amount), w.recurring_id) = 1
),
one AS (
  SELECT * FROM won QUALIFY row_number() OVER (PARTITION BY recurring_id, due_date ORDER BY transaction_date, transaction_id) = 1
)
SELECT w.recurring_id, w.due_date, w.household_id, w.description, w.amount, one.transaction_id, one.transaction_date AS paid_date,
       one.paid AS paid_amount, one.transaction_id IS NULL AS missed,
       coalesce(one.transaction_date > w.due_date + 3, false) AS late, coalesce(one.paid <> w.amount, false) AS amount_changed
FROM w LEFT JOIN one USING (recurring_id, due_date) WHERE w.due_date <= {AS_OF} - 3
"""

# Reference SQL: daily balances of the 90 days after the default as_of.
CASH_FLOW_PROJECTION_SQL = f"""WITH {POSTINGS_CTE},
day AS (SELECT CAST({AS_OF} + n * INTERVAL 1 DAY AS DATE) AS d FROM range(1, 91) r(n)),
home AS (
  SELECT a.* FROM accounts a LEFT JOIN (SELECT account_id, count(*) AS n FROM p GROUP BY ALL) u USING (account_id) WHERE a.is_active
  QUALIFY row_number() OVER (PARTITION BY household_id
          ORDER BY coalesce(account_type = 'checking', false) DESC, coalesce(n, 0) DESC, account_id) = 1
),
due AS (
  SELECT household_id, d, sum(amount) AS outflow FROM (SELECT *, {_STEP_SQL} AS step FROM recurring_transactions WHERE is_active) s
  JOIN range(0, 6000) r(n) ON step IS NOT NULL JOIN day ON day.d = CAST(next_occurrence + n * step AS DATE)
  WHERE d >= start_date AND d <= coalesce(end_date, d) GROUP BY ALL
),
paid AS (
  SELECT household_id, transaction_date AS d, sum(amount) AS pay FROM p JOIN categories c USING (category_id)
  WHERE transaction_type = 'credit' AND is_recurring AND category_type = 'income' AND transaction_date <= {AS_OF} GROUP BY ALL
),
gaps AS (SELECT *, d - lag(d) OVER (PARTITION BY household_id ORDER BY d) AS gap FROM paid),
usual AS (
  SELECT household_id, max(d) AS latest, arg_max(pay, d) AS pay, CAST(floor(median(gap) + 0.5) AS INTEGER) AS gap
  FROM gaps GROUP BY ALL HAVING count(*) >= 3
),
inc AS (
  SELECT household_id, d, sum(pay) AS inflow FROM usual JOIN range(1, 400) r(n) ON true
  JOIN day ON day.d = CAST(CASE WHEN gap BETWEEN 28 AND 31 THEN latest + n * INTERVAL 1 MONTH ELSE latest + n * gap * INTERVAL 1 DAY END AS DATE)
  WHERE {AS_OF} - latest <= 2 * gap GROUP BY ALL
),
f AS (
  SELECT account_id, d, coalesce(inflow, 0) AS inflow, coalesce(outflow, 0) AS outflow
  FROM home CROSS JOIN day LEFT JOIN inc USING (household_id, d) LEFT JOIN due USING (household_id, d)
)
SELECT a.account_id, day.d AS projection_date, a.household_id, coalesce(inflow, 0) AS inflow, coalesce(outflow, 0) AS outflow,
       current_balance + coalesce(sum(inflow - outflow) OVER (PARTITION BY a.account_id ORDER BY day.d), 0) AS projected_balance
FROM accounts a CROSS JOIN day LEFT JOIN f USING (account_id, d) WHERE a.is_active
"""
