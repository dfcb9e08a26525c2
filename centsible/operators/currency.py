"""The ledger in US dollars, and how long a household's cash would last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.dates import add_months, as_date, month_bounds
from centsible.functions.sqlref import AS_OF, MONTH_LO, POSTINGS_CTE, round_ratio_sql
from centsible.operators.postings import debits
from centsible.sources.tables import read_ledger, table_path

_USD = "decimal(22,2)"


def currency_code(c: Column) -> Column:
    return F.upper(F.trim(c))


def with_usd(rows: DataFrame, rates: DataFrame, amount: str, day: Column) -> DataFrame:
    """Add rate_date, rate_to_usd and amount_usd to rows with a ``currency``, at the last rate on or before ``day``.

    Each rate is spread over the days until the next one, so that rows meet it in an equality join on a
    table of one row per currency and day; later days use the table's last day. Dollars count 1 and have no rate_date.
    """
    last = rates.agg(F.max("rate_date")).scalar()
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = rates.where(F.col("rate_to_usd").isNotNull()).select("currency", "rate_date", "rate_to_usd").distinct()
    spans = spans.withColumn("_next", following).withColumn("_last", last)
    until = F.coalesce(F.date_sub("_next", 1), F.col("_last"))
    daily = spans.select(
        F.col("currency").alias("_currency"), "rate_date", F.col("rate_to_usd").alias("_rate"), F.explode(F.sequence("rate_date", until)).alias("_on")
    ).where("_currency <> 'USD'")
    dated = rows.withColumn("_day", F.least(day, last))
    joined = dated.join(daily, (F.col("currency") == F.col("_currency")) & (F.col("_day") == F.col("_on")), "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1)).otherwise(F.col("_rate")).cast("decimal(12,6)")
    joined = joined.withColumn("rate_to_usd", rate).withColumn("amount_usd", F.round(F.col(amount) * F.col("rate_to_usd"), 2).cast(_USD))
    return joined.drop("_day", "_currency", "_on", "_rate")


def ledger_in_usd(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Every posting with its amount in US dollars at its booking day's rate; NULL without an account, currency or rate."""
    own = postings.select("transaction_id", "household_id", "account_id", "transaction_date", "amount")
    own = own.join(accounts.select("account_id", currency_code(F.col("currency")).alias("currency")), "account_id", "left")
    return with_usd(own, rates, "amount", F.col("transaction_date")).select(
        "transaction_id", "household_id", "account_id", "transaction_date", "amount", "currency", "rate_date", "rate_to_usd", "amount_usd"
    )


def emergency_runway(recent: DataFrame, accounts: DataFrame, categories: DataFrame, rates: DataFrame, as_of=None, months: int = 6) -> DataFrame:
    """Months that each household's checking and savings balances would pay for its essential spending.

    ``recent`` holds at least the postings of the ``months`` calendar months before as_of's month, whose
    essential expense debits are averaged; months without any count too.
    """
    today, start = as_date(as_of), month_bounds(as_of)[0]
    essential = categories.where((F.col("is_essential") == F.lit(True)) & (F.col("category_type") == "expense")).select("category_id")
    day = F.col("transaction_date")
    paid = debits(recent).where((day >= F.lit(add_months(start, -months))) & (day < F.lit(start))).join(essential, "category_id", "left_semi")
    spend = ledger_in_usd(paid, accounts, rates).groupBy("household_id").agg(F.sum("amount_usd").alias("_spend"))
    liquid = accounts.where((F.col("is_active") == F.lit(True)) & F.col("account_type").isin("checking", "savings"))
    held = with_usd(liquid.withColumn("currency", currency_code(F.col("currency"))), rates, "current_balance", F.lit(today))
    cash = held.groupBy("household_id").agg(F.sum("amount_usd").alias("cash"))
    households = accounts.select("household_id").distinct()
    sums = households.join(cash, "household_id", "left").join(spend, "household_id", "left").select(
        "household_id",
        F.coalesce("cash", F.lit(0)).cast(_USD).alias("cash"),
        (money.round_div(money.cents(F.coalesce("_spend", F.lit(0))), F.lit(months)) / 100).cast(_USD).alias("essential_spend"),
    )
    covered = F.when(F.col("essential_spend") > 0, money.round_div(money.cents(F.col("cash")) * 10, money.cents(F.col("essential_spend"))) / 10)
    return sums.withColumn("months_covered", covered.cast("decimal(22,1)"))


def _rates(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "exchange_rates"))


def ledger_in_usd_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return ledger_in_usd(L.postings, L.accounts, _rates(spark, folder))


def emergency_runway_job(spark: SparkSession, folder: str, as_of=None, months: int = 6) -> DataFrame:
    L = read_ledger(spark, folder)
    start = month_bounds(as_of)[0]
    return emergency_runway(L.booked(add_months(start, -months), start), L.accounts, L.categories, _rates(spark, folder), as_of, months)


_IN_USD_SQL = f"""{POSTINGS_CTE},
r AS (SELECT DISTINCT currency, rate_date, rate_to_usd FROM exchange_rates WHERE currency <> 'USD'),
usd AS (
  SELECT x.*, CASE WHEN x.currency = 'USD' THEN 1 ELSE r.rate_to_usd END AS rate, r.rate_date
  FROM (SELECT p.*, upper(trim(a.currency)) AS currency FROM p LEFT JOIN accounts a USING (account_id)) x
  ASOF LEFT JOIN r ON r.currency = x.currency AND r.rate_date <= x.transaction_date
)"""

# Reference SQL: every posting in US dollars, by an as-of join.
LEDGER_IN_USD_SQL = f"""WITH {_IN_USD_SQL}
SELECT transaction_id, household_id, account_id, transaction_date, amount, currency, rate_date, CAST(rate AS DECIMAL(12,6)) AS rate_to_usd,
       CAST(round(amount * CAST(rate AS DECIMAL(12,6)), 2) AS DECIMAL(22,2)) AS amount_usd
FROM usd
"""

# Reference SQL: months of essential spending covered by cash at the default as_of.
EMERGENCY_RUNWAY_SQL = f"""WITH {_IN_USD_SQL},
s AS (
  SELECT household_id, sum(round(amount * CAST(rate AS DECIMAL(12,6)), 2)) AS spend FROM usd JOIN categories c USING (category_id)
  WHERE transaction_type = 'debit' AND is_essential AND category_type = 'expense'
    AND transaction_date >= {MONTH_LO} - INTERVAL 6 MONTH AND transaction_date < {MONTH_LO} GROUP BY ALL
),
b AS (
  SELECT household_id, sum(round(current_balance * CAST(CASE WHEN x.currency = 'USD' THEN 1 ELSE r.rate_to_usd END AS DECIMAL(12,6)), 2)) AS cash
  FROM (SELECT household_id, current_balance, upper(trim(currency)) AS currency, {AS_OF} AS d FROM accounts
        WHERE is_active AND account_type IN ('checking', 'savings')) x
  ASOF LEFT JOIN r ON r.currency = x.currency AND r.rate_date <= x.d GROUP BY ALL
),
h AS (
  SELECT DISTINCT a.household_id, coalesce(cash, 0) AS cash, {round_ratio_sql('coalesce(spend, 0)', '6', 2)} AS essential_spend
  FROM accounts a LEFT JOIN s USING (household_id) LEFT JOIN b USING (household_id)
)
SELECT household_id, cash, essential_spend, CASE WHEN essential_spend > 0 THEN {round_ratio_sql('cash', 'essential_spend', 1)} END AS months_covered
FROM h
"""
