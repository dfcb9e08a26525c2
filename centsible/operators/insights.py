"""Further analyses of the ledger: merchant spellings, share of wallet, double charges and net worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.dates import month_start
from centsible.functions.sqlref import POSTINGS_CTE, round_ratio_sql
from centsible.functions.text import fold_text, name_key
from centsible.operators.postings import debits, signed_amount
from centsible.sources.tables import read_ledger, table_path


def merchant_aliases(postings: DataFrame) -> DataFrame:
    """Every stored merchant spelling with its folded key, its posting count and the key's preferred spelling.

    Spellings that differ only by case, surrounding or repeated blanks or
    accent encoding share a key. The preferred spelling of a key is its most
    frequent one (ties: the smaller in binary order). Counts combine map-side,
    so the hot merchant costs one row per task.
    """
    spellings = (
        postings.where(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("posting_count"))
        .withColumn("merchant_key", fold_text(F.col("merchant")))
    )
    keys = spellings.groupBy("merchant_key").agg(
        F.sum("posting_count").alias("key_postings"),
        F.count(F.lit(1)).alias("spellings"),
        F.min_by("merchant", F.struct((-F.col("posting_count")).alias("n"), F.col("merchant").alias("m"))).alias(
            "preferred_spelling"
        ),
    )
    return spellings.join(keys, "merchant_key").select(
        "merchant_key", "merchant", "posting_count", "key_postings", "spellings", "preferred_spelling",
        (F.col("merchant") == F.col("preferred_spelling")).alias("is_preferred"),
    )


def category_share_of_wallet(postings: DataFrame, categories: DataFrame) -> DataFrame:
    """Each expense category's share of a household's monthly expense debits, with the year-earlier spend.

    share_pct is spend / the household-month's expense debits * 100, rounded
    half away from zero to 2 places; prior_year_spend is the same category's
    spend twelve months earlier (NULL without one).
    """
    expense = categories.where(F.col("category_type") == "expense").select("category_id", "category_name")
    spend = (
        debits(postings)
        .join(expense, "category_id")
        .groupBy("household_id", month_start(F.col("transaction_date")).alias("month"), "category_name")
        .agg(F.sum("amount").alias("spend"))
    )
    totals = spend.groupBy("household_id", "month").agg(F.sum("spend").alias("month_expenses"))
    prior = spend.select(
        "household_id",
        F.add_months("month", 12).alias("month"),
        "category_name",
        F.col("spend").alias("prior_year_spend"),
    )
    return (
        spend.join(totals, ["household_id", "month"])
        .join(prior, ["household_id", "month", "category_name"], "left")
        .select(
            "household_id",
            "month",
            "category_name",
            F.col("spend").cast("decimal(22,2)").alias("spend"),
            F.col("month_expenses").cast("decimal(32,2)").alias("month_expenses"),
            money.pct(F.col("spend"), F.col("month_expenses"), 2).alias("share_pct"),
            F.col("prior_year_spend").cast("decimal(22,2)").alias("prior_year_spend"),
        )
    )


def double_charges(postings: DataFrame, max_days: int = 3) -> DataFrame:
    """Debits that repeat the amount a household paid the same merchant at most ``max_days`` days before."""
    charges = debits(postings).where((F.col("amount") > 0) & F.col("merchant").isNotNull()).select(
        "transaction_id", "household_id", "account_id", "merchant", "amount", "transaction_date"
    )
    w = Window.partitionBy("household_id", "_key", "amount").orderBy("transaction_date", "transaction_id")
    return (
        charges.withColumn("_key", name_key(F.col("merchant")))
        .where("_key <> ''")
        .withColumn("earlier_transaction_id", F.lag("transaction_id").over(w))
        .withColumn("days_apart", F.date_diff("transaction_date", F.lag("transaction_date").over(w)))
        .where(F.col("days_apart") <= max_days)
        .drop("_key")
    )


def net_worth_history(feed: DataFrame, postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Assets, liabilities and net worth of each household in US dollars at every month's end.

    An account's stored balance stands after all its postings, so earlier
    balances come from taking later months' flows off again. Postings are summed
    per account and month before anything is joined.
    """
    first = month_start(feed.agg(F.min("transaction_date")).scalar())
    last = month_start(feed.agg(F.max("transaction_date")).scalar())
    one_month = F.expr("INTERVAL 1 MONTH")
    currency = F.upper(F.trim("currency"))
    flows = postings.groupBy("account_id", month_start(F.col("transaction_date")).alias("month")).agg(F.sum(signed_amount()).alias("flow"))

    # The last rate of a month holds until the month before the next one with a rate.
    of_month = rates.where("rate_to_usd IS NOT NULL").groupBy(currency.alias("_currency"), month_start(F.col("rate_date")).alias("_from"))
    until = F.add_months(F.lead("_from").over(Window.partitionBy("_currency").orderBy("_from")), -1)
    monthly_rates = (
        of_month.agg(F.max_by("rate_to_usd", "rate_date").alias("_rate"))
        .withColumn("_last", last)
        .withColumn("_until", F.coalesce(until, F.greatest("_from", "_last")))
        .select("_currency", "_rate", F.explode(F.sequence("_from", "_until", one_month)).alias("month"))
    )
    later = Window.partitionBy("account_id").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    balance = (F.col("current_balance") - F.coalesce(F.sum("flow").over(later), F.lit(0))).cast("decimal(22,2)")
    rate = F.when(F.col("_currency") == "USD", F.lit(1)).otherwise(F.col("_rate")).cast("decimal(12,6)")
    in_usd = (
        accounts.withColumns({"_first": first, "_last": last, "_currency": currency})
        .select("account_id", "household_id", "current_balance", "_currency", F.explode(F.sequence("_first", "_last", one_month)).alias("month"))
        .join(flows, ["account_id", "month"], "left")
        .withColumn("_balance", balance)
        .join(monthly_rates, ["_currency", "month"], "left")
        .withColumn("_usd", F.round(F.col("_balance") * rate, 2).cast("decimal(22,2)"))
    )
    totals = in_usd.groupBy("household_id", "month").agg(
        F.coalesce(F.sum(F.when(F.col("_usd") > 0, F.col("_usd"))), F.lit(0)).cast("decimal(32,2)").alias("assets"),
        F.coalesce(F.sum(F.when(F.col("_usd") < 0, -F.col("_usd"))), F.lit(0)).cast("decimal(32,2)").alias("liabilities"),
        F.count(F.when(F.col("_usd").isNull(), 1)).alias("unconverted_accounts"),
    )
    return totals.select(
        "household_id", "month", "assets", "liabilities", (F.col("assets") - F.col("liabilities")).alias("net_worth"), "unconverted_accounts"
    )


def double_charges_job(spark: SparkSession, folder: str) -> DataFrame:
    return double_charges(read_ledger(spark, folder).postings)


def net_worth_history_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return net_worth_history(L.transactions, L.postings, L.accounts, spark.read.parquet(table_path(folder, "exchange_rates")))


def merchant_aliases_job(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_aliases(read_ledger(spark, folder).postings)


def category_share_of_wallet_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return category_share_of_wallet(L.postings, L.categories)


# Reference SQL: category share of monthly expense debits with the year-earlier spend.
CATEGORY_SHARE_OF_WALLET_SQL = f"""WITH {POSTINGS_CTE},
s AS (
  SELECT p.household_id, CAST(date_trunc('month', p.transaction_date) AS DATE) AS month, c.category_name,
         sum(p.amount) AS spend
  FROM p JOIN categories c ON c.category_id = p.category_id AND c.category_type = 'expense'
  WHERE p.transaction_type = 'debit' GROUP BY ALL
),
t AS (SELECT household_id, month, sum(spend) AS month_expenses FROM s GROUP BY ALL)
SELECT s.household_id, s.month, s.category_name, CAST(s.spend AS DECIMAL(22,2)) AS spend,
       CAST(t.month_expenses AS DECIMAL(32,2)) AS month_expenses,
       {round_ratio_sql('s.spend', 't.month_expenses', 2, 100)} AS share_pct,
       CAST(y.spend AS DECIMAL(22,2)) AS prior_year_spend
FROM s JOIN t USING (household_id, month)
LEFT JOIN s y ON y.household_id = s.household_id AND y.category_name = s.category_name
             AND y.month = CAST(s.month - INTERVAL 12 MONTH AS DATE)
"""

# Reference SQL: equal charges at most three days apart.
DOUBLE_CHARGES_SQL = f"""WITH {POSTINGS_CTE},
d AS (
  SELECT *, nfc_normalize(lower(trim(regexp_replace(merchant, '\\s+', ' ', 'g')))) AS k
  FROM p WHERE transaction_type = 'debit' AND amount > 0
),
e AS (
  SELECT *, lag(transaction_id) OVER w AS earlier_transaction_id,
         CAST(transaction_date - lag(transaction_date) OVER w AS INTEGER) AS days_apart
  FROM d WHERE k <> '' WINDOW w AS (PARTITION BY household_id, k, amount ORDER BY transaction_date, transaction_id)
)
SELECT transaction_id, household_id, account_id, merchant, amount, transaction_date, earlier_transaction_id, days_apart
FROM e WHERE days_apart <= 3
"""

# Reference SQL: net worth at each month's end.
NET_WORTH_HISTORY_SQL = f"""WITH {POSTINGS_CTE},
m AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(transaction_date)), date_trunc('month', max(transaction_date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM ledger_transactions
),
later AS (
  SELECT p.account_id, m.month, sum(CASE WHEN transaction_type = 'credit' THEN amount ELSE -amount END) AS flow
  FROM p JOIN m ON p.transaction_date > last_day(m.month) GROUP BY ALL
),
rate AS (
  SELECT upper(trim(currency)) AS cur, month, arg_max(rate_to_usd, rate_date) AS rate
  FROM exchange_rates JOIN m ON rate_date <= last_day(m.month) GROUP BY ALL
),
u AS (
  SELECT a.household_id, m.month, round(CAST(a.current_balance - coalesce(later.flow, 0) AS DECIMAL(22,2))
         * CAST(CASE WHEN upper(trim(a.currency)) = 'USD' THEN 1 ELSE rate.rate END AS DECIMAL(12,6)), 2) AS usd
  FROM accounts a CROSS JOIN m
  LEFT JOIN later ON later.account_id = a.account_id AND later.month = m.month
  LEFT JOIN rate ON rate.cur = upper(trim(a.currency)) AND rate.month = m.month
)
SELECT household_id, month, coalesce(sum(usd) FILTER (WHERE usd > 0), 0) AS assets,
       coalesce(-sum(usd) FILTER (WHERE usd < 0), 0) AS liabilities, coalesce(sum(usd), 0) AS net_worth,
       count(*) FILTER (WHERE usd IS NULL) AS unconverted_accounts
FROM u GROUP BY ALL
"""
