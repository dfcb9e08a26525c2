"""The denormalised ledger and its calendar labels.

:func:`enriched_transactions` joins each current posting to its category, the
parent category and the account; :func:`visual_transactions` adds month,
quarter and ISO-week labels and rounds measures for display. Date bounds are
applied after choosing each posting's latest version (a correction could move
a posting's booking date), and are pushed to the scan by Catalyst where the
source is already a current-state table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centsible.functions.dates import day_name, day_of_week, fiscal_labels, month_name
from centsible.functions.sqlref import POSTINGS_CTE

ENRICHED_COLUMNS = (
    "transaction_id",
    "household_id",
    "transaction_date",
    "amount",
    "description",
    "merchant",
    "transaction_type",
    "category_name",
    "category_type",
    "is_essential",
    "parent_category",
    "account_name",
    "account_type",
    "year",
    "month",
    "day_of_week",
    "day_name",
    "month_name",
)


def enriched_transactions(
    postings: DataFrame,
    categories: DataFrame,
    accounts: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
) -> DataFrame:
    """Each posting with category, parent category, account and calendar fields.

    Postings without a known category or account drop out; both date bounds
    are optional and inclusive.
    """
    p = postings
    if start_date is not None:
        p = p.where(F.col("transaction_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        p = p.where(F.col("transaction_date") <= F.lit(end_date).cast("date"))
    cat = categories.select("category_id", "category_name", "category_type", "is_essential", "parent_category_id")
    parent = categories.select(
        F.col("category_id").alias("parent_category_id"), F.col("category_name").alias("parent_category")
    )
    acc = accounts.select("account_id", "account_name", "account_type")
    d = F.col("transaction_date")
    return (
        p.join(cat, "category_id")
        .join(parent, "parent_category_id", "left")
        .join(acc, "account_id")
        .select(
            *ENRICHED_COLUMNS[:13],
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            day_of_week(d).alias("day_of_week"),
            day_name(d).alias("day_name"),
            month_name(d).alias("month_name"),
        )
    )


def add_calendar_labels(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add year_month ('2024-05'), quarter ('2024Q2') and ISO week; no-op without the column."""
    if date_col not in df.columns:
        return df
    d = F.col(date_col)
    return df.withColumns(
        {
            "year_month": F.date_format(d, "yyyy-MM"),
            "quarter": F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string")),
            "week": F.weekofyear(d),
        }
    )


ROUND_EXCLUDE = ("transaction_id", "household_id", "year", "month", "day_of_week", "week")


def round_measures(df: DataFrame, scale: int = 2, exclude=ROUND_EXCLUDE) -> DataFrame:
    """Round numeric columns half away from zero to ``scale`` places, keeping their types.

    Integral columns and decimals of ``scale`` places or fewer are already
    exact and pass through unchanged.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if f.name in exclude:
            cols.append(c)
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            cols.append(F.round(c, scale).cast(t).alias(f.name))
        elif isinstance(t, T.DecimalType) and t.scale > scale:
            cols.append(F.round(c, scale).cast(T.DecimalType(t.precision, scale)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def visual_transactions(postings: DataFrame, categories: DataFrame, accounts: DataFrame) -> DataFrame:
    """The dashboard's transaction dataset: enriched rows, calendar labels, rounded measures."""
    return round_measures(add_calendar_labels(enriched_transactions(postings, categories, accounts)))


def fiscal_periods(postings: DataFrame, start_month: int = 7) -> DataFrame:
    """Fiscal year, quarter and period of each posting for a fiscal year starting in start_month."""
    labels = fiscal_labels(F.col("transaction_date"), start_month)
    return postings.select("transaction_id", "transaction_date", *[v.alias(k) for k, v in labels.items()])


ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _parses(c: F.Column) -> F.Column:
    return c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def coerce_date_columns(df: DataFrame) -> DataFrame:
    """Give date type to text columns named like a date whose every value is an ISO date.

    One global aggregate decides, for all candidate columns at once, whether
    every non-NULL value parses; only that one-row answer reaches the driver.
    Other columns, and candidates with any unparseable value, are untouched.
    """
    candidates = [
        f.name for f in df.schema.fields if "date" in f.name.lower() and isinstance(f.dataType, T.StringType)
    ]
    if not candidates:
        return df
    parses_all = df.agg(
        *[F.bool_and(F.col(c).isNull() | _parses(F.col(c))).alias(f"c{i}") for i, c in enumerate(candidates)]
    ).first()
    convert = {c for i, c in enumerate(candidates) if parses_all[f"c{i}"] is not False}
    return df.select(
        *[F.to_date(F.col(c), "yyyy-MM-dd").alias(c) if c in convert else F.col(c) for c in df.columns]
    )


_ENRICHED_SELECT = """p.transaction_id, p.household_id, p.transaction_date, p.amount, p.description, p.merchant,
       p.transaction_type, c.category_name, c.category_type, c.is_essential, pc.category_name AS parent_category,
       a.account_name, a.account_type, CAST(year(p.transaction_date) AS INTEGER) AS year,
       CAST(month(p.transaction_date) AS INTEGER) AS month, CAST(dayofweek(p.transaction_date) AS INTEGER) AS day_of_week,
       rpad(strftime(p.transaction_date, '%A'), 9, ' ') AS day_name,
       rpad(strftime(p.transaction_date, '%B'), 9, ' ') AS month_name"""

_ENRICHED_FROM = """FROM p JOIN categories c ON c.category_id = p.category_id
LEFT JOIN categories pc ON pc.category_id = c.parent_category_id
JOIN accounts a ON a.account_id = p.account_id"""

# Reference SQL: the denormalised ledger without date bounds.
ENRICHED_TRANSACTIONS_SQL = f"""WITH {POSTINGS_CTE}
SELECT {_ENRICHED_SELECT}
{_ENRICHED_FROM}
"""

# Reference SQL: the dashboard's transaction dataset.
VISUAL_TRANSACTIONS_SQL = f"""WITH {POSTINGS_CTE}
SELECT {_ENRICHED_SELECT},
       strftime(p.transaction_date, '%Y-%m') AS year_month,
       CAST(year(p.transaction_date) AS VARCHAR) || 'Q' || CAST(quarter(p.transaction_date) AS VARCHAR) AS quarter,
       CAST(weekofyear(p.transaction_date) AS INTEGER) AS week
{_ENRICHED_FROM}
"""

# Reference SQL: fiscal labels for a fiscal year starting in July.
FISCAL_PERIODS_SQL = f"""WITH {POSTINGS_CTE}
SELECT transaction_id, transaction_date,
       CAST(CASE WHEN month(transaction_date) >= 7 THEN year(transaction_date) + 1 ELSE year(transaction_date) END
            AS INTEGER) AS fiscal_year,
       CAST((((month(transaction_date) - 7 + 12) % 12)) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       CAST(((month(transaction_date) - 7 + 12) % 12) + 1 AS INTEGER) AS fiscal_period
FROM p
"""
