"""Declared schemas of the ledger tables.

Every reader applies these schemas instead of inferring types, so money stays
``decimal(12,2)``, ids stay 64-bit and audit stamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _schema(
    ("category_id", T.LongType()),
    ("category_name", T.StringType()),
    ("parent_category_id", T.LongType()),
    ("category_type", T.StringType()),
    ("is_essential", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
)

ACCOUNTS = _schema(
    ("account_id", T.LongType()),
    ("household_id", T.LongType()),
    ("account_name", T.StringType()),
    ("account_type", T.StringType()),
    ("current_balance", MONEY),
    ("currency", T.StringType()),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
)

TRANSACTIONS = _schema(
    ("transaction_id", T.LongType()),
    ("household_id", T.LongType()),
    ("account_id", T.LongType()),
    ("category_id", T.LongType()),
    ("transaction_date", T.DateType()),
    ("amount", MONEY),
    ("description", T.StringType()),
    ("merchant", T.StringType()),
    ("transaction_type", T.StringType()),
    ("is_recurring", T.BooleanType()),
    ("tags", T.ArrayType(T.StringType())),
    ("notes", T.StringType()),
    ("created_at", T.TimestampNTZType()),
    ("updated_at", T.TimestampNTZType()),
)

BUDGETS = _schema(
    ("budget_id", T.LongType()),
    ("household_id", T.LongType()),
    ("category_id", T.LongType()),
    ("budget_period", T.StringType()),
    ("budget_amount", MONEY),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
)

GOALS = _schema(
    ("goal_id", T.LongType()),
    ("household_id", T.LongType()),
    ("goal_name", T.StringType()),
    ("goal_type", T.StringType()),
    ("target_amount", MONEY),
    ("current_amount", MONEY),
    ("target_date", T.DateType()),
    ("priority", T.IntegerType()),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
)

DEBTS = _schema(
    ("debt_id", T.LongType()),
    ("household_id", T.LongType()),
    ("debt_name", T.StringType()),
    ("debt_type", T.StringType()),
    ("principal_amount", MONEY),
    ("current_balance", MONEY),
    ("interest_rate", RATE),
    ("minimum_payment", MONEY),
    ("payment_due_day", T.IntegerType()),
    ("start_date", T.DateType()),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
)

RECURRING = _schema(
    ("recurring_id", T.LongType()),
    ("household_id", T.LongType()),
    ("category_id", T.LongType()),
    ("description", T.StringType()),
    ("amount", MONEY),
    ("frequency", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
    ("next_occurrence", T.DateType()),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampNTZType()),
)

BUDGET_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("household_id", T.LongType()),
    ("category_name", T.StringType()),
    ("amount", MONEY),
    ("requested_at", T.TimestampNTZType()),
)

# Table name -> declared schema. The first column of each is its key.
TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "accounts": ACCOUNTS,
    "ledger_transactions": TRANSACTIONS,
    "budgets": BUDGETS,
    "financial_goals": GOALS,
    "debts": DEBTS,
    "recurring_transactions": RECURRING,
    "budget_requests": BUDGET_REQUESTS,
}

# The seven tables of the ledger proper (budget requests are an input feed).
LEDGER_TABLES = (
    "categories",
    "accounts",
    "ledger_transactions",
    "budgets",
    "financial_goals",
    "debts",
    "recurring_transactions",
)


def key_column(table: str) -> str:
    """Primary key of a ledger table: its first declared column."""
    return TABLES[table].fields[0].name
