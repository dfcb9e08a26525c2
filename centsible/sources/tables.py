"""Reading ledger tables under their declared schemas.

A ledger folder holds one Parquet dataset per table, named ``<table>.parquet``.
Columns a file omits are filled with the schema default (see
:func:`apply_defaults`); columns it holds keep their values, NULLs included.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible import schemas
from centsible.functions.dates import month_bounds

# Column defaults of the ledger schema, used only for columns a source omits.
DEFAULTS: dict[str, dict[str, object]] = {
    "categories": {"is_essential": False},
    "accounts": {"current_balance": 0, "currency": "USD", "is_active": True},
    "ledger_transactions": {"is_recurring": False},
    "budgets": {"is_active": True},
    "financial_goals": {"current_amount": 0, "is_active": True},
    "debts": {"is_active": True},
    "recurring_transactions": {"is_active": True},
}

# Audit stamps that default to the load time when a source omits them.
LOAD_TIME_COLUMNS = ("created_at", "updated_at")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def apply_defaults(df: DataFrame, name: str, now: dt.datetime | None = None) -> DataFrame:
    """Add the columns of table ``name`` that ``df`` lacks, with their defaults.

    An omitted column gets its declared default (false, true, 0, ``USD`` or the
    load time); a column that is present is cast to its declared type and left
    as is, so an explicit NULL stays NULL. Output columns follow the schema.
    """
    schema = schemas.TABLES[name]
    present = set(df.columns)
    stamp: Column = F.lit(now).cast("timestamp_ntz") if now else F.localtimestamp()
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in DEFAULTS.get(name, {}):
            cols.append(F.lit(DEFAULTS[name][f.name]).cast(f.dataType).alias(f.name))
        elif f.name in LOAD_TIME_COLUMNS:
            cols.append(stamp.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one ledger table under its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


@dataclass
class Ledger:
    """The ledger tables of one folder, read lazily under declared schemas.

    ``transactions`` is the raw posting feed (versions and re-deliveries
    included); :attr:`postings` is its current state, one row per posting.
    With ``current`` naming a month-partitioned current-state table (kept by
    the upsert, load or stream jobs), :attr:`postings` reads that table
    instead, keeping its ``month`` partition column so month filters prune
    partitions and no de-duplication shuffle is needed.
    """

    spark: SparkSession
    folder: str
    current: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def transactions(self) -> DataFrame:
        return self.table("ledger_transactions")

    @property
    def budgets(self) -> DataFrame:
        return self.table("budgets")

    @property
    def goals(self) -> DataFrame:
        return self.table("financial_goals")

    @property
    def debts(self) -> DataFrame:
        return self.table("debts")

    @property
    def recurring(self) -> DataFrame:
        return self.table("recurring_transactions")

    @property
    def budget_requests(self) -> DataFrame:
        return self.table("budget_requests")

    @property
    def postings(self) -> DataFrame:
        """Current postings: the latest version of each transaction_id."""
        from centsible.operators.postings import latest_postings

        if "_postings" not in self._cache:
            if self.current is not None:
                from centsible.streaming.state import read_current_partitioned

                self._cache["_postings"] = read_current_partitioned(self.spark, self.current)
            else:
                self._cache["_postings"] = latest_postings(self.transactions)
        return self._cache["_postings"]


    def booked(self, lo: dt.date, hi: dt.date | None = None) -> DataFrame:
        """Current postings booked in ``[lo, hi)``, for analyses of a month or a few."""
        from centsible.operators.postings import booked_between, latest_between

        return booked_between(self.postings, lo, hi) if self.current is not None else latest_between(self.transactions, lo, hi)

    def month(self, as_of: dt.date | str | None = None) -> DataFrame:
        """Current postings booked in as_of's calendar month."""
        return self.booked(*month_bounds(as_of))


def read_ledger(spark: SparkSession, folder: str, current: str | None = None) -> Ledger:
    """Open the ledger tables stored in ``folder`` (postings from ``current`` when given)."""
    return Ledger(spark, folder, current)


def month_clustered(df: DataFrame, key: str | list[str] = "transaction_id", month: str = "month") -> DataFrame:
    """Lay rows out for a write partitioned by ``month``.

    Range partitioning on (month, key...) splits a large month across many tasks
    and files instead of sending each month to one task, and sorting within
    each task leaves every file with a narrow, ordered key range, so Parquet
    row-group statistics let a key-range filter skip most of the table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartitionByRange(month, *keys).sortWithinPartitions(month, *keys)


def create_tables(spark: SparkSession, folder: str) -> None:
    """Replace the ledger tables in ``folder`` with empty tables of the declared schemas."""
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(table_path(folder, name))


def append_rows(df: DataFrame, name: str, folder: str, now: dt.datetime | None = None) -> None:
    """Bulk-append rows to a ledger table, filling omitted columns with their defaults.

    The transaction table is written partitioned by booking month so that
    month filters prune files; other tables are appended as they are.
    Validate first with ``operators.quality.table_violations``: Parquet
    enforces none of the ledger's constraints.
    """
    rows = apply_defaults(df, name, now)
    out = table_path(folder, name)
    if name == "ledger_transactions":
        month_clustered(rows.withColumn("month", F.trunc("transaction_date", "MM"))).write.mode("append").partitionBy(
            "month"
        ).parquet(out)
    else:
        rows.write.mode("append").parquet(out)
