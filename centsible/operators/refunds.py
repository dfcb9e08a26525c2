"""Refunds matched to the purchases they pay back.

Refunds are served one after another, because each takes up money that later ones can't have. Only
refunds of one household at one merchant compete, and only over the purchases of ``max_days``. So Spark
drops the purchases that no refund can reach, sorts the rest by group and date, and each task walks its
rows once, keeping no more than the open purchases of that period in memory.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.functions import money
from centsible.functions.text import name_key, plain_name
from centsible.sources.tables import read_ledger

MATCHES = "transaction_id bigint, household_id bigint, merchant string, day int, cents bigint, purchase_id bigint, purchase_day int, purchase_cents bigint"


class OpenPurchases:
    """Purchases of one household at one merchant that a refund may still go to, oldest first."""

    def __init__(self, max_days: int):
        self.max_days = max_days
        self.purchases = deque()
        self.untouched = defaultdict(deque)  # by amount

    def add(self, purchase_id: int, day: int, cents: int) -> None:
        purchase = {"id": purchase_id, "day": day, "cents": cents, "left": cents}
        self.purchases.append(purchase)
        self.untouched[cents].append(purchase)

    def _expire(self, today: int) -> None:
        while self.purchases and self.purchases[0]["day"] < today - self.max_days:
            old = self.purchases.popleft()
            same = self.untouched.get(old["cents"])
            if same and same[0] is old:
                same.popleft()
            if not same:
                self.untouched.pop(old["cents"], None)

    def refund(self, today: int, cents: int) -> dict | None:
        """The purchase that a refund goes to: an untouched one of equal amount, or else the latest with enough left."""
        self._expire(today)
        same = self.untouched.get(cents, ())
        while same and same[-1]["left"] < cents:
            same.pop()
        found = same[-1] if same else next((p for p in reversed(self.purchases) if p["left"] >= cents), None)
        if found:
            found["left"] -= cents
        return found


def _walk(max_days: int):
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, purchases = None, None
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if row.group != group:
                    group, purchases = row.group, OpenPurchases(max_days)
                if not row.is_refund:
                    purchases.add(row.transaction_id, row.day, row.cents)
                    continue
                found = purchases.refund(row.day, row.cents) or {"id": None, "day": None, "cents": None}
                rows.append((row.transaction_id, row.household_id, row.merchant, row.day, row.cents, found["id"], found["day"], found["cents"]))
            names = [field.split()[0] for field in MATCHES.split(", ")]
            yield pd.DataFrame(rows, columns=names).astype({"purchase_id": "Int64", "purchase_day": "Int32", "purchase_cents": "Int64"})

    return match


def refund_matches(postings: DataFrame, categories: DataFrame, max_days: int = 90) -> DataFrame:
    """One row per refund with the purchase it pays back; its columns are NULL if none fits.

    Refunds are credits in expense categories. Each goes whole to one purchase of the same household and
    merchant, booked up to ``max_days`` before, that has enough left after earlier refunds.
    """
    expense = categories.where(F.col("category_type") == "expense").select("category_id")
    day = F.unix_date("transaction_date")
    spent = (
        postings.where(F.col("transaction_type").isin("debit", "credit") & (F.col("amount") > 0) & (plain_name(F.col("merchant")) != ""))
        .join(expense, "category_id", "left_semi")
        .select(
            "transaction_id",
            "household_id",
            "merchant",
            name_key(F.col("merchant")).alias("_key"),
            day.alias("day"),
            money.cents(F.col("amount")).cast("long").alias("cents"),
            (F.col("transaction_type") == "credit").alias("is_refund"),
        )
    )
    # Periods as long as the reach of a refund: it can go to purchases of its own period and the one before.
    period = F.floor(F.col("day") / (max_days + 1))
    reach = F.flatten(F.collect_set(F.array(period, period - 1)))
    groups = spent.where("is_refund").groupBy("household_id", "_key").agg(F.min("transaction_id").alias("group"), reach.alias("_periods"))
    within_reach = spent.join(groups, ["household_id", "_key"]).where(F.array_contains("_periods", period))
    in_order = within_reach.drop("_key", "_periods").repartition("group").sortWithinPartitions("group", "day", "is_refund", "transaction_id")
    amount = lambda c: (F.col(c) / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,2)")
    return in_order.mapInPandas(_walk(max_days), MATCHES).select(
        "transaction_id",
        "household_id",
        "merchant",
        F.date_from_unix_date("day").alias("transaction_date"),
        amount("cents").alias("amount"),
        "purchase_id",
        F.date_from_unix_date("purchase_day").alias("purchase_date"),
        amount("purchase_cents").alias("purchase_amount"),
    )


def refund_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return refund_matches(L.postings, L.categories)
