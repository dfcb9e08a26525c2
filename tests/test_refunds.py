"""Refunds and their purchases, on a hand-worked ledger and against a plain search. Hand-built rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from centsible.functions.text import name_key
from centsible.operators.refunds import refund_matches
from centsible.sources.tables import read_ledger
from ledgers import money, write_ledger

D = dt.date


def posting(i, kind, day, amount, merchant="Juniper Café", **more):
    row = {"transaction_id": i, "household_id": 1, "category_id": 1, "transaction_date": day, "amount": money(amount), "merchant": merchant}
    return row | {"transaction_type": kind, "updated_at": dt.datetime(2025, 1, 1)} | more


def test_refunds_are_served_in_order(spark, tmp_path):
    postings = [
        posting(1, "debit", D(2025, 1, 1), "20.00"),
        posting(2, "debit", D(2025, 1, 5), "50.00", "JUNIPER  Café "),
        posting(3, "debit", D(2025, 1, 5), "30.00"),
        posting(9, "debit", D(2025, 1, 9), "20.00", household_id=2),
        posting(10, "credit", D(2025, 1, 5), "20.00"),  # an equal amount goes before a later date
        posting(11, "credit", D(2025, 1, 6), "20.00"),  # the greatest id of the latest day
        posting(12, "credit", D(2025, 1, 7), "20.00"),  # 10.00 are left there
        posting(13, "credit", D(2025, 1, 7), "31.00"),  # none has that much left
        posting(14, "credit", D(2025, 4, 5), "30.00"),  # 90 days later
        posting(15, "credit", D(2025, 4, 6), "1.00"),  # 91 days later
        posting(16, "credit", D(2025, 1, 6), "5.00", " "),
        posting(17, "credit", D(2025, 1, 6), "5.00", category_id=2),
    ]
    categories = [{"category_id": i, "category_name": t, "category_type": t} for i, t in ((1, "expense"), (2, "income"))]
    L = write_ledger(spark, str(tmp_path), {"ledger_transactions": postings, "categories": categories})
    got = {r["transaction_id"]: r for r in refund_matches(L.postings, L.categories).collect()}
    assert {i: r["purchase_id"] for i, r in got.items()} == {10: 1, 11: 3, 12: 2, 13: None, 14: 2, 15: None}
    assert (got[12]["purchase_date"], got[12]["purchase_amount"], got[12]["amount"]) == (D(2025, 1, 5), money(50), money(20))


def searched(rows, max_days):
    """Every refund in turn against every purchase."""
    left, out = {r["transaction_id"]: r["amount"] for r in rows if r["transaction_type"] == "debit"}, {}
    groups = {}
    for r in rows:
        groups.setdefault((r["household_id"], r["label"]), []).append(r)
    for group in groups.values():
        purchases = [r for r in group if r["transaction_type"] == "debit"]
        for refund in sorted((r for r in group if r["transaction_type"] == "credit"), key=lambda r: (r["transaction_date"], r["transaction_id"])):
            fits = [
                (left[p["transaction_id"]] == p["amount"] == refund["amount"], p["transaction_date"], p["transaction_id"])
                for p in purchases
                if 0 <= (refund["transaction_date"] - p["transaction_date"]).days <= max_days and left[p["transaction_id"]] >= refund["amount"]
            ]
            out[refund["transaction_id"]] = max(fits)[2] if fits else None
            if fits:
                left[max(fits)[2]] -= refund["amount"]
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("max_days", [90, 7])
def test_equals_plain_search(spark, data_dir, dataset, max_days):
    L = read_ledger(spark, f"{data_dir}/{dataset}")
    expense = L.categories.where("category_type = 'expense'")
    rows = L.postings.join(expense, "category_id", "left_semi").where("amount > 0 AND transaction_type IN ('debit', 'credit') AND trim(merchant) <> ''")
    labels = rows.groupBy(name_key(F.col("merchant")).alias("_key")).agg(F.min("transaction_id").alias("label"))
    rows = rows.withColumn("_key", name_key(F.col("merchant"))).join(labels, "_key")
    rows = rows.select("transaction_id", "household_id", "transaction_date", "amount", "transaction_type", "label").collect()
    got = refund_matches(L.postings, L.categories, max_days).collect()
    expected = searched(rows, max_days)
    assert {r["transaction_id"]: r["purchase_id"] for r in got} == expected
    assert len(got) == len(expected) and any(expected.values())
