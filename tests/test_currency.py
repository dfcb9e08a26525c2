"""Dollar amounts, emergency cash and corrections on hand-worked rows. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from centsible.operators import corrections, currency
from ledgers import money, write_ledger

D = dt.date


def tx(i, day, amount, account, stamp=1, **more):
    return {
        "transaction_id": i, "household_id": 1, "account_id": account, "category_id": 1, "transaction_date": day, "amount": money(amount),
        "transaction_type": "debit", "updated_at": dt.datetime(2025, 1, stamp), **more,
    }


def account(i, code, balance=None, kind="checking"):
    return {"account_id": i, "household_id": 1, "account_name": "A", "account_type": kind, "currency": code, "current_balance": balance, "is_active": True}


def rates(spark, *rows):
    return spark.createDataFrame([(c, d, Decimal(r)) for c, d, r in rows], "currency string, rate_date date, rate_to_usd decimal(12,6)")


def test_the_last_rate_counts_however_old(spark, tmp_path):
    own = [account(1, " eur "), account(2, "USD"), account(3, None), account(4, "CHF")]
    days = [(1, D(2025, 1, 2), 1), (2, D(2025, 1, 3), 1), (3, D(2025, 1, 6), 1), (4, D(2026, 3, 1), 1), (5, D(2025, 1, 3), 2), (6, D(2025, 1, 3), 3), (7, D(2025, 1, 3), 4), (8, D(2025, 1, 3), None)]
    L = write_ledger(spark, str(tmp_path), {"accounts": own, "ledger_transactions": [tx(i, day, "-0.50", a) for i, day, a in days]})
    table = rates(spark, ("EUR", D(2025, 1, 3), "1.01"), ("EUR", D(2025, 1, 3), "1.01"), ("EUR", D(2025, 1, 7), "1.2"), ("USD", D(2025, 1, 1), "3"), ("GBP", D(2025, 2, 1), "2"))
    got = {r["transaction_id"]: (r["rate_date"], r["amount_usd"]) for r in currency.ledger_in_usd(L.postings, L.accounts, table).collect()}
    none = (None, None)
    assert got == {
        1: none, 2: (D(2025, 1, 3), money("-0.51")), 3: (D(2025, 1, 3), money("-0.51")), 4: (D(2025, 1, 7), money("-0.60")),
        5: (None, money("-0.50")), 6: none, 7: none, 8: none,
    }


def test_months_covered(spark, tmp_path):
    own = [account(1, "USD", money(100)), account(2, "EUR", money(100), "savings"), account(3, "USD", money(900), "investment"), account(4, "USD", None)]
    cats = [{"category_id": 1, "category_name": "Rent", "category_type": "expense", "is_essential": True}, {"category_id": 2, "category_name": "Fun", "category_type": "expense", "is_essential": False}]
    rows = [tx(1, D(2025, 9, 30), 300, 1), tx(2, D(2025, 4, 1), 300, 1), tx(3, D(2025, 3, 31), 999, 1), tx(4, D(2025, 10, 1), 999, 1), tx(5, D(2025, 9, 1), 999, 1, category_id=2)]
    L = write_ledger(spark, str(tmp_path), {"accounts": own, "categories": cats, "ledger_transactions": rows})
    (got,) = currency.emergency_runway(L.postings, L.accounts, L.categories, rates(spark, ("EUR", D(2025, 1, 1), "1.5")), D(2025, 10, 15)).collect()
    assert tuple(got) == (1, money(250), money(100), Decimal("2.5"))


def test_each_changed_field_is_listed(spark, tmp_path):
    rows = [
        tx(1, D(2025, 1, 1), 5, 1, tags=["a b", "é/"], notes=None),
        tx(1, D(2025, 1, 1), 5, 1, 2, tags=["a b", "é/"], notes=""),
        tx(1, D(2025, 1, 1), 5, 1, 2, tags=["a b", "é/"], notes=""),
        tx(1, D(2025, 1, 2), 5, 1, 3, tags=None, notes=""),
        tx(1, D(2025, 1, 2), 5, 1, 4, tags=None, notes=""),
        tx(2, D(2025, 1, 1), 5, 1),
        tx(2, D(2025, 1, 1), 5, 1),
    ]
    L = write_ledger(spark, str(tmp_path), {"ledger_transactions": rows})
    got = {(r["updated_at"].day, r["field"]): (r["old_value"], r["new_value"]) for r in corrections.posting_corrections(L.transactions).collect()}
    assert got == {(2, "notes"): (None, ""), (3, "tags"): ('["a b","é/"]', None), (3, "transaction_date"): ("2025-01-01", "2025-01-02")}
