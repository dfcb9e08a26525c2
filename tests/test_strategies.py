"""Debt strategies on hand-worked debts, made up for the tests."""

import datetime as dt

from centsible.operators.strategies import clear_debts, debt_strategies
from ledgers import money, write_ledger


def debt(i, household, balance, rate, minimum, **more):
    row = {"debt_id": i, "household_id": household, "debt_name": f"loan {i}", "principal_amount": money(balance), "current_balance": money(balance)}
    return row | {"interest_rate": rate, "minimum_payment": money(minimum), "start_date": dt.date(2024, 1, 1), "is_active": True} | more


def test_order_of_payment(spark, tmp_path):
    from decimal import Decimal

    debts = [
        debt(1, 1, "1000.00", Decimal("0.1200"), "100.00"),
        debt(2, 1, "300.00", Decimal("0.0000"), "50.00"),
        debt(3, 1, "900.00", Decimal("0.5000"), "50.00", is_active=False),
        debt(4, 2, "100000.00", Decimal("9.9999"), "1.00"),  # grows for ever
    ]
    L = write_ledger(spark, str(tmp_path), {"debts": debts})
    got = {(r["household_id"], r["strategy"]): tuple(r)[2:] for r in debt_strategies(L.debts, dt.date(2025, 12, 31)).collect()}
    # Highest rate, 250.00 a month: 1000 > 810 > 618.10 > 424.28 > 228.52 > 30.81 beside 300 > ... > 50, both paid in month 6.
    assert got[1, "highest_rate"] == (money(250), 6, dt.date(2026, 6, 1), money("31.12"))
    # Smallest balance: the second is paid in two months; the first stands at 910, 819.10, 577.29, 333.06, 86.39 and 0.
    assert got[1, "smallest_balance"] == (money(250), 6, dt.date(2026, 6, 1), money("37.25"))
    assert got[2, "highest_rate"] == got[2, "smallest_balance"] == (money(101), None, None, None)


def test_interest_rounds_half_away_from_zero():
    assert clear_debts([50], [1200], [51], 51, 1) == (1, 1)  # half a cent
    assert clear_debts([49], [1200], [49], 49, 1) == (1, 0)
