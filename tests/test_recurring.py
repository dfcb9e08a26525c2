"""Scheduled charges, projected balances and closed months on hand-worked ledgers. All rows are made up for the tests."""

import datetime as dt

import pytest

from centsible.operators import recurring
from centsible.operators.postings import latest_between, latest_postings
from centsible.plans import closing
from compare import spark_rows
from ledgers import money, write_ledger

D = dt.date


def debit(i, day, amount, merchant, **more):
    return {
        "transaction_id": i,
        "household_id": 1,
        "account_id": 1,
        "category_id": 1,
        "transaction_date": day,
        "amount": money(amount),
        "merchant": merchant,
        "transaction_type": "debit",
        "updated_at": dt.datetime(2025, 1, 1),
        **more,
    }


def schedule(i, description, amount, frequency, start, **more):
    return {
        "recurring_id": i,
        "household_id": 1,
        "description": description,
        "amount": money(amount),
        "frequency": frequency,
        "start_date": start,
        "next_occurrence": start,
        "is_active": True,
        **more,
    }


def matched(spark, tmp_path, postings, schedules, **options):
    L = write_ledger(spark, str(tmp_path), {"ledger_transactions": postings, "recurring_transactions": schedules})
    rows = recurring.recurring_vs_actual(L.postings, L.recurring, **options).collect()
    return {(r["recurring_id"], r["due_date"]): (r["transaction_id"], r["missed"], r["late"], r["amount_changed"]) for r in rows}


def test_one_payment_goes_to_one_of_two_schedules(spark, tmp_path):
    schedules = [schedule(1, "Cloudvault Storage", "9.00", "monthly", D(2025, 3, 1)), schedule(2, "Cloudvault  storage plan", "15.00", "monthly", D(2025, 3, 2))]
    postings = [
        debit(10, D(2025, 3, 2), "14.00", "CLOUDVAULT storage"),  # nearer to the second
        debit(11, D(2025, 4, 1), "12.00", "Cloudvault"),  # as near to both: the first
        debit(12, D(2025, 4, 3), "15.00", "Cloudvault Storage Plan"),  # names the second alone
        debit(13, D(2025, 4, 4), "9.00", "Cloudvaults"),  # another merchant
    ]
    got = matched(spark, tmp_path, postings, schedules, as_of=D(2025, 4, 10))
    assert got == {
        (1, D(2025, 3, 1)): (None, True, False, False),
        (2, D(2025, 3, 2)): (10, False, False, True),
        (1, D(2025, 4, 1)): (11, False, False, True),
        (2, D(2025, 4, 2)): (12, False, False, False),
    }


def test_due_dates_of_every_frequency(spark, tmp_path):
    schedules = [
        schedule(1, "Café Rent", "5.00", "monthly", D(2024, 12, 31)),
        schedule(2, "Tax", "7.00", "yearly", D(2024, 2, 29)),
        schedule(3, "Paper", "1.00", "daily", D(2025, 3, 27)),
        schedule(4, "Milk", "2.00", "biweekly", D(2025, 3, 1), end_date=D(2025, 3, 20)),
        schedule(5, "Off", "2.00", "weekly", D(2025, 3, 1), is_active=False),
        schedule(6, "Odd", "2.00", "Weekly", D(2025, 3, 1)),
        schedule(7, "Over", "2.00", "weekly", D(2025, 3, 1), end_date=D(2025, 2, 1)),
    ]
    postings = [
        debit(1, D(2025, 3, 6), "5.00", "café rent"),  # decomposed accent; late for 28 February
        debit(2, D(2025, 3, 29), "5.00", "CAFÉ RENT"),  # two days before 31 March
        debit(3, D(2025, 3, 27), "5.00", "Cafe Rent"),  # no accent: another name
        debit(4, D(2025, 3, 28), "1.00", "Paper"),
        debit(5, D(2025, 3, 26), "1.00", "Paper"),  # the day before the first daily charge
        debit(6, D(2025, 3, 28), "2.00", "Milk"),  # still in the window of 15 March
    ]
    got = matched(spark, tmp_path, postings, schedules, as_of=D(2025, 4, 2), late_days=2)
    assert {d for i, d in got if i == 1} == {D(2024, 12, 31), D(2025, 1, 31), D(2025, 2, 28), D(2025, 3, 31)}
    assert got[1, D(2025, 2, 28)] == (1, False, True, False) and got[1, D(2025, 3, 31)] == (2, False, False, False)
    assert {d for i, d in got if i == 2} == {D(2024, 2, 29), D(2025, 2, 28)}
    assert {d: r[0] for (i, d), r in got.items() if i == 3} == {D(2025, 3, 27) + dt.timedelta(k): 4 if k == 1 else None for k in range(5)}
    assert {d: r[0] for (i, d), r in got.items() if i == 4} == {D(2025, 3, 1): None, D(2025, 3, 15): None}
    assert {i for i, _ in got} == {1, 2, 3, 4}


def projected(spark, tmp_path, pay, schedules=(), accounts=None, **options):
    own = [{"account_id": 1, "household_id": 1, "account_name": "A", "account_type": "checking", "current_balance": money("100"), "is_active": True}]
    credits = [debit(k, day, amount, "Employer", transaction_type="credit", is_recurring=True) for k, (day, amount) in enumerate(pay)]
    cats = [{"category_id": 1, "category_name": "Salary", "category_type": "income"}]
    tables = {"ledger_transactions": credits, "recurring_transactions": list(schedules), "accounts": accounts or own, "categories": cats}
    L = write_ledger(spark, str(tmp_path), tables)
    rows = recurring.cash_flow_projection(L.accounts, L.postings, L.categories, L.recurring, as_of=D(2025, 1, 30), **options).collect()
    return {(r["account_id"], r["projection_date"]): r for r in rows}


def flows(rows, name):
    return {day: r[name] for (_, day), r in rows.items() if r[name]}


def test_month_ends_and_yearly_charges(spark, tmp_path):
    schedules = [
        schedule(1, "Rent", "10.00", "monthly", D(2024, 5, 31), next_occurrence=D(2025, 1, 31)),
        schedule(2, "Tax", "7.00", "yearly", D(2020, 1, 1), next_occurrence=D(2024, 2, 29)),
        schedule(3, "Later", "1.00", "weekly", D(2025, 4, 20), next_occurrence=D(2025, 4, 15)),
    ]
    got = projected(spark, tmp_path, [], schedules)
    assert len(got) == 90
    assert flows(got, "outflow") == {D(2025, 1, 31): money(10), D(2025, 2, 28): money(17), D(2025, 3, 31): money(10), D(2025, 4, 22): money(1), D(2025, 4, 29): money(1)} | (
        {D(2025, 4, 30): money(10)}
    )
    assert got[1, D(2025, 4, 30)]["projected_balance"] == money(100 - 49)


@pytest.mark.parametrize(
    "pay, want",
    [
        ([(D(2024, 11, 30), 5), (D(2024, 12, 31), 6), (D(2025, 1, 30), 7)], {D(2025, 2, 28): 7, D(2025, 3, 30): 7, D(2025, 4, 30): 7}),
        # 10 and 15 days apart: the median of 12.5 counts as 13.
        ([(D(2025, 1, 1), 5), (D(2025, 1, 11), 5), (D(2025, 1, 26), 4), (D(2025, 1, 26), 4)], {D(2025, 1, 26) + dt.timedelta(13 * k): 8 for k in range(1, 8)}),
        ([(D(2025, 1, 15), 5), (D(2025, 1, 29), 5)], {}),  # two pay dates are no rhythm
        ([(D(2024, 12, 1), 5), (D(2024, 12, 8), 5), (D(2024, 12, 15), 5)], {}),  # it has stopped
    ],
)
def test_pay_comes_at_its_usual_distance(spark, tmp_path, pay, want):
    assert flows(projected(spark, tmp_path, pay), "inflow") == {day: money(x) for day, x in want.items()}


def test_only_the_home_account_moves(spark, tmp_path):
    account = lambda i, kind, balance, active=True: {
        "account_id": i, "household_id": 1, "account_name": "A", "account_type": kind, "current_balance": balance, "is_active": active
    }
    own = [account(1, "savings", money(5)), account(2, "checking", None), account(3, "checking", money(9), False), account(4, "checking", money(7))]
    got = projected(spark, tmp_path, [], [schedule(1, "Rent", "1.00", "weekly", D(2025, 2, 1))], own, days=9)
    assert len(got) == 27 and {r["projected_balance"] for (i, _), r in got.items() if i == 1} == {money(5)}
    # Both checking accounts are unused, so the smaller id is home; its balance is unknown.
    assert {r["projected_balance"] for (i, _), r in got.items() if i == 2} == {None} and got[2, D(2025, 2, 8)]["outflow"] == money(1)
    assert flows({k: r for k, r in got.items() if k[0] == 4}, "outflow") == {}


def closed(spark, folder, rows, table):
    cats = [{"category_id": 1, "category_name": "Food", "category_type": "expense"}, {"category_id": 2, "category_name": "Pay", "category_type": "income"}]
    L = write_ledger(spark, folder, {"ledger_transactions": rows, "categories": cats})
    figures = ("closed_income", "closed_expenses", "current_income", "current_expenses", "income_change", "expenses_change")
    return {r["month"]: tuple(int(r[c]) for c in figures) for r in closing.month_close(L.transactions, L.categories, table).collect()}


def test_closed_months_stay_and_corrections_show_as_changes(spark, tmp_path):
    at = lambda month, day, hour=0: {"updated_at": dt.datetime(2025, month, day, hour)}
    first = [
        debit(1, D(2025, 1, 10), 10, "A", **at(1, 10)),
        debit(1, D(2025, 1, 10), 12, "A", **at(2, 5, 23)),  # corrected in time, and delivered twice
        debit(1, D(2025, 1, 10), 12, "A", **at(2, 5, 23)),
        debit(2, D(2025, 1, 11), 5, "A", **at(2, 6)),  # at the closing time: too late
        debit(3, D(2025, 2, 1), 50, "B", category_id=2, **at(2, 1)),
    ]
    table = str(tmp_path / "closed")
    assert closed(spark, str(tmp_path / "a"), first, table) == {D(2025, 1, 1): (0, 12, 0, 17, 0, 5)}
    later = first + [debit(1, D(2025, 2, 2), 12, "A", **at(3, 1)), debit(4, D(2025, 3, 9), 1, "A", **at(3, 9))]
    # The feed of the second run has lost a posting; what was closed stands.
    assert closed(spark, str(tmp_path / "b"), later[1:], table) == {D(2025, 1, 1): (0, 12, 0, 5, 0, -7), D(2025, 2, 1): (50, 12, 50, 12, 0, 0)}
    before = sorted(p.name for p in (tmp_path / "closed").glob("month=2025-01-01/*.parquet"))
    closed(spark, str(tmp_path / "c"), later[3:], table)
    assert sorted(p.name for p in (tmp_path / "closed").glob("month=2025-01-01/*.parquet")) == before


def test_months_read_alone_follow_corrections_across_months(spark, tmp_path):
    at = lambda day: {"updated_at": dt.datetime(2025, 5, day)}
    rows = [
        debit(1, D(2025, 3, 5), 1, "stays", **at(1)),
        debit(2, D(2025, 3, 5), 1, "moves out", **at(1)),
        debit(2, D(2025, 4, 5), 1, "moves out", **at(2)),
        debit(3, D(2025, 2, 5), 1, "moves in", **at(1)),
        debit(3, D(2025, 3, 5), 1, "moves in", **at(3)),
        debit(4, D(2025, 3, 5), 1, "there", **at(1)),
        debit(4, D(2025, 2, 5), 1, "and back", **at(2)),
        debit(4, D(2025, 3, 6), 2, "again", **at(3)),
        debit(4, D(2025, 3, 6), 2, "again", **at(3)),
    ]
    L = write_ledger(spark, str(tmp_path), {"ledger_transactions": rows})
    for lo, hi in [(D(2025, 2, 1), D(2025, 3, 1)), (D(2025, 3, 1), D(2025, 4, 1)), (D(2025, 3, 1), None), (D(2025, 6, 1), None)]:
        got = latest_between(L.transactions, lo, hi)
        want = latest_postings(L.transactions).where(f"transaction_date >= '{lo}'" + (f" AND transaction_date < '{hi}'" if hi else ""))
        assert sorted(map(str, spark_rows(got))) == sorted(map(str, spark_rows(want)))
