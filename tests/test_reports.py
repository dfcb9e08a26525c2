"""Exports, the monthly report and forecasts on a hand-worked ledger. All rows are made up for the tests."""

import csv
import datetime as dt

import pytest

from centsible.operators import forecast
from centsible.plans import exports
from ledgers import money, write_ledger

D = dt.date
CATS = [
    {"category_id": 1, "category_name": "Income", "category_type": "income"},
    {"category_id": 2, "category_name": "Living", "category_type": "expense"},
    {"category_id": 3, "category_name": "Food", "category_type": "expense", "parent_category_id": 2},
    {"category_id": 4, "category_name": "Rent", "category_type": "expense", "parent_category_id": 2},
]


def tx(i, day, amount, category, kind="debit", merchant="Shop"):
    return {
        "transaction_id": i,
        "household_id": 1,
        "account_id": 1,
        "category_id": category,
        "transaction_date": day,
        "amount": money(amount),
        "merchant": merchant,
        "transaction_type": kind,
        "updated_at": dt.datetime(2025, 1, 1),
    }


@pytest.fixture
def ledger(spark, tmp_path):
    """October: 1,000 in, 780 out; food at 120 % and rent at 95 % of its budget."""
    rows = [
        tx(1, D(2025, 10, 1), 1000, 1, "credit", "Employer"),
        tx(2, D(2025, 10, 2), 120, 3, merchant="Grocer, \"Fine\" & Co"),
        tx(3, D(2025, 10, 3), 660, 4, merchant=None),
        tx(4, D(2025, 9, 3), 50, 3),
    ]
    budget = lambda i, category, amount: {
        "budget_id": i, "household_id": 1, "category_id": category, "budget_period": "monthly", "budget_amount": money(amount),
        "start_date": D(2025, 1, 1), "is_active": True,
    }
    account = {"account_id": 1, "household_id": 1, "account_name": "Main", "account_type": "checking"}
    tables = {"categories": CATS, "ledger_transactions": rows, "accounts": [account], "budgets": [budget(1, 3, 100), budget(2, 4, "694.74")]}
    return write_ledger(spark, str(tmp_path / "in"), tables)


def read_csv(folder):
    """All rows of a folder of CSV files with headers, by the standard library."""
    return [row for part in sorted(folder.glob("*.csv")) for row in csv.DictReader(part.open(newline=""), escapechar="\\")]


def test_core_csv_export(ledger, tmp_path):
    manifest = exports.export_core_csv(ledger, str(tmp_path / "out"), D(2025, 10, 15)).collect()
    assert {(r["dataset"], r["row_count"], r["status"]) for r in manifest} == {("transactions", 4, "ok"), ("budget_performance", 2, "ok"), ("monthly_summary", 2, "ok")}
    transactions = {r["transaction_id"]: r for r in read_csv(tmp_path / "out" / "transactions")}
    assert transactions["2"]["merchant"] == 'Grocer, "Fine" & Co' and transactions["2"]["parent_category"] == "Living"
    assert transactions["2"]["transaction_date"] == "2025-10-02" and "year_month" not in transactions["2"]
    october = [r for r in read_csv(tmp_path / "out" / "monthly_summary") if r["month"] == "2025-10-01"]
    assert [(r["income"], r["expense"], r["savings_rate"]) for r in october] == [("1000.00", "780.00", "22.00")]


def test_monthly_report_tables(ledger, tmp_path):
    tables = exports.monthly_report(ledger, str(tmp_path / "out"), D(2025, 10, 15))
    rows = {name: df.collect() for name, df in tables.items()}
    assert [r["report_month"] for r in rows["header"]] == ["October 2025"]
    assert [(r["amount"]) for r in sorted(rows["executive_summary"], key=lambda r: r["position"])] == ["$1,000.00", "$780.00", "$220.00", "22.0%"]
    alerts = sorted(rows["alerts"], key=lambda r: r["position"])
    assert [(r["type"], r["message"]) for r in alerts] == [
        ("budget_exceeded", "Food: $120.00 spent ($20.00 over budget)"),
        ("budget_warning", "Rent: 95.0% of budget used"),
    ]
    assert {(r["month"], r["total_spent"]) for r in rows["spending_trend"]} == {(D(2025, 9, 1), money(50)), (D(2025, 10, 1), money(780))}
    assert len(rows["budget_section"]) == 2 and len(rows["expense_section"]) == 2 and rows["recommendations"]


def test_analytics_script(spark, ledger, tmp_path):
    manifest = exports.analytics_script(ledger, str(tmp_path / "out"), D(2025, 10, 15)).collect()
    assert {r["dataset"]: r["row_count"] for r in manifest} == {
        "monthly_spending_trends": 3, "budget_variance": 2, "top_merchants": 0, "spending_anomalies": 0, "savings_rate": 2
    }
    variance = spark.read.parquet(str(tmp_path / "out" / "budget_variance")).collect()
    assert {(r["category_name"], r["variance"]) for r in variance} == {("Food", money(-20)), ("Rent", money("34.74"))}


def test_forecast_of_a_straight_line(spark, tmp_path):
    rows = [tx(k, D(2025, k, 5), 10 * k, 3) for k in range(1, 5)] + [tx(10 + k, D(2025, k, 5), 70, 4) for k in range(1, 5)]
    L = write_ledger(spark, str(tmp_path), {"categories": CATS, "ledger_transactions": rows})
    got = {r["category_name"]: r for r in forecast.spend_forecast(L.postings, L.categories).collect()}
    # The line goes on to 50, the last three months average 30.
    assert (got["Food"]["trend_estimate"], got["Food"]["trailing_mean"], got["Food"]["forecast_spend"]) == (50.0, 30.0, money(40))
    assert got["Rent"]["forecast_spend"] == money(70) and got["Rent"]["forecast_month"] == D(2025, 5, 1)
