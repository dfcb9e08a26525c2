"""Edge cases on small hand-built ledgers, with expected values worked out by hand.

All rows below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from centsible.operators import accounts, anomalies, budgets, calendar, goals, hierarchy, merchants
from centsible.operators import report, savings
from ledgers import money, write_ledger

D = dt.date
AS_OF = D(2025, 10, 15)

CATS = [
    {"category_id": 1, "category_name": "Earnings", "category_type": "income"},
    {"category_id": 2, "category_name": "Wages", "parent_category_id": 1, "category_type": "income"},
    {"category_id": 3, "category_name": "Home", "category_type": "expense"},
    {"category_id": 4, "category_name": "Rent", "parent_category_id": 3, "category_type": "expense"},
    {"category_id": 5, "category_name": "Food", "parent_category_id": 3, "category_type": "expense"},
    {"category_id": 6, "category_name": "Takeaway", "parent_category_id": 5, "category_type": "expense"},
    # Two rows that are each other's parent: never reached from a root.
    {"category_id": 7, "category_name": "Loop A", "parent_category_id": 8, "category_type": "expense"},
    {"category_id": 8, "category_name": "Loop B", "parent_category_id": 7, "category_type": "expense"},
]

_next_id = [1000]


def tx(date, amount, type_="debit", cat=4, hh=1, acct=10, merchant="Shop", tid=None, updated=None):
    _next_id[0] += 1
    return {
        "transaction_id": tid if tid is not None else _next_id[0],
        "household_id": hh,
        "account_id": acct,
        "category_id": cat,
        "transaction_date": date,
        "amount": money(amount),
        "merchant": merchant,
        "description": f"Card purchase {merchant} {_next_id[0]}" if merchant else None,
        "transaction_type": type_,
        "created_at": dt.datetime.combine(date, dt.time(12)),
        "updated_at": updated or dt.datetime.combine(date, dt.time(12)),
    }


@pytest.fixture
def ledger(spark, tmp_path):
    def make(**tables):
        tables.setdefault("categories", CATS)
        return write_ledger(spark, str(tmp_path), tables)

    return make


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_hierarchy_paths_levels_and_cycle(ledger):
    L = ledger()
    h = {r["category_id"]: r for r in hierarchy.category_hierarchy(L.categories).collect()}
    assert h[6]["full_path"] == "Home > Food > Takeaway" and h[6]["level"] == 2
    assert h[1]["level"] == 0 and h[1]["full_path"] == "Earnings"
    assert 7 not in h and 8 not in h


def test_rollup_credits_every_ancestor(ledger):
    L = ledger(ledger_transactions=[tx(D(2025, 1, 5), 10, cat=6), tx(D(2025, 1, 6), 5, cat=5), tx(D(2025, 1, 7), 1, cat=7)])
    r = {x["category_id"]: (x["own_spend"], x["total_spend"]) for x in hierarchy.category_rollup_spend(L.postings, L.categories).collect()}
    assert r == {6: (money(10), money(10)), 5: (money(5), money(15)), 3: (money(0), money(15))}


def test_account_activity_signs_and_idle_account(ledger):
    L = ledger(
        accounts=[
            {"account_id": 10, "household_id": 1, "account_name": "Main"},
            {"account_id": 11, "household_id": 1, "account_name": "Idle"},
        ],
        ledger_transactions=[
            tx(D(2025, 1, 1), 100, "credit"),
            tx(D(2025, 1, 2), 30, "debit"),
            tx(D(2025, 1, 3), 20, "transfer"),
            tx(D(2025, 1, 4), 5, None),
        ],
    )
    got = {r["account_id"]: (r["total_transactions"], r["transaction_count"], r["last_transaction_date"])
           for r in accounts.account_activity(L.accounts, L.postings).collect()}
    assert got == {10: (money(45), 4, D(2025, 1, 4)), 11: (money(0), 0, None)}
    assert L.accounts.where("account_id = 11").first()["is_active"] is True  # omitted column gets its default


def test_budget_variants_zero_budget_and_periods(ledger):
    L = ledger(
        budgets=[
            {"budget_id": 1, "household_id": 1, "category_id": 4, "budget_period": "monthly", "budget_amount": money(0), "start_date": D(2025, 1, 1), "is_active": True},
            {"budget_id": 2, "household_id": 1, "category_id": 4, "budget_period": "yearly", "budget_amount": money(100), "start_date": D(2025, 1, 1), "is_active": True},
            {"budget_id": 3, "household_id": 1, "category_id": 4, "budget_period": "monthly", "budget_amount": money(100), "start_date": D(2024, 1, 1), "end_date": D(2024, 12, 1), "is_active": True},
            {"budget_id": 4, "household_id": 1, "category_id": 3, "budget_period": "monthly", "budget_amount": money(100), "start_date": D(2025, 1, 1), "is_active": True},
            {"budget_id": 5, "household_id": 1, "category_id": 4, "budget_period": "monthly", "budget_amount": money(100), "start_date": D(2025, 1, 1), "is_active": None},
        ],
        ledger_transactions=[tx(D(2025, 10, 31), 10), tx(D(2025, 11, 1), 99)],
    )
    var = {r["budget_id"]: r for r in budgets.budget_variance(L.postings, L.categories, L.budgets, AS_OF).collect()}
    perf = {r["budget_id"]: r for r in budgets.budget_performance(L.postings, L.categories, L.budgets, AS_OF).collect()}
    rep = {r["budget_id"]: r for r in budgets.budget_report(L.postings, L.categories, L.budgets, AS_OF).collect()}
    assert set(var) == {1, 2, 3} and set(perf) == {1, 3} and set(rep) == {1, 2, 3}
    assert var[1]["pct_used"] is None and perf[1]["pct_used"] is None and rep[1]["pct_used"] == Decimal("0.0")
    assert var[2]["actual_spend"] == money(10) and var[2]["variance"] == money(90) and var[2]["pct_used"] == Decimal("10.0")
    assert perf[3]["num_transactions"] == 1


@pytest.mark.parametrize(
    "spend,expected",
    [(899.49, None), (899.50, "budget_warning"), (1000.49, "budget_warning"), (1000.50, "budget_exceeded")],
)
def test_alert_thresholds_use_rounded_percent(ledger, spend, expected):
    L = ledger(
        budgets=[{"budget_id": 1, "household_id": 1, "category_id": 4, "budget_period": "monthly", "budget_amount": money(1000), "start_date": D(2025, 1, 1)}],
        ledger_transactions=[tx(D(2025, 10, 2), spend)],
    )
    got = report.budget_alerts(budgets.budget_report(L.postings, L.categories, L.budgets, AS_OF)).collect()
    assert [r["type"] for r in got] == ([expected] if expected else [])
    if expected == "budget_exceeded":
        assert got[0]["message"] == "Rent: $1000.50 spent ($0.50 over budget)"
    if spend == 899.50:
        assert got[0]["message"] == "Rent: 90.0% of budget used"


def test_top_merchants_and_profile_thresholds(ledger):
    t = [tx(D(2025, 1, d), 10, merchant="One") for d in (1,)]
    t += [tx(D(2025, 1, d), 10, merchant="Two") for d in (1, 11)]
    t += [tx(D(2025, 1, d), 10, merchant="Three") for d in (1, 11, 31)]
    t += [tx(D(2025, 1, 2), 10, merchant=None)]
    L = ledger(ledger_transactions=t)
    assert [r["merchant"] for r in merchants.top_merchants(L.postings).collect()] == ["Three"]
    prof = {r["merchant"]: r for r in merchants.merchant_profile(L.postings).collect()}
    assert set(prof) == {"Two", "Three"}
    assert prof["Three"]["days_active"] == 30 and prof["Three"]["avg_days_between"] == 15.0


def test_anomaly_threshold_is_strict_and_sample_based(ledger):
    five = [tx(D(2025, 1, d), 10) for d in range(1, 6)] + [tx(D(2025, 1, 9), 70)]
    L = ledger(ledger_transactions=five)
    got = anomalies.spending_anomalies(L.postings, L.categories).collect()
    assert len(got) == 1 and got[0]["z_score"] == Decimal("2.04") and got[0]["amount"] == money(70)


@pytest.mark.parametrize("amounts", [[10, 10, 10, 10, 70], [10, 10, 10], [10]])
def test_no_anomaly_below_threshold_or_constant(ledger, amounts):
    L = ledger(ledger_transactions=[tx(D(2025, 1, i + 1), a) for i, a in enumerate(amounts)])
    assert anomalies.spending_anomalies(L.postings, L.categories).count() == 0


def test_savings_variants(ledger):
    L = ledger(
        ledger_transactions=[
            tx(D(2025, 3, 1), 1000, "credit", cat=2),
            tx(D(2025, 3, 2), 300, "debit", cat=4),
            tx(D(2025, 3, 3), 50, "credit", cat=4),
            tx(D(2025, 4, 2), 300, "debit", cat=4),
        ]
    )
    a05 = {r["month"]: r["savings_rate_pct"] for r in savings.savings_rate(L.postings, L.categories).collect()}
    x04 = {r["month"]: r["savings_rate"] for r in savings.monthly_summary(L.postings, L.categories).collect()}
    assert a05 == {D(2025, 3, 1): Decimal("70.00"), D(2025, 4, 1): None}
    assert x04 == {D(2025, 3, 1): Decimal("65.00"), D(2025, 4, 1): None}


def test_month_summary_has_a_row_without_postings(ledger):
    L = ledger(
        accounts=[{"account_id": 10, "household_id": 7, "account_name": "Main"}],
        ledger_transactions=[tx(D(2025, 4, 2), 300, hh=1)],
    )
    got = {r["household_id"]: r for r in savings.month_summary(L.postings, L.categories, L.accounts, L.transactions, AS_OF).collect()}
    assert set(got) == {1, 7}
    assert got[7]["income"] == money(0) and got[7]["savings_rate"] == Decimal("0.00")


def test_calendar_labels_iso_week(ledger):
    L = ledger(
        accounts=[{"account_id": 10, "household_id": 1, "account_name": "Main"}],
        ledger_transactions=[tx(D(2024, 12, 30), 10)],
    )
    r = calendar.visual_transactions(L.postings, L.categories, L.accounts).first()
    assert (r["day_of_week"], r["day_name"], r["year"], r["quarter"], r["week"]) == (1, "Monday   ", 2024, "2024Q4", 1)
    assert r["month_name"] == "December " and r["year_month"] == "2024-12"


def test_goal_monthly_need(ledger):
    L = ledger(
        financial_goals=[
            {"goal_id": 1, "household_id": 1, "goal_name": "A", "target_amount": money(1000), "current_amount": money(400), "target_date": AS_OF + dt.timedelta(days=45)},
            {"goal_id": 2, "household_id": 1, "goal_name": "B", "target_amount": money(1000), "current_amount": money(1300), "target_date": AS_OF + dt.timedelta(days=45)},
            {"goal_id": 3, "household_id": 1, "goal_name": "C", "target_amount": money(1000), "current_amount": money(1), "target_date": AS_OF},
            {"goal_id": 4, "household_id": 1, "goal_name": "D", "target_amount": money(0), "current_amount": money(1)},
        ]
    )
    got = {r["goal_id"]: r for r in goals.goal_progress(L.goals, AS_OF).collect()}
    assert got[1]["monthly_savings_needed"] == money(400) and got[2]["monthly_savings_needed"] == money(-200)
    assert got[3]["monthly_savings_needed"] == money(0) and got[4]["monthly_savings_needed"] == money(0)
    assert got[4]["pct_complete"] is None and got[1]["pct_complete"] == Decimal("40.00")


def test_spending_trend_has_no_upper_bound(ledger):
    L = ledger(ledger_transactions=[tx(D(2025, 3, 31), 1), tx(D(2025, 4, 1), 2), tx(D(2025, 11, 2), 3)])
    got = rows(report.spending_trend(L.postings, L.categories, AS_OF), "month", "total_spent")
    assert got == [(D(2025, 4, 1), money(2)), (D(2025, 11, 1), money(3))]


def test_executive_summary_status_bands():
    # Rates 9.99, 10.00 and 20.00 give red, yellow and green.
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    summary = spark.createDataFrame(
        [(1, money(100), money(90), money(10), Decimal("9.99")), (2, money(100), money(90), money(10), Decimal("10.00")),
         (3, money(1234.5), money(0), money(-1234.5), Decimal("20.00"))],
        "household_id bigint, income decimal(22,2), expenses decimal(22,2), savings decimal(23,2), savings_rate decimal(10,2)",
    )
    got = {(r["household_id"], r["position"]): (r["amount"], r["status"]) for r in report.executive_summary(summary).collect()}
    assert got[(1, 4)] == ("10.0%", "red") and got[(2, 4)] == ("10.0%", "yellow") and got[(3, 4)] == ("20.0%", "green")
    assert got[(3, 1)] == ("$1,234.50", None) and got[(3, 3)] == ("$-1,234.50", "warning")


def test_recommendations_order(ledger):
    L = ledger(
        budgets=[{"budget_id": 1, "household_id": 1, "category_id": 4, "budget_period": "monthly", "budget_amount": money(100), "start_date": D(2025, 1, 1)},
                 {"budget_id": 2, "household_id": 2, "category_id": 4, "budget_period": "monthly", "budget_amount": money(100), "start_date": D(2025, 1, 1)}],
        ledger_transactions=[
            tx(D(2025, 10, 1), 1000, "credit", cat=2, hh=1), tx(D(2025, 10, 2), 95, hh=1),
            tx(D(2025, 10, 1), 1000, "credit", cat=2, hh=2), tx(D(2025, 10, 2), 10, hh=2),
        ],
    )
    s = savings.month_summary(L.postings, L.categories, L.accounts, L.transactions, AS_OF)
    r = budgets.budget_report(L.postings, L.categories, L.budgets, AS_OF)
    got = {}
    for x in report.recommendations(s, r, report.budget_alerts(r)).collect():
        got.setdefault(x["household_id"], []).append((x["position"], x["code"]))
    assert got[1] == [(1, "review_budgets")]
    assert got[2] == [(1, "praise_budget"), (2, "praise_saving")]


def test_debt_schedule_small_cases(ledger):
    L = ledger(
        debts=[
            {"debt_id": 1, "household_id": 1, "debt_name": "Clear", "principal_amount": money(100), "current_balance": money(100),
             "interest_rate": Decimal("0.1200"), "minimum_payment": money(60), "start_date": D(2020, 1, 1)},
            {"debt_id": 2, "household_id": 1, "debt_name": "Stuck", "principal_amount": money(1000), "current_balance": money(1000),
             "interest_rate": Decimal("0.2400"), "minimum_payment": money(10), "start_date": D(2020, 1, 1)},
            {"debt_id": 3, "household_id": 1, "debt_name": "Paid", "principal_amount": money(1), "current_balance": money(0),
             "interest_rate": Decimal("0.1000"), "minimum_payment": money(5), "start_date": D(2020, 1, 1)},
        ]
    )
    got = {r["debt_id"]: r for r in goals.debt_payoff_schedule(L.debts, AS_OF).collect()}
    # 100 -> +1.00 interest -> pay 60 -> 41.00 -> +0.41 -> pay 41.41 -> 0
    assert got[1]["months_to_payoff"] == 2 and got[1]["total_interest"] == money(1.41) and got[1]["total_paid"] == money(101.41)
    assert got[1]["payoff_month"] == D(2025, 12, 1) and got[1]["clears"] is True
    assert got[2]["clears"] is False and got[2]["months_to_payoff"] is None and got[2]["payoff_month"] is None
    assert (got[3]["months_to_payoff"], got[3]["payoff_month"], got[3]["clears"]) == (0, D(2025, 10, 1), True)


def test_subscription_gap_statistics(ledger):
    monthly = [tx(D(2025, m, 5), 15.99, merchant="Streamly") for m in range(1, 7)]
    noisy = [tx(D(2025, 1, d), a, merchant="Corner Shop") for d, a in [(1, 5), (2, 50), (20, 7), (21, 90)]]
    L = ledger(ledger_transactions=monthly + noisy)
    got = {r["merchant"]: r for r in merchants.detect_subscriptions(L.postings).collect()}
    assert set(got) == {"Streamly"}
    assert got["Streamly"]["debit_count"] == 6 and abs(got["Streamly"]["mean_gap_days"] - 151 / 5) < 1e-9


def _brute_percentile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    k = int(pos // 1)
    if k + 1 >= len(v) or pos == k:
        return v[k]
    return v[k] + (v[k + 1] - v[k]) * (pos - k)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_percentiles_split_hot_group(spark, partitions):
    import random

    rng = random.Random(7)
    # Made-up values: one hot group with many repeated and distinct values,
    # a one-row group, a constant group and a two-row group.
    data = [("hot", float(rng.randint(1, 400))) for _ in range(3000)]
    data += [("one", 42.0), ("two", 1.0), ("two", 2.0)] + [("flat", 5.5)] * 9
    df = spark.createDataFrame(data, "g string, v double")
    ps = (0.0, 0.1, 0.25, 0.5, 0.9, 0.999, 1.0)
    got = {(r["g"], r["p"]): (r["value_at"], r["n"]) for r in anomalies.exact_percentiles(df, ["g"], "v", ps, partitions).collect()}
    groups = {}
    for g, v in data:
        groups.setdefault(g, []).append(v)
    assert len(got) == len(groups) * len(ps)
    for g, vals in groups.items():
        for p in ps:
            value_at, n = got[(g, p)]
            assert n == len(vals)
            assert value_at == pytest.approx(_brute_percentile(vals, p), abs=1e-9)


def test_equal_amounts_are_no_outliers(ledger):
    """Sums of amounts like 88.55 in floating point would leave a tiny deviation, and every row beyond it."""
    rows = [tx(D(2025, 1 + k % 9, 1 + k % 28), amount, cat=cat, tid=1000 * cat + k) for cat, amount in [(3, "88.55"), (4, "99.96")] for k in range(31 + cat)]
    L = ledger(ledger_transactions=rows)
    for parts in (1, 3, 7):
        assert anomalies.zscore_outliers(L.postings.repartition(parts)).count() == 0


def test_date_bounds_are_inclusive_and_optional(ledger):
    days = [D(2025, 1, 31), D(2025, 2, 1), D(2025, 2, 28), D(2025, 3, 1)]
    home = {"account_id": 10, "household_id": 1, "account_name": "Main", "account_type": "checking"}
    L = ledger(ledger_transactions=[tx(day, 5, tid=k) for k, day in enumerate(days)], accounts=[home])
    for lo, hi, want in [(None, None, days), (days[1], None, days[1:]), (None, days[2], days[:3]), (days[1], days[2], days[1:3])]:
        got = calendar.enriched_transactions(L.postings, L.categories, L.accounts, lo, hi)
        assert sorted(r["transaction_date"] for r in got.collect()) == want
