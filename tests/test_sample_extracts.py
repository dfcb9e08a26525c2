"""Goal progress and the budget list for a sample household, against extracts worked out in advance.

The goals, categories and budget requests below are made up for the test.
"""

import datetime as dt
import glob

from centsible.operators import budgets, goals
from centsible.sources.csv import write_csv
from ledgers import money, write_ledger

D = dt.date

# Sample goals: name, type, target, current, target date, priority; then the
# expected amount remaining and percent complete.
SAMPLE_GOALS = [
    ("Emergency Fund", "emergency_fund", "15000.00", "8500.00", D(2025, 12, 31), 1, "6500.00", "56.67"),
    ("House Down Payment", "savings", "50000.00", "12300.00", D(2027, 6, 30), 2, "37700.00", "24.60"),
    ("Vacation Fund", "savings", "5000.00", "1200.00", D(2025, 8, 1), 3, "3800.00", "24.00"),
    ("Pay Off Credit Card", "debt_payoff", "3217.65", "875.45", D(2026, 3, 31), 1, "2342.20", "27.21"),
    ("Investment Portfolio", "investment", "100000.00", "45230.00", D(2030, 12, 31), 2, "54770.00", "45.23"),
]

# Sample budget list: child category name and monthly amount, in request order.
SAMPLE_BUDGETS = [
    ("Rent/Mortgage", "2000.00"),
    ("Utilities", "150.00"),
    ("Gas/Fuel", "200.00"),
    ("Car Insurance", "150.00"),
    ("Groceries", "600.00"),
    ("Restaurants", "300.00"),
    ("Coffee Shops", "100.00"),
    ("Health Insurance", "400.00"),
    ("Streaming Services", "50.00"),
    ("Gym/Fitness", "80.00"),
]


def test_goal_progress_matches_sample(spark, tmp_path):
    rows = [
        {"goal_id": i + 1, "household_id": 1, "goal_name": n, "goal_type": t, "target_amount": money(tg),
         "current_amount": money(cur), "target_date": d, "priority": p, "is_active": True}
        for i, (n, t, tg, cur, d, p, _, _) in enumerate(SAMPLE_GOALS)
    ]
    L = write_ledger(spark, str(tmp_path), {"financial_goals": rows})
    got = goals.goal_progress(L.goals, D(2025, 10, 15)).collect()
    have = sorted(
        (r["goal_name"], r["goal_type"], str(r["target_amount"]), str(r["current_amount"]), r["target_date"], r["priority"],
         str(r["amount_remaining"]), f"{r['pct_complete']:.2f}")
        for r in got
    )
    assert have == sorted(SAMPLE_GOALS)


def test_budgets_from_names_and_listing_match_sample(spark, tmp_path):
    cats = [
        {"category_id": 1, "category_name": "Housing", "category_type": "expense"},
        {"category_id": 2, "category_name": "Living", "category_type": "expense"},
    ]
    for i, (name, _) in enumerate(SAMPLE_BUDGETS):
        cats.append({"category_id": 10 + i, "category_name": name, "parent_category_id": 1 + i % 2, "category_type": "expense"})
    stamp = dt.datetime(2025, 10, 1, 9)
    requests = [
        {"request_id": i + 1, "household_id": 1, "category_name": n, "amount": money(a), "requested_at": stamp}
        for i, (n, a) in enumerate(SAMPLE_BUDGETS)
    ]
    # A root name, an unknown name and a repeated request: none adds a budget.
    requests += [
        {"request_id": 20, "household_id": 1, "category_name": "Housing", "amount": money(999), "requested_at": stamp},
        {"request_id": 21, "household_id": 1, "category_name": "Pet Care", "amount": money(40), "requested_at": stamp},
        dict(requests[0]),
    ]
    L = write_ledger(spark, str(tmp_path / "ledger"), {"categories": cats, "budget_requests": requests})
    made = budgets.budgets_from_names(L.budget_requests, L.categories, L.budgets, D(2025, 10, 15))
    listing = budgets.budget_listing(made, L.categories).drop("household_id")
    out = str(tmp_path / "budgets_csv")
    write_csv(listing.orderBy("budget_id").coalesce(1), out)
    lines = open(glob.glob(f"{out}/*.csv")[0]).read().splitlines()
    assert lines[0] == "budget_id,category_name,budget_amount,budget_period,start_date,is_active"
    want = [f"{i + 1},{n},{a},monthly,2025-10-01,t" for i, (n, a) in enumerate(SAMPLE_BUDGETS)]
    assert lines[1:] == want
    assert sum(r["budget_amount"] for r in made.collect()) == money("4030.00")
