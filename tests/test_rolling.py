"""Percentiles over trailing months against all debits of each window."""

import datetime as dt
import math

import pytest

from centsible.operators import rolling
from centsible.sources.tables import read_ledger
from centsible.streaming.state import read_derived
from compare import duck
from ledgers import money, write_ledger


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_ranks_are_within_one_percent(spark, data_dir, size):
    ranks, counts = {}, {}
    for category, month, window, amount, low, high, n in duck(f"{data_dir}/{size}").execute(rolling.ROLLING_RANKS_SQL).fetchall():
        ranks[category, month, window, amount] = low, high
        counts[category, month, window] = n
    got = rolling.rolling_amount_percentiles_job(spark, f"{data_dir}/{size}").collect()
    assert len(got) == len({tuple(r)[:4] for r in got}) == 4 * len(counts)
    for r in got:
        key = r["category_id"], r["month"], r["window_months"]
        low, high = ranks[*key, r["amount_at"]]
        want, n = math.ceil(r["p"] * counts[key]), counts[key]
        assert r["debit_count"] == n and low - 0.01 * n <= want <= high + 0.01 * n


def test_a_correction_replaces_the_summaries_of_its_months(spark, tmp_path):
    day = dt.date
    tx = lambda i, date, amount, stamp: {  # made-up postings
        "transaction_id": i, "household_id": i, "category_id": 1, "transaction_date": date, "amount": money(amount), "transaction_type": "debit",
        "updated_at": dt.datetime(2025, 5, stamp),
    }
    cats = [{"category_id": 1, "category_name": "Food", "category_type": "expense"}]
    rows = [tx(1, day(2025, 1, 5), 10, 1), tx(2, day(2025, 2, 5), 20, 1), tx(3, day(2025, 3, 5), 30, 1)]
    table = str(tmp_path / "summaries")
    L = write_ledger(spark, str(tmp_path / "a"), {"ledger_transactions": rows, "categories": cats})
    rolling.store_summaries(L.postings, L.categories, table)
    files = lambda month: sorted(p.name for p in (tmp_path / "summaries" / f"month={month}").glob("*.parquet"))
    before = files("2025-01-01")
    # The only posting of February moves to March.
    L = write_ledger(spark, str(tmp_path / "b"), {"ledger_transactions": [*rows, tx(2, day(2025, 3, 6), 40, 2)], "categories": cats})
    rolling.store_summaries(L.postings, L.categories, table, [day(2025, 2, 1), day(2025, 3, 1)])
    assert files("2025-01-01") == before
    got = rolling.rolling_percentiles(read_derived(spark, table, rolling.COLUMNS), windows=(1, 3), ps=(0.5, 1.0)).collect()
    assert {(r["month"].month, r["window_months"], r["p"]): (int(r["amount_at"]), r["debit_count"]) for r in got} == {
        (1, 1, 0.5): (10, 1), (1, 1, 1.0): (10, 1), (1, 3, 0.5): (10, 1), (1, 3, 1.0): (10, 1), (2, 3, 0.5): (10, 1), (2, 3, 1.0): (10, 1),
        (3, 1, 0.5): (30, 2), (3, 1, 1.0): (40, 2), (3, 3, 0.5): (30, 3), (3, 3, 1.0): (40, 3),
    }
