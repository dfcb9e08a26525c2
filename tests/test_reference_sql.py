"""Operators equal their reference SQL in DuckDB over the same tables (sf0.001 and the odd set)."""

import pytest

from centsible.operators import accounts, budgets, goals
from centsible.operators import recurring
from centsible.operators.postings import LATEST_POSTINGS_SQL, latest_postings
from centsible.sources.tables import read_ledger
from compare import assert_same, duck


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_latest_postings(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    assert_same(latest_postings(read_ledger(spark, folder).transactions), duck(folder), LATEST_POSTINGS_SQL)


def test_budgets_from_names(spark, data_dir):
    folder = f"{data_dir}/odd"
    L = read_ledger(spark, folder)
    df = budgets.budgets_from_names(L.budget_requests, L.categories, L.budgets)
    assert_same(df, duck(folder), budgets.BUDGETS_FROM_NAMES_SQL)
