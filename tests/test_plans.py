"""Physical plans: pruning, pushdown, broadcast of the small dimension, no Python in the hot path."""

import pytest

from centsible.operators import budgets, report, savings
from centsible.plans import batch, maintain
from centsible.sources.tables import read_ledger
from compare import spark_rows

PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _row_key(r):
    return tuple(str(x) for x in r)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "job",
    [batch.budget_variance, batch.monthly_spending_trends, batch.spending_anomalies, batch.top_merchants,
     batch.enriched_transactions, batch.detect_subscriptions, batch.category_rollup_spend, batch.recommendations],
)
def test_no_python_in_plans(spark, folder, job):
    text = formatted(job(spark, folder))
    assert not any(node in text for node in PY_NODES)


def test_feed_scan_is_pruned_and_category_is_broadcast(spark, folder):
    text = formatted(batch.budget_variance(spark, folder))
    feed_schema = [line for line in text.splitlines() if "ReadSchema" in line and "transaction_id" in line][0]
    for unused in ("notes", "tags", "description", "merchant", "created_at"):
        assert unused not in feed_schema
    assert "BroadcastHashJoin" in text


@pytest.mark.parametrize("job", [batch.budget_variance, batch.top_expenses, batch.spending_trend, batch.budget_alerts, batch.budget_forecast])
def test_month_queries_read_only_their_months(spark, folder, job):
    """Amounts come from a scan filtered by date; of the rest of the feed only ids and stamps of later versions are read."""
    scans = [s for s in formatted(job(spark, folder)).split("\n\n") if "ReadSchema" in s and "transaction_date" in s]
    wide = [s for s in scans if "amount" in s.split("ReadSchema")[1]]
    assert wide and all("GreaterThanOrEqual(transaction_date" in s for s in wide)
    for s in scans:
        if s not in wide:
            assert "GreaterThanOrEqual(transaction_date" in s or "updated_at" in s.split("ReadSchema")[0]


@pytest.mark.parametrize("job", [batch.spending_anomalies, batch.zscore_outliers])
def test_outliers_sort_out_versions_once(spark, folder, job):
    text = formatted(job(spark, folder))
    assert "ledger_transactions" not in text  # the plan starts from the postings written once
    assert "updated_at DESC" not in text


def test_current_state_table_prunes_months(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    L = read_ledger(spark, folder)
    current = str(tmp_path / "current")
    maintain.upsert_postings(L.transactions, current)
    C = read_ledger(spark, folder, current=current)
    df = budgets.budget_variance(C.postings, C.categories, C.budgets)
    text = formatted(df)
    assert "PartitionFilters: [isnotnull(month" in text and "2025-10-01" in text
    assert "Window" not in plan(df)  # no de-duplication pass over a current-state table
    assert sorted(spark_rows(df), key=_row_key) == sorted(spark_rows(budgets.budget_variance(L.postings, L.categories, L.budgets)), key=_row_key)
    top = report.top_expenses(C.postings, C.categories)
    assert sorted(spark_rows(top), key=_row_key) == sorted(spark_rows(report.top_expenses(L.postings, L.categories)), key=_row_key)
    ms = savings.month_summary(C.postings, C.categories, C.accounts, C.transactions)
    assert "PartitionFilters: [isnotnull(month" in formatted(ms)


def test_results_do_not_depend_on_partitioning(spark, folder):
    outs = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        outs.append(sorted(spark_rows(batch.monthly_spending_trends(spark, folder)), key=_row_key))
        outs.append(sorted(spark_rows(batch.spending_anomalies(spark, folder)), key=_row_key))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[2] and outs[1] == outs[3]


def test_trend_totals_equal_categorised_debits(spark, folder):
    from pyspark.sql import functions as F

    L = read_ledger(spark, folder)
    trends = batch.monthly_spending_trends(spark, folder).agg(F.sum("monthly_spend")).first()[0]
    direct = (
        L.postings.where(F.col("transaction_type") == "debit")
        .join(L.categories.select("category_id"), "category_id")
        .agg(F.sum("amount"))
        .first()[0]
    )
    assert trends == direct


def test_current_state_files_are_id_sorted_and_lookup_is_bounded(spark, data_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from centsible.streaming import state

    L = read_ledger(spark, f"{data_dir}/odd")
    current = str(tmp_path / "current")
    maintain.upsert_postings(L.transactions, current)
    files = glob.glob(f"{current}/month=*/id_block=*/*.parquet")
    assert files
    for f in files:
        ids = [i for i in pq.read_table(f, columns=["transaction_id"]).column(0).to_pylist() if i is not None]
        assert ids == sorted(ids)
    batch_rows = L.transactions.where("transaction_id % 2 = 0")
    stored = spark.read.schema(state.STORED).parquet(current).select("transaction_id", "month")
    earlier = state._earlier_versions(stored, batch_rows)
    text = formatted(earlier)
    assert "GreaterThanOrEqual(transaction_id" in text and "LessThanOrEqual(transaction_id" in text
    want = {r[0] for r in batch_rows.select("transaction_id").distinct().collect()}
    assert {r[0] for r in earlier.select("transaction_id").distinct().collect()} == want


def test_exact_percentiles_split_groups_by_range(spark, folder):
    df = batch.amount_percentiles(spark, folder)
    df.collect()
    assert "percentile(" not in plan(df)  # no per-group buffer of values


def test_exact_percentiles_do_not_depend_on_exchange_reuse(spark, folder):
    want = sorted(map(tuple, batch.amount_percentiles(spark, folder).collect()))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted(map(tuple, batch.amount_percentiles(spark, folder).collect())) == want
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_groups_lowest_and_highest_debits_take_one_shuffle(spark):
    from centsible.streaming import extremes

    rows = [(1, i % 2, i, None, i * 7 % 20, None) for i in range(40)]
    debits = spark.createDataFrame(rows, "household_id long, category_id long, transaction_id long, transaction_date date, amount long, merchant string")
    found = extremes._extremes(debits, 3)
    assert formatted(found).count(") Exchange") == 1
    want = set()
    for group in (0, 1):
        amounts = [(r[4], r[2]) for r in rows if r[1] == group]
        want |= {i for _, i in sorted(amounts)[:3]} | {i for _, i in sorted(amounts, key=lambda a: (-a[0], a[1]))[:3]}
    assert sorted(r["transaction_id"] for r in found.collect()) == sorted(want)
