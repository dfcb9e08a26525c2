"""Small cases that once went wrong. All rows are made up for the tests."""

import datetime as dt

import pytest

from centsible.functions.money import ratio
from centsible.operators import forecast, merchants
from centsible.plans import exports, load, maintain
from centsible.sources import markers
from centsible.sources.tables import read_ledger, table_path
from centsible.streaming import state
from ledgers import money, write_ledger

D = dt.date


def posting(i, day, amount="10.00", **more):
    return {
        "transaction_id": i,
        "household_id": 1,
        "category_id": 1,
        "transaction_date": day,
        "amount": money(amount),
        "merchant": "Shop",
        "transaction_type": "debit",
        "updated_at": dt.datetime(2025, 1, 1),
        **more,
    }


def test_a_ratio_too_large_for_its_type_is_null(spark):
    df = spark.createDataFrame([(money("20000"), money("0.01")), (money("1"), money("4"))], "a decimal(12,2), b decimal(12,2)")
    assert [r[0] for r in df.select(ratio(df.a, df.b, 2, 100)).collect()][1] == money("25.00")
    assert df.select(ratio(df.a, df.b, 6)).collect()[0][0] is None


def test_one_gap_is_no_steady_interval(spark, tmp_path):
    L = write_ledger(spark, str(tmp_path), {"ledger_transactions": [posting(1, D(2025, 1, 1)), posting(2, D(2025, 2, 1))]})
    assert merchants.detect_subscriptions(L.postings, min_count=2).count() == 0


def test_forecast_before_a_category_was_used(spark, tmp_path):
    rows = [posting(1, D(2025, 1, 5)), posting(2, D(2025, 6, 5), category_id=2)]
    cats = [{"category_id": i, "category_name": f"C{i}", "category_type": "expense"} for i in (1, 2)]
    L = write_ledger(spark, str(tmp_path), {"ledger_transactions": rows, "categories": cats})
    got = forecast.spend_forecast(L.postings, L.categories, last_month=D(2025, 3, 1)).collect()
    assert [(r["category_id"], r["months_used"]) for r in got] == [(1, 3)]


def test_an_interrupted_first_merge_can_be_repeated(spark, tmp_path):
    L = write_ledger(spark, str(tmp_path / "in"), {"ledger_transactions": [posting(1, D(2025, 1, 5)), posting(2, D(2025, 2, 5))]})
    target = str(tmp_path / "current")
    # Half of a first write, stopped before its end.
    half = state.with_layout(L.postings.where("transaction_id = 1"))
    with pytest.raises(KeyboardInterrupt), markers.writing(spark, target):
        half.write.partitionBy(state.PART, state.BLOCK).parquet(target)
        raise KeyboardInterrupt
    state.merge_postings(L.transactions, target)
    assert sorted(r[0] for r in state.read_current(spark, target).select("transaction_id").collect()) == [1, 2]


@pytest.fixture(params=["true", "false"])
def success_markers(spark, request):
    """Spark's own success markers switched on and off."""
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(key, request.param)
    yield request.param == "true"
    spark.conf.unset(key)


def test_merges_and_refreshes_need_no_success_markers(spark, tmp_path, success_markers):
    cats = [{"category_id": 1, "category_name": "C", "category_type": "expense"}]
    rows = [posting(i, D(2025, 1 + i % 3, 5)) for i in range(6)]
    L = write_ledger(spark, str(tmp_path / "in"), {"ledger_transactions": rows, "categories": cats})
    current, summary = str(tmp_path / "current"), str(tmp_path / "summary")
    for i in range(3):
        maintain.refresh_monthly_summary(L.transactions.where(f"transaction_id % 3 = {i}"), str(i), L.categories, current, summary)
    assert state.read_current(spark, current).count() == 6
    assert [r["expense"] for r in maintain.read_summary(spark, summary).collect()] == [money("20.00")] * 3
    # A table from the ledger load takes merges too.
    loaded = str(tmp_path / "loaded")
    state.write_state(state.with_layout(L.postings.where("transaction_id < 4")), loaded)
    state.merge_postings(L.transactions.where("transaction_id > 2"), loaded)
    assert state.read_current(spark, loaded).count() == 6


def test_data_without_a_marker_is_never_taken_for_nothing(spark, tmp_path):
    L = write_ledger(spark, str(tmp_path / "in"), {"ledger_transactions": [posting(1, D(2025, 1, 5)), posting(2, D(2025, 2, 5))]})
    target = str(tmp_path / "current")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    state.with_layout(L.postings.where("transaction_id = 1")).write.partitionBy(state.PART, state.BLOCK).parquet(target)
    spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    with pytest.raises(ValueError, match="mark_written"):
        state.merge_postings(L.transactions, target)
    markers.mark_written(spark, target)
    state.merge_postings(L.transactions.where("transaction_id = 2"), target)
    assert state.read_current(spark, target).count() == 2


def test_load_fills_omitted_columns_and_reports(spark, tmp_path):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    write_ledger(spark, source, {"ledger_transactions": [posting(1, D(2025, 1, 5), category_id=None)]})
    rows = spark.createDataFrame([(1, 1, "A", "checking"), (2, 1, "B", "savings")], "account_id long, household_id long, account_name string, account_type string")
    rows.write.mode("overwrite").parquet(table_path(source, "accounts"))
    load.ledger_load(spark, source, target)
    assert {r["currency"] for r in load.read_clean(spark, target, "accounts").collect()} == {"USD"}
    assert tuple(spark.read.parquet(f"{target}/_summary").first()) == (1, D(2025, 1, 5), D(2025, 1, 5))


def test_export_goes_on_without_postings(spark, tmp_path):
    source = str(tmp_path / "in")
    write_ledger(spark, source, {"financial_goals": [{"goal_id": 1, "household_id": 1, "goal_name": "Trip", "target_amount": money("5")}]})
    (tmp_path / "in" / "ledger_transactions.parquet").rename(tmp_path / "gone")
    manifest = {r[0]: r for r in exports.export_bundle(read_ledger(spark, source), str(tmp_path / "out")).collect()}
    assert len(manifest) == 6
    assert (tmp_path / "out" / "financial_goals").exists()
    assert not (tmp_path / "out" / "transactions" / "_SUCCESS").exists()


@pytest.mark.parametrize("stop_after", ["groups", "merge"])
def test_a_refresh_stopped_midway_leaves_no_old_group(spark, tmp_path, monkeypatch, stop_after):
    cats = [{"category_id": 1, "category_name": "C", "category_type": "expense"}]
    first, later = [posting(1, D(2025, 1, 5))], [posting(1, D(2025, 2, 5), updated_at=dt.datetime(2025, 3, 1))]
    a = write_ledger(spark, str(tmp_path / "a"), {"ledger_transactions": first, "categories": cats})
    b = write_ledger(spark, str(tmp_path / "b"), {"ledger_transactions": later, "categories": cats})
    current, summary = str(tmp_path / "current"), str(tmp_path / "summary")
    maintain.refresh_monthly_summary(a.transactions, "1", a.categories, current, summary)
    real = state.merge_postings

    def stop(batch, path, *more):
        if stop_after == "merge":
            real(batch, path, *more)
        raise KeyboardInterrupt

    monkeypatch.setattr(state, "merge_postings", stop)
    with pytest.raises(KeyboardInterrupt):
        maintain.refresh_monthly_summary(b.transactions, "2", b.categories, current, summary)
    monkeypatch.undo()
    maintain.refresh_monthly_summary(b.transactions, "2", b.categories, current, summary)
    assert [r["month"] for r in maintain.read_summary(spark, summary).collect()] == [D(2025, 2, 1)]
