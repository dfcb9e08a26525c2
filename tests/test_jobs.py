"""Round trips, restartable jobs and approximations, checked against exact recomputation."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centsible import schemas
from centsible.operators import approx, autotag, budgets, calendar, savings
from centsible.operators.postings import latest_postings
from centsible.plans import exports, load, maintain
from centsible.sources import csv as csvio
from centsible.sources.tables import read_ledger
from centsible.streaming import jobs as streams
from centsible.streaming import state
from compare import assert_same, duck, spark_rows


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return read_ledger(spark, f"{data_dir}/odd")


def _row_key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a, b):
    ra, rb = spark_rows(a), spark_rows(b)
    assert sorted(ra, key=_row_key) == sorted(rb, key=_row_key)


def test_csv_round_trip_keeps_blanks_unicode_and_booleans(spark, odd, tmp_path):
    listing = budgets.budget_listing(odd.budgets, odd.categories)
    path = str(tmp_path / "budgets.csv")
    csvio.write_csv(listing, path)
    text = spark.read.text(path).where(F.col("value").contains(",t") | F.col("value").contains(",f")).count()
    assert text > 0  # booleans are written as t / f
    back = csvio.read_csv(spark, path, listing.schema)
    same_rows(back, listing)
    assert back.where(F.col("category_name") == "Misc ").count() == listing.where(F.col("category_name") == "Misc ").count()


def test_csv_unparseable_field_becomes_null(spark, tmp_path):
    path = tmp_path / "bad.csv"
    # Made-up extract with one broken date and one broken boolean.
    path.write_text("budget_id,start_date,is_active\n1,2025-10-01,t\n2,not-a-date,x\n")
    schema = T.StructType([T.StructField("budget_id", T.LongType()), T.StructField("start_date", T.DateType()),
                           T.StructField("is_active", T.BooleanType())])
    got = sorted(csvio.read_csv(spark, str(path), schema).collect())
    assert [tuple(r) for r in got] == [(1, dt.date(2025, 10, 1), True), (2, None, None)]


def test_coerce_date_columns(spark):
    df = spark.createDataFrame(
        [("2025-01-02", "2025-01-03", "x", "2025-01-04"), ("2025-02-01", "oops", None, None)],
        "transaction_date string, Due_Date string, note string, SETTLEMENT_DATE string",
    )
    out = calendar.coerce_date_columns(df)
    types = {f.name: f.dataType for f in out.schema.fields}
    assert types["transaction_date"] == T.DateType() and types["SETTLEMENT_DATE"] == T.DateType()
    assert types["Due_Date"] == T.StringType() and types["note"] == T.StringType()
    assert out.columns == df.columns and out.count() == 2


def test_partitioned_append_touches_only_its_months(spark, odd, tmp_path):
    path = str(tmp_path / "tx")
    p = odd.postings
    early = p.where(F.col("transaction_date") < "2024-01-01")
    late = p.where(F.col("transaction_date") >= "2024-01-01")
    first = {r["month"]: r["rows_written"] for r in maintain.append_by_month(early, path).collect()}
    before = spark.read.parquet(path).where(F.col("month") < "2024-01-01").count()
    second = {r["month"]: r["rows_written"] for r in maintain.append_by_month(late, path).collect()}
    assert not set(first) & set(second)
    assert spark.read.parquet(path).where(F.col("month") < "2024-01-01").count() == before
    back = spark.read.parquet(path).drop("month")
    same_rows(back.select(*p.columns), p)


def test_upsert_does_not_depend_on_batching_or_replays(spark, odd, tmp_path):
    feed = odd.transactions
    parts = maintain.arrival_batches(feed, 3)
    target = str(tmp_path / "current")
    # Newest batch first, then older ones, then a replay: the newest version must still win.
    got = maintain.upsert_postings(feed, target, [parts[2], parts[0], parts[1], parts[2]])
    same_rows(got, latest_postings(feed))


def test_stream_ingest_survives_restart(spark, odd, tmp_path):
    feed_dir = tmp_path / "feed"
    parts = maintain.arrival_batches(odd.transactions, 4)
    base = str(tmp_path)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(feed_dir / f"b{i}"))
    streams.ingest(spark, f"{feed_dir}/*", f"{base}/current", f"{base}/chk")
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(str(feed_dir / f"b{i}"))
    got = streams.ingest(spark, f"{feed_dir}/*", f"{base}/current", f"{base}/chk")
    same_rows(got, latest_postings(odd.transactions))


def test_incremental_refresh_matches_full_recompute_and_ignores_replays(spark, odd, tmp_path):
    parts = maintain.arrival_batches(odd.transactions, 3)
    cur, summ = str(tmp_path / "cur"), str(tmp_path / "summary")
    for i, b in enumerate(parts):
        maintain.refresh_monthly_summary(b, f"b{i}", odd.categories, cur, summ)
    maintain.refresh_monthly_summary(parts[1], "b1", odd.categories, cur, summ)
    same_rows(maintain.read_summary(spark, summ), savings.monthly_summary(odd.postings, odd.categories))


def test_a_refreshed_month_is_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(row):
        seen.add(1)
        return row

    month, emptied = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    path = str(tmp_path / "table")
    for first, n in ((True, 5), (False, 3)):
        rows = spark.sparkContext.parallelize([(i, month) for i in range(n)], 2).map(count)
        state.replace_months(spark.createDataFrame(rows, "id long, month date"), path, [month, emptied], first, ["id"])
        assert sorted(r["id"] for r in state.read_derived(spark, path, ["id"]).collect()) == list(range(n))
    assert seen.value == 5 + 3


def test_ledger_load_counts(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    counts = load.ledger_load(spark, folder, str(tmp_path / "clean"))
    for r in counts.collect():
        assert r["rows_in"] == r["rows_superseded"] + r["rows_rejected"] + r["rows_loaded"]
    assert_same(counts, duck(folder), load.LEDGER_LOAD_SQL)
    assert spark.sql("SELECT count(*) FROM category_hierarchy").first()[0] > 0
    q = spark.read.parquet(str(tmp_path / "clean" / "_quarantine" / "ledger_transactions"))
    assert q.where(F.size("_reasons") == 0).count() == 0


def test_export_continues_after_a_failure(spark, odd, tmp_path):
    def broken():
        raise ValueError("made-up failure for the test")

    manifest = exports.export_datasets(
        spark, {"good": lambda: odd.budgets, "bad": broken, "also_good": lambda: odd.goals}, str(tmp_path), "csv"
    )
    got = {r["dataset"]: (r["row_count"], r["status"]) for r in manifest.collect()}
    assert got["bad"] == (None, "failed")
    assert got["good"] == (odd.budgets.count(), "ok") and got["also_good"][1] == "ok"
    assert spark.read.option("header", True).csv(str(tmp_path / "good")).count() == odd.budgets.count()


def test_export_bundle_writes_six_datasets(spark, odd, tmp_path):
    manifest = exports.export_bundle(odd, str(tmp_path), fmt="parquet")
    got = {r["dataset"]: r for r in manifest.collect()}
    assert set(got) == {"transactions", "budget_performance", "monthly_summary", "category_spending",
                        "merchant_analysis", "financial_goals"}
    assert all(r["status"] == "ok" for r in got.values())
    assert spark.read.parquet(str(tmp_path / "monthly_summary")).count() == got["monthly_summary"]["row_count"]


def test_autotag_held_out_accuracy_and_case_invariance(spark, odd):
    labelled = autotag.labelled_postings(odd.postings, odd.categories)
    bucket = F.pmod(F.xxhash64("transaction_id"), F.lit(5))
    train, test = labelled.where(bucket != 0), labelled.where(bucket == 0)
    model = autotag.fit_autotag(train)
    scored = autotag.predict_autotag(model, test).join(test.select("transaction_id", "category_id"), "transaction_id")
    acc = scored.agg(F.avg((F.col("predicted_category_id") == F.col("category_id")).cast("double"))).first()[0]
    assert acc >= 0.75
    shouted = test.withColumn("merchant", F.concat(F.lit("  "), F.upper("merchant"), F.lit(" ")))
    a = autotag.predict_autotag(model, test).select("transaction_id", "predicted_category_id")
    b = autotag.predict_autotag(model, shouted).select("transaction_id", F.col("predicted_category_id").alias("p2"))
    assert a.join(b, "transaction_id").where(F.col("predicted_category_id") != F.col("p2")).count() == 0
    out = autotag.category_autotag(odd.postings, odd.categories)
    assert out.count() == odd.postings.where(F.col("category_id").isNull()).count()
    known = {r[0] for r in odd.categories.select("category_id").collect()}
    assert {r[0] for r in out.select("predicted_category_id").distinct().collect()} <= known


def test_approximations_within_bounds(spark, odd):
    d = odd.postings.where(F.col("transaction_type") == "debit")
    est = approx.approx_distinct_merchants(odd.postings)
    exact = d.groupBy("household_id", F.trunc("transaction_date", "MM").alias("month")).agg(
        F.count_distinct("merchant").alias("exact")
    )
    bad = est.join(exact, ["household_id", "month"]).where(
        F.abs(F.col("merchant_estimate") - F.col("exact")) > F.round(F.col("exact") * 0.05)
    )
    assert bad.count() == 0
    top = {r["merchant"]: r["est_count"] for r in approx.approx_top_merchants(odd.postings).collect()}
    md = d.where(F.col("merchant").isNotNull())
    n = md.count()
    truth = {r["merchant"]: r["count"] for r in md.groupBy("merchant").count().collect()}
    assert {m for m, c in truth.items() if c >= 0.01 * n} <= set(top)
    assert all(truth[m] >= 0.009 * n and abs(truth[m] - c) <= 0.001 * n for m, c in top.items())


def test_approx_percentiles_rank_error(spark, odd):
    got = approx.approx_amount_percentiles(odd.postings, odd.categories)
    d = odd.postings.where(F.col("transaction_type") == "debit").join(odd.categories.select("category_id"), "category_id")
    ranks = d.groupBy("household_id", "category_id").agg(F.sort_array(F.collect_list("amount")).alias("v"))
    for r in got.join(ranks, ["household_id", "category_id"]).collect():
        v, n = r["v"], r["debit_count"]
        target = -(-r["p"] * n // 1)
        positions = [i + 1 for i, x in enumerate(v) if x == r["amount_at"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_merchant_estimate_of_few_merchants_takes_little_room(spark):
    rows = [(1, "a"), (1, ""), (1, " "), (1, "a"), (1, None), (2, None)]
    df = spark.createDataFrame(rows, "household_id long, merchant string").selectExpr(
        "*", "date'2025-10-03' AS transaction_date", "'debit' AS transaction_type"
    )
    est = approx.approx_distinct_merchants(df)
    assert {(r["household_id"], r["debit_count"], r["merchant_estimate"]) for r in est.collect()} == {(1, 5, 3), (2, 1, 0)}
    # "MS[0]", "MS[1]" and so on are the columns of registers that are held in full from the first merchant on.
    assert "MS[" not in est._jdf.queryExecution().executedPlan().toString()


def test_stream_category_totals_with_corrections(spark, odd, tmp_path):
    feed_dir = tmp_path / "feed"
    for i, part in enumerate(maintain.arrival_batches(odd.transactions, 3)):
        part.coalesce(1).write.parquet(str(feed_dir / f"b{i}"))
    base = str(tmp_path)
    got = streams.monthly_category_totals(spark, f"{feed_dir}/*", f"{base}/cur", f"{base}/tot", f"{base}/chk")
    folder_sql = duck  # reference comes from DuckDB over the same feed
    assert_same(got, folder_sql(odd.folder), streams.STREAM_MONTHLY_CATEGORY_TOTALS_SQL)
    assert state.read_current(spark, f"{base}/cur").count() == latest_postings(odd.transactions).count()


def test_create_append_and_assign_ids(spark, tmp_path):
    from centsible.operators.budgets import assign_ids
    from centsible.sources.tables import append_rows, create_tables, read_table

    folder = str(tmp_path / "ledger")
    create_tables(spark, folder)
    assert read_table(spark, folder, "budgets").count() == 0
    # Made-up accounts; the omitted columns take their defaults.
    new = spark.createDataFrame([(7, "Main"), (7, "Spare"), (8, "Joint")], "household_id bigint, account_name string")
    ided = assign_ids(new.repartition(3), "account_id", ["household_id", "account_name"], start=100)
    append_rows(ided, "accounts", folder)
    got = sorted((r["account_id"], r["account_name"], r["currency"], r["is_active"]) for r in read_table(spark, folder, "accounts").collect())
    assert got == [(100, "Main", "USD", True), (101, "Spare", "USD", True), (102, "Joint", "USD", True)]


def test_merchant_aliases_against_python_folding(spark, odd):
    import unicodedata
    from collections import Counter

    from centsible.functions.text import ACCENTED, BASE
    from centsible.operators import insights

    table = str.maketrans(ACCENTED, BASE)

    def fold(m):
        s = "".join(ch for ch in unicodedata.normalize("NFD", m.lower()) if not unicodedata.combining(ch))
        s = unicodedata.normalize("NFC", s).translate(table)
        return " ".join(s.split())

    counts = Counter(r[0] for r in odd.postings.where(F.col("merchant").isNotNull()).select("merchant").collect())
    by_key = {}
    for m, n in counts.items():
        by_key.setdefault(fold(m), []).append((m, n))
    got = {r["merchant"]: r for r in insights.merchant_aliases(odd.postings).collect()}
    assert set(got) == set(counts)
    for key, spellings in by_key.items():
        best = min(spellings, key=lambda x: (-x[1], x[0].encode("utf-8")))[0]
        for m, n in spellings:
            r = got[m]
            assert (r["merchant_key"], r["posting_count"], r["key_postings"], r["preferred_spelling"]) == (
                key, n, sum(c for _, c in spellings), best)
    assert any(r["spellings"] > 1 for r in got.values())


def test_share_of_wallet_matches_reference_sql(spark, odd, data_dir):
    from centsible.operators import insights

    df = insights.category_share_of_wallet(odd.postings, odd.categories)
    assert_same(df, duck(f"{data_dir}/odd"), insights.CATEGORY_SHARE_OF_WALLET_SQL)


def test_merge_rewrites_only_touched_id_blocks(spark, odd, tmp_path, monkeypatch):
    import glob
    import os

    monkeypatch.setattr(state, "ID_BLOCK_SIZE", 5000)
    current = str(tmp_path / "current")
    feed = odd.transactions
    top = feed.agg(F.max("transaction_id")).first()[0]
    state.merge_postings(feed.where(F.col("transaction_id") < top - 100), current)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{current}/month=*/id_block=*/*.parquet")}
    state.merge_postings(feed.where(F.col("transaction_id") >= top - 100), current)
    assert set(glob.glob(f"{current}/month=*/id_block=*/*.parquet")) == set(before)  # a merge leaves the base alone
    same_rows(state.read_current(spark, current), latest_postings(feed))
    state.compact(spark, current)
    after = set(glob.glob(f"{current}/month=*/id_block=*/*.parquet"))
    kept = [f for f in before if f in after and os.path.getmtime(f) == before[f]]
    blocks = {f.split("id_block=")[1].split("/")[0] for f in before}
    assert len(blocks) > 1 and len(kept) > len(before) // 2  # most partitions were not rewritten
    same_rows(state.read_current(spark, current), latest_postings(feed))


def test_anomaly_stream_keeps_extremes_through_corrections_and_restart(spark, odd, tmp_path):
    import glob

    from pyspark.sql import Window

    from centsible.operators import anomalies

    cols = [f.name for f in schemas.TRANSACTIONS.fields]
    current = latest_postings(odd.transactions)
    # Corrections made up for the test: the largest debit of each busy group shrinks tenfold,
    # one debit turns into a credit, and an older version of a posting arrives late and must lose.
    w = Window.partitionBy("household_id", "category_id").orderBy(F.col("amount").desc(), "transaction_id")
    tops = current.where((F.col("transaction_type") == "debit") & F.col("category_id").isNotNull()).withColumn(
        "_r", F.row_number().over(w)
    ).where("_r = 1").orderBy(F.desc("amount")).limit(8)
    later = F.col("updated_at") + F.expr("INTERVAL 1 DAY")
    shrunk = tops.withColumn("amount", F.round(F.col("amount") / 10, 2).cast("decimal(12,2)")).withColumn("updated_at", later)
    ids = [r[0] for r in tops.select("transaction_id").collect()]
    flipped = current.where((F.col("transaction_type") == "debit") & ~F.col("transaction_id").isin(ids)).orderBy(
        F.desc("amount")
    ).limit(1).withColumn("transaction_type", F.lit("credit")).withColumn("updated_at", later)
    stale = current.where(~F.col("transaction_id").isin(ids)).orderBy("transaction_id").limit(3).withColumn(
        "amount", F.lit(99999).cast("decimal(12,2)")
    ).withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 10 DAYS"))
    fixes = shrunk.select(*cols).unionByName(flipped.select(*cols)).unionByName(stale.select(*cols))

    feed_dir, base = tmp_path / "feed", str(tmp_path)
    parts = maintain.arrival_batches(odd.transactions, 3)

    def run():
        return streams.anomaly_stream(
            spark, f"{feed_dir}/*", odd.categories, f"{base}/cur", f"{base}/stats", f"{base}/anom", f"{base}/chk"
        )

    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(str(feed_dir / f"b{i}"))
    run()
    parts[2].coalesce(1).write.parquet(str(feed_dir / "b2"))
    fixes.coalesce(1).write.parquet(str(feed_dir / "b3"))
    parts[1].coalesce(1).write.parquet(str(feed_dir / "b4"))  # a re-delivered file: copies change nothing
    got = {r["transaction_id"]: r for r in run().collect()}

    final = latest_postings(odd.transactions.select(*cols).unionByName(fixes))
    want = {r["transaction_id"]: r for r in anomalies.spending_anomalies(final, odd.categories).collect()}
    assert set(got) == set(want) and len(want) > 0
    refills = sum(spark.read.parquet(p).count() for p in glob.glob(f"{base}/stats/snapshot=*/_refill"))
    assert refills > 0  # some group lost a stored extreme and was read back
    for t, r in want.items():
        g = got[t]
        assert (g["household_id"], g["amount"], g["category_name"]) == (r["household_id"], r["amount"], r["category_name"])
        assert abs(g["category_avg"] - r["category_avg"]) <= 1e-9 * max(1.0, abs(r["category_avg"]))
        assert abs(float(g["z_score"]) - float(r["z_score"])) <= 0.0100001


def test_a_merge_writes_in_proportion_to_its_batch(spark, odd, tmp_path):
    """A correction of the oldest posting, which moves it to another month, among a few new postings."""
    current = str(tmp_path / "current")
    feed = odd.transactions.select(*schemas.TRANSACTIONS.names)
    state.merge_postings(feed, current)
    size = lambda folder: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    base = size(tmp_path / "current")
    oldest = latest_postings(feed).orderBy("transaction_date", "transaction_id").limit(1)
    later = oldest.withColumns({"transaction_date": F.lit(dt.date(2025, 6, 1)), "updated_at": F.lit(dt.datetime(2030, 1, 1))})
    new = feed.limit(3).withColumn("transaction_id", F.col("transaction_id") + 10**12)
    batch = spark.createDataFrame(later.unionByName(new).collect(), schemas.TRANSACTIONS)
    want = latest_postings(feed.unionByName(batch))
    state.merge_postings(batch, current)
    log = size(tmp_path / "current_changes")
    assert 0 < log < base / 5 and size(tmp_path / "current") == base
    same_rows(state.read_current(spark, current), want)
    moved = state.read_months(spark, current, [dt.date(2025, 6, 1)])
    assert moved.where(F.col("updated_at") == dt.datetime(2030, 1, 1)).count() == 1
    # Again, and the older version again: nothing is added.
    state.merge_postings(batch, current)
    state.merge_postings(feed, current)
    same_rows(spark.read.parquet(f"{current}_changes/0").select("transaction_id"), batch.select("transaction_id"))
    state.compact(spark, current)
    assert state._open_log(spark, current) is None
    same_rows(state.read_current(spark, current), want)
    assert not list((tmp_path / "current_staging").iterdir())  # working tables are gone


def test_new_postings_are_not_rewritten_by_later_merges(spark, odd, tmp_path):
    """Equal batches in arrival order: only corrections make readers look for other versions."""
    current = str(tmp_path / "current")
    parts = maintain.arrival_batches(odd.transactions, 4)
    state.merge_postings(parts[0], current)
    files = {f: f.stat().st_mtime for f in (tmp_path / "current").rglob("*.parquet")}
    for part in parts[1:]:
        state.merge_postings(part, current)
    assert {f: f.stat().st_mtime for f in (tmp_path / "current").rglob("*.parquet")} == files
    same_rows(state.read_current(spark, current), latest_postings(odd.transactions))


def test_a_compaction_stopped_midway_changes_nothing(spark, odd, tmp_path, monkeypatch):
    current = str(tmp_path / "current")
    parts = maintain.arrival_batches(odd.transactions, 2)
    state.merge_postings(parts[0], current)
    state.merge_postings(parts[1], current, log_share=100)
    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(state, "mark_written", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        state.compact(spark, current)
    want = latest_postings(odd.transactions)
    same_rows(state.read_current(spark, current), want)
    state.compact(spark, current)
    same_rows(state.read_current(spark, current), want)
