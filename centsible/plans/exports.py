"""Export jobs: the dashboard bundle, the core CSV fallback, the analytics script and the monthly report.

Each dataset is one distributed write; row counts are taken while writing
with an ``Observation``, so no dataset is computed twice. A failing dataset
is recorded as 'failed' in the returned manifest and the others continue.
"""

from __future__ import annotations

from functools import cache

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from centsible.functions.dates import as_date
from centsible.operators import anomalies as anom
from centsible.operators import budgets as bud
from centsible.operators import calendar as cal
from centsible.operators import goals as gl
from centsible.operators import merchants as mer
from centsible.operators import report as rep
from centsible.operators import savings as sav
from centsible.operators import spending as spd
from centsible.session import job_folder
from centsible.sources import csv as csvio
from centsible.sources.tables import Ledger, read_ledger

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = "dataset string, row_count bigint, status string"


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write one dataset (replacing earlier output) and return the rows written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        csvio.write_csv(observed, path)
    elif fmt == "parquet":
        observed.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return int(obs.get["rows"])


def export_datasets(
    spark: SparkSession, datasets: dict[str, Callable[[], DataFrame]], folder: str, fmt: str
) -> DataFrame:
    """Write each dataset to ``folder/<name>``; a failure is recorded and the rest continue."""
    rows = []
    for name, build in datasets.items():
        try:
            n = write_dataset(build(), f"{folder.rstrip('/')}/{name}", fmt)
            rows.append((name, n, "ok"))
        except Exception as exc:  # one dataset's failure must not stop the bundle
            log.warning("export of %s failed: %s", name, exc)
            rows.append((name, None, "failed"))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def with_current_state(ledger: Ledger) -> Ledger:
    """The same ledger with its postings materialised once as a current-state table (month, id block).

    Jobs that derive several datasets from the postings pay the
    de-duplication shuffle once; every dataset then reads the table, with
    month filters pruning partitions. The table goes to a fresh folder under
    the session's checkpoint folder, not into the export folder. A ledger
    already reading a current-state table is returned as it is.
    """
    if ledger.current is not None:
        return ledger
    from centsible.sources.tables import Ledger as _Ledger
    from centsible.streaming import state

    path = f"{job_folder(ledger.spark, 'current_postings')}/transactions"
    state.write_state(state.with_layout(ledger.postings), path)
    return _Ledger(ledger.spark, ledger.folder, path)


def _prepared(ledger: Ledger):
    """The ledger with its current state, built when the first dataset asks for it: datasets without postings don't need it."""
    return cache(lambda: with_current_state(ledger))


def export_bundle(ledger: Ledger, folder: str, as_of=None, fmt: str = "csv") -> DataFrame:
    """The six dashboard datasets, one folder each, with a status manifest."""
    current = _prepared(ledger)
    datasets = {
        "transactions": lambda: cal.visual_transactions(current().postings, ledger.categories, ledger.accounts),
        "budget_performance": lambda: bud.budget_performance(current().postings, ledger.categories, ledger.budgets, as_of),
        "monthly_summary": lambda: sav.monthly_summary(current().postings, ledger.categories),
        "category_spending": lambda: spd.category_spending(current().postings, ledger.categories),
        "merchant_analysis": lambda: mer.merchant_profile(current().postings),
        "financial_goals": lambda: gl.goal_progress(ledger.goals, as_of),
    }
    return export_datasets(ledger.spark, datasets, folder, fmt)


def export_core_csv(ledger: Ledger, folder: str, as_of=None) -> DataFrame:
    """Fallback export: transactions, budget performance and monthly summary as CSV."""
    current = _prepared(ledger)
    datasets = {
        "transactions": lambda: cal.enriched_transactions(current().postings, ledger.categories, ledger.accounts),
        "budget_performance": lambda: bud.budget_performance(current().postings, ledger.categories, ledger.budgets, as_of),
        "monthly_summary": lambda: sav.monthly_summary(current().postings, ledger.categories),
    }
    return export_datasets(ledger.spark, datasets, folder, "csv")


def export_bundle_job(spark: SparkSession, folder: str, as_of=None, fmt: str = "csv") -> DataFrame:
    return export_bundle(read_ledger(spark, folder), job_folder(spark, "etl_export_bundle"), as_of, fmt)


def export_core_csv_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return export_core_csv(read_ledger(spark, folder), job_folder(spark, "etl_core_csv_export"), as_of)


def analytics_script(ledger: Ledger, folder: str, as_of=None) -> DataFrame:
    """The project's five analytical queries in one run, each written to ``folder/<name>``."""
    current = _prepared(ledger)
    queries = {
        "monthly_spending_trends": lambda: spd.monthly_spending_trends(current().postings, ledger.categories),
        "budget_variance": lambda: bud.budget_variance(current().postings, ledger.categories, ledger.budgets, as_of),
        "top_merchants": lambda: mer.top_merchants(current().postings),
        "spending_anomalies": lambda: anom.spending_anomalies(current().postings, ledger.categories),
        "savings_rate": lambda: sav.savings_rate(current().postings, ledger.categories),
    }
    return export_datasets(ledger.spark, queries, folder, "parquet")


def analytics_script_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return analytics_script(read_ledger(spark, folder), job_folder(spark, "analytics_script"), as_of)


def monthly_report(ledger: Ledger, folder: str, as_of=None, alerts_shown: int = 5) -> dict[str, DataFrame]:
    """The monthly report's tables for every household, written to ``folder/<table>``.

    The budget report feeds three tables, so it is written once and read back
    instead of being recomputed. Returns the written tables, read back.
    """
    L = with_current_state(ledger)
    spark = L.spark
    day = as_date(as_of)
    base = folder.rstrip("/")
    report_path = f"{base}/budget_report"
    write_dataset(bud.budget_report(L.postings, L.categories, L.budgets, day), report_path)
    report = spark.read.parquet(report_path)
    summary_path = f"{base}/month_summary"
    write_dataset(sav.month_summary(L.postings, L.categories, L.accounts, L.transactions, day), summary_path)
    summary = spark.read.parquet(summary_path)
    alerts = rep.budget_alerts(report)
    top = rep.top_expenses(L.postings, L.categories, day)
    tables = {
        "header": summary.select("household_id", F.lit(day.strftime("%B %Y")).alias("report_month")),
        "executive_summary": rep.executive_summary(summary),
        "alerts": alerts.where(F.col("position") <= alerts_shown),
        "budget_section": rep.budget_section(report),
        "spending_trend": rep.spending_trend(L.postings, L.categories, day),
        "expense_section": rep.expense_section(top),
        "recommendations": rep.recommendations(summary, report, alerts),
    }
    for name, df in tables.items():
        write_dataset(df, f"{base}/{name}")
    out = {"budget_report": report, "month_summary": summary}
    out.update({name: spark.read.parquet(f"{base}/{name}") for name in tables})
    return out


def monthly_report_job(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Write the monthly report tables; returns one row per table with its row and household counts."""
    tables = monthly_report(read_ledger(spark, folder), job_folder(spark, "monthly_report"), as_of)
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
               F.count_distinct("household_id").alias("households"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
