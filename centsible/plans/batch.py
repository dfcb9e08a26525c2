"""Batch jobs: each reads a ledger folder and returns one result DataFrame.

A job takes ``(spark, folder)`` plus its parameters, opens the ledger tables
under their declared schemas, takes the current state of the posting feed and
composes the operators into one lazy plan. Nothing is computed until the
caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from centsible.functions.dates import add_months, month_bounds
from centsible.operators import accounts as acc
from centsible.operators import anomalies as anom
from centsible.operators import approx
from centsible.operators import budgets as bud
from centsible.operators import calendar as cal
from centsible.operators import goals as gl
from centsible.operators import hierarchy as hier
from centsible.operators import merchants as mer
from centsible.operators import quality as qa
from centsible.operators import report as rep
from centsible.operators import savings as sav
from centsible.operators import spending as spd
from centsible.operators.postings import is_debit
from centsible.session import stage
from centsible.sources.tables import Ledger, read_ledger


def _postings_once(L: Ledger, columns: list[str], where: Column | None = None) -> DataFrame:
    """Current postings for an analysis that reads them twice.

    Sorting out versions of the feed is the costly part, so its result is written once, with the columns and rows needed.
    A current-state table is read as it is.
    """
    postings = L.postings if where is None else L.postings.where(where)
    return postings if L.current is not None else stage(postings.select(*columns), "postings")


def enriched_transactions(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Denormalised current postings with category, parent, account and calendar fields."""
    L = read_ledger(spark, folder)
    return cal.enriched_transactions(L.postings, L.categories, L.accounts, start_date, end_date)


def visual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's transaction dataset with calendar labels and rounded measures."""
    L = read_ledger(spark, folder)
    return cal.visual_transactions(L.postings, L.categories, L.accounts)


def budget_variance(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return bud.budget_variance(L.month(as_of), L.categories, L.budgets, as_of)


def budget_performance(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return bud.budget_performance(L.month(as_of), L.categories, L.budgets, as_of)


def budget_report(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return bud.budget_report(L.month(as_of), L.categories, L.budgets, as_of)


def budget_forecast(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return bud.budget_forecast(L.month(as_of), L.categories, L.budgets, as_of)


def budget_variance_history(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return bud.budget_variance_history(L.transactions, L.postings, L.categories, L.budgets)


def budget_health_overview(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return bud.budget_health_overview(bud.budget_report(L.month(as_of), L.categories, L.budgets, as_of))


def budget_listing(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return bud.budget_listing(L.budgets, L.categories)


def monthly_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return sav.monthly_type_totals(L.postings, L.categories)


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return sav.monthly_summary(L.postings, L.categories)


def savings_rate(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return sav.savings_rate(L.postings, L.categories)


def month_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return sav.month_summary(L.month(as_of), L.categories, L.accounts, L.transactions, as_of)


def household_month_kpis(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return sav.household_month_kpis(L.postings, L.categories)


def category_spending(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return spd.category_spending(L.postings, L.categories)


def monthly_spending_trends(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return spd.monthly_spending_trends(L.postings, L.categories)


def category_ranks(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return spd.category_ranks(L.postings, L.categories)


def spending_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return spd.spending_heatmap(L.postings, L.categories)


def category_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return hier.category_hierarchy(read_ledger(spark, folder).categories)


def category_rollup_spend(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return hier.category_rollup_spend(L.postings, L.categories)


def merchant_profile(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    return mer.merchant_profile(read_ledger(spark, folder).postings, min_count)


def top_merchants(spark: SparkSession, folder: str, min_count: int = 3, n: int = 20) -> DataFrame:
    return mer.top_merchants(read_ledger(spark, folder).postings, min_count, n)


def detect_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return mer.detect_subscriptions(read_ledger(spark, folder).postings)


def spending_anomalies(spark: SparkSession, folder: str, threshold: float = 2.0, n: int = 50) -> DataFrame:
    L = read_ledger(spark, folder)
    columns = ["transaction_id", "household_id", "category_id", "transaction_date", "amount", "merchant", "transaction_type"]
    return anom.spending_anomalies(_postings_once(L, columns, is_debit()), L.categories, threshold, n)


def zscore_outliers(spark: SparkSession, folder: str, threshold: float = 2.0) -> DataFrame:
    return anom.zscore_outliers(_postings_once(read_ledger(spark, folder), list(anom.OUTLIER_COLUMNS)), threshold)


def amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return anom.amount_percentiles(L.postings, L.categories)


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return approx.approx_amount_percentiles(L.postings, L.categories)


def approx_distinct_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_merchants(read_ledger(spark, folder).postings)


def approx_top_merchants(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return approx.approx_top_merchants(read_ledger(spark, folder).postings, share)


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return acc.account_activity(L.accounts, L.postings)


def balance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    L = read_ledger(spark, folder)
    return acc.balance_reconciliation(L.accounts, L.postings)


def account_daily_balances(spark: SparkSession, folder: str) -> DataFrame:
    return acc.account_daily_balances(read_ledger(spark, folder).postings)


def fiscal_periods(spark: SparkSession, folder: str, start_month: int = 7) -> DataFrame:
    return cal.fiscal_periods(read_ledger(spark, folder).postings, start_month)


def goal_progress(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return gl.goal_progress(read_ledger(spark, folder).goals, as_of)


def debt_payoff_schedule(spark: SparkSession, folder: str, as_of=None, max_months: int = 360) -> DataFrame:
    return gl.debt_payoff_schedule(read_ledger(spark, folder).debts, as_of, max_months)


def goals_debts_overview(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return gl.goals_debts_overview(L.goals, L.debts, L.accounts, as_of)


def recurring_cost(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    return gl.recurring_cost(read_ledger(spark, folder).recurring, as_of)


def top_expenses(spark: SparkSession, folder: str, as_of=None, n: int = 10) -> DataFrame:
    L = read_ledger(spark, folder)
    return rep.top_expenses(L.month(as_of), L.categories, as_of, n)


def spending_trend(spark: SparkSession, folder: str, as_of=None, months: int = 6) -> DataFrame:
    L = read_ledger(spark, folder)
    return rep.spending_trend(L.booked(add_months(month_bounds(as_of)[0], -months)), L.categories, as_of, months)


def budget_alerts(spark: SparkSession, folder: str, as_of=None, warn: float = 90) -> DataFrame:
    L = read_ledger(spark, folder)
    return rep.budget_alerts(bud.budget_report(L.month(as_of), L.categories, L.budgets, as_of), warn)


def executive_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    return rep.executive_summary(sav.month_summary(L.month(as_of), L.categories, L.accounts, L.transactions, as_of))


def budget_section(spark: SparkSession, folder: str, as_of=None, n: int = 10) -> DataFrame:
    L = read_ledger(spark, folder)
    return rep.budget_section(bud.budget_report(L.month(as_of), L.categories, L.budgets, as_of), n)


def expense_section(spark: SparkSession, folder: str, as_of=None, n: int = 10) -> DataFrame:
    L = read_ledger(spark, folder)
    return rep.expense_section(rep.top_expenses(L.month(as_of), L.categories, as_of, n))


def recommendations(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    L = read_ledger(spark, folder)
    summary = sav.month_summary(L.month(as_of), L.categories, L.accounts, L.transactions, as_of)
    report = bud.budget_report(L.month(as_of), L.categories, L.budgets, as_of)
    return rep.recommendations(summary, report, rep.budget_alerts(report))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return qa.constraint_violations(read_ledger(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return qa.all_duplicate_keys(read_ledger(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return qa.all_orphan_keys(read_ledger(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return qa.load_summary(read_ledger(spark, folder).postings)
