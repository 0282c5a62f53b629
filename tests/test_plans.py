"""Physical plans: one pruned ledger scan, no Python evaluation, no Cartesian products,
and per-task limits before the top-k shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from kontora.operators import checks
from kontora.operators.ledger import distinct_transactions
from kontora.plans import audits, daily, dimensions, facts, load_control, reports
from kontora.sources.reader import Source
from tests.conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def ledger_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "account_details" in line]


def test_monthly_measures_read_the_ledger_once_with_pruned_columns(spark):
    src = Source(spark, sf_dir("sf0.01"))
    measures = facts.monthly_measures(src.ledger, src.account, src.location_table, src.location_type)
    plan = plan_text(measures)
    scans = ledger_scans(plan)
    assert len(scans) == 1
    assert "RecordedAt" not in scans[0] and "EmployeeId" not in scans[0] and "ID:" not in scans[0]
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["monthly_account_flows", "currency_exposure_month_end", "daily_balance_filled",
                                  "customer_360", "enriched_ledger", "weekly_flows_iso", "month_over_month_balance_change"])
def test_reports_stay_in_the_jvm(spark, name):
    plan = plan_text(getattr(reports, name)(spark, sf_dir("sf0.01")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_the_quality_profile_collapses_the_ledger_once(spark):
    plan = plan_text(audits.ledger_quality_profile(spark, sf_dir("sf0.001")))
    assert len(ledger_scans(plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning\(ID#\d+L, \d+\)", plan)) == 1


def test_unusual_transactions_collapse_the_ledger_once(spark):
    """Counts, medians and deviations all read the frozen copy."""
    assert ledger_scans(plan_text(reports.unusual_transactions(spark, sf_dir("sf0.001")))) == []


@pytest.mark.parametrize("make", [
    lambda src: distinct_transactions(src.ledger),
    lambda src: daily.daily_measures(src.ledger, src.account, src.location_table, src.location_type),
    lambda src: daily.incremental_fact_rows_by_run(src.ledger.withColumn("_run", F.to_date("RecordedAt")), src, dimensions.build_dimensions(
        src, check=False)),
    lambda src: load_control.control_totals(src, dimensions.build_dimensions(src, check=False))], ids=["transactions", "days", "runs", "control"])
def test_ledger_rows_are_dealt_before_they_are_grouped(spark, make):
    """Grouping rows that hardly repeat would hold a whole input split in memory."""
    lines = plan_text(make(Source(spark, sf_dir("sf0.001")))).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "account_details" in line)
    above = [line for line in reversed(lines[:scan]) if "Aggregate" in line or "REPARTITION_BY_NUM" in line]
    assert "REPARTITION_BY_NUM" in above[0]


def test_withdrawals_are_added_up_where_they_were_dealt(spark):
    """Another shuffle of sums would be merged into few large tasks, each with an entry for nearly every row."""
    plan = plan_text(reports.atm_outflows_monthly(spark, sf_dir("sf0.001")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "AccountId" in line]
    assert len(shuffles) == 1 and "REPARTITION_BY_NUM" in shuffles[0]


def test_unique_keys_are_dealt_before_they_are_counted(spark):
    rows = Source(spark, sf_dir("sf0.001")).ledger
    below = [line for line in reversed(plan_text(checks.key_uses(rows, "ID")).splitlines())
             if "Aggregate" in line or "Exchange" in line]
    assert "REPARTITION_BY_NUM" in below[0]


def test_top_k_limits_each_task_before_the_shuffle(spark):
    df = reports.top_outflow_accounts_per_month(spark, sf_dir("sf0.01"))
    df.collect()
    plan = plan_text(df)
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name, column", [
    ("atm_share_by_city", "Amount"), ("atm_outflows_monthly", "LocationId"), ("employee_portfolio", "TransactionDate"),
    ("customer_balance_summary", "TransactionDate"), ("dormant_accounts", "TransactionDate"),
    ("quarterly_rollup", "TransactionDate"), ("top_outflow_accounts_per_month", "Amount"),
    ("account_cohort_activity", "TransactionDate"), ("inactive_customers_with_activity", "TransactionDate"),
    ("location_usage_monthly", "LocationId"), ("teller_activity_monthly", "EmployeeId"),
    ("large_transaction_report", "Amount"), ("out_of_calendar_transactions", "TransactionDate"),
    ("balance_as_of_date", "TransactionDate"), ("approx_top_locations", "LocationId"), ("account_lifetime", "TransactionDate")])
def test_filters_reach_the_ledger_scan(spark, name, column):
    scans = ledger_scans(plan_text(getattr(reports, name)(spark, sf_dir("sf0.001"))))
    assert scans
    for scan in scans:
        assert column in scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
