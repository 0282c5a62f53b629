"""Approximate queries against exact answers, and the models against held-out data."""

import pytest
from pyspark.sql import functions as F

from kontora.plans import reports
from kontora.sources.reader import Source
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def location():
    return sf_dir("sf0.1")


def test_distinct_accounts_estimate_is_within_tolerance(spark, location):
    est = {r.month_start: r.active_accounts_estimate
           for r in reports.approx_distinct_active_accounts(spark, location).collect()}
    exact = {r.m: r.n for r in Source(spark, location).ledger.groupBy(
        F.trunc("TransactionDate", "month").alias("m")).agg(F.countDistinct("AccountId").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        allowed = 1 if n < 100 else 0.05 * n
        assert abs(est[m] - n) <= allowed, (m, n, est[m])


def test_heavy_hitter_locations_are_complete_and_precise(spark, location):
    got = {(r.month_start, r.LocationId): r.estimated_rows
           for r in reports.approx_top_locations(spark, location).collect()}
    l = Source(spark, location).ledger.dropDuplicates(["ID"]).where(F.col("LocationId").isNotNull())
    counts = l.groupBy(F.trunc("TransactionDate", "month").alias("m"), "LocationId").count()
    totals = {r.m: r.n for r in counts.groupBy("m").agg(F.sum("count").alias("n")).collect()}
    for r in counts.collect():
        share = r["count"] / totals[r.m]
        key = (r.m, r.LocationId)
        if share >= 0.01:
            assert key in got and abs(got[key] - r["count"]) <= 0.001 * totals[r.m]
        if share < 0.009:
            assert key not in got


def test_approximate_quantiles_are_within_rank_tolerance(spark, location):
    approx = {(r.CurrencyId, r.month_end): r for r in reports.approx_balance_quantiles(spark, location).collect()}
    src = Source(spark, location)
    balances = reports.month_end_balances(src, src.ledger.dropDuplicates(["ID"])).where("balance IS NOT NULL")
    groups = {}
    for r in balances.select("CurrencyId", "month_end", "balance").collect():
        groups.setdefault((r.CurrencyId, r.month_end), []).append(r.balance)
    assert approx.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        tolerance = max(1, int(0.01 * n))
        for p, tenths in ((approx[key].p50, 5), (approx[key].p90, 9)):
            target = (tenths * n + 9) // 10
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance, (key, n)
        assert approx[key].accounts == n
