"""Incremental jobs: restartable backfill, late-row restatement, the daily replay
of the incremental load, and the versioned account states."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontora.functions.dates import utc_date
from kontora.operators.ledger import distinct_transactions
from kontora.plans import daily, dimensions
from kontora.plans.changes import account_history, account_mirror, account_states
from kontora.plans.facts import incremental_fact_rows, monthly_measures, number_incremental_rows
from kontora.sources.reader import Source
from kontora.sources.schemas import FACT_ACCOUNT_DETAILS, SOURCE_SCHEMAS
from tests import golden
from tests.conftest import sf_dir

MEASURES = daily.SNAPSHOT_COLUMNS


def rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()),
                  key=lambda t: [(v is None, str(v)) for v in t])


def test_restatement_equals_full_rebuild_and_is_idempotent(spark):
    src = Source(spark, sf_dir("sf0.01"))
    l = distinct_transactions(src.ledger)
    cut = F.lit(dt.datetime(2024, 7, 1))
    old, new = l.where(F.col("RecordedAt") < cut), l.where(F.col("RecordedAt") >= cut)
    first = daily.daily_measures(old, src.account, src.location_table, src.location_type)
    final = daily.restate(first, old, new, src.account, src.location_table, src.location_type)
    full = daily.daily_measures(l, src.account, src.location_table, src.location_type)
    assert rows(final, MEASURES) == rows(full, MEASURES)
    nothing = new.limit(0)
    again = daily.restate(full, l, nothing, src.account, src.location_table, src.location_type)
    assert daily.snapshot_changes(full, again).count() == 0


def test_restatement_reads_no_older_rows_of_the_calendar(spark):
    # Made-up ledger: account 2 begins before the calendar, account 3 has only NULL amounts at first.
    cells = [(1, 1, "2024-01-05", "10.00", 1), (2, 1, "2024-03-01", "-4.00", 1), (3, 2, "1999-12-30", "7.00", 1),
             (4, 3, "2024-02-01", None, 1), (5, 1, "2024-02-01", "-1.50", 2), (5, 1, "2024-02-01", "-1.50", 2),
             (6, 2, "2024-01-01", None, 2), (7, 3, "2024-02-02", "2.00", 2), (8, 9, "2024-02-02", "2.00", 2), (9, 1, "1999-01-01", "100.00", 2)]
    ledger = spark.createDataFrame(cells, "ID long, AccountId long, day string, amount string, run int").select(
        "ID", "AccountId", F.to_date("day").alias("TransactionDate"), F.col("amount").cast("decimal(18,2)").alias("Amount"),
        F.lit(None).cast("long").alias("LocationId"), "run")
    src = Source(spark, sf_dir("sf0.001"))
    account = spark.createDataFrame([(1,), (2,), (3,)], "ID long")
    old, new = ledger.where("run = 1"), ledger.where("run = 2")
    first = daily.daily_measures(old, account, src.location_table, src.location_type)
    want = daily.daily_measures(ledger, account, src.location_table, src.location_type)
    before_calendar = old.where("TransactionDate < '2000-01-01'")
    got = daily.restate(first, before_calendar, new, account, src.location_table, src.location_type)
    assert rows(got, MEASURES) == rows(want, MEASURES)
    assert {(r.AccountID, str(r.DateKey)): r.CurrentBalance for r in got.collect()} == {
        (1, "2024-01-05"): Decimal("110.00"), (1, "2024-02-01"): Decimal("108.50"), (1, "2024-03-01"): Decimal("104.50"),
        (2, "2024-01-01"): Decimal("7.00"), (3, "2024-02-01"): None, (3, "2024-02-02"): Decimal("2.00")}


def test_daily_snapshot_picks_the_version_valid_on_the_day(spark):
    schema = SOURCE_SCHEMAS["account_extract"]
    account = spark.createDataFrame(golden.ACCOUNT, SOURCE_SCHEMAS["bank_account"])
    extract = spark.createDataFrame(
        [(100, "A-100", Decimal("900"), 10, 1, 5, dt.date(2025, 1, 6))], schema)
    history = account_history(account_states(account, extract))
    days = spark.createDataFrame([(100, dt.date(2020, 1, 5)), (100, dt.date(2025, 1, 10)),
                                  (101, dt.date(2020, 2, 29))], "AccountID bigint, DateKey date")
    keyed = {(r.AccountID, r.DateKey): r.AccountKey for r in daily.version_key(days, history).collect()}
    versions = {(r.AccountID, r.valid_from): r.AccountKey for r in history.collect()}
    assert keyed[(100, dt.date(2020, 1, 5))] == versions[(100, dt.date(2024, 12, 31))]
    assert keyed[(100, dt.date(2025, 1, 10))] == versions[(100, dt.date(2025, 1, 6))]
    assert keyed[(101, dt.date(2020, 2, 29))] == versions[(101, dt.date(2024, 12, 31))]


def test_history_ignores_a_repeated_state_and_mirror_flags_missing(spark):
    src = Source(spark, sf_dir("sf0.01"))
    states = account_states(src.account, src.extract)
    once = account_history(states)
    last = states.agg(F.max("state_date")).collect()[0][0]
    repeated = states.unionByName(states.where(F.col("state_date") == last)
                                  .withColumn("state_date", F.lit(last + dt.timedelta(days=7))))
    twice = account_history(repeated)
    cols = ["AccountID", "AccountNumber", "AllowedOverdraft", "valid_from", "valid_to", "is_current"]
    assert rows(once, cols) == rows(twice, cols)
    assert once.where("is_current").count() == once.select("AccountID").distinct().count()
    mirror = account_mirror(states, last)
    latest_ids = {r.ID for r in states.where(F.col("state_date") == last).select("ID").collect()}
    for r in mirror.collect():
        assert r.closed == (r.ID not in latest_ids)


def _arrivals():
    """Golden transactions arriving on several days; some pairs get later rows."""
    base = golden.ledger_rows()
    late = [(11, 100, dt.date(2020, 1, 5), Decimal("5.00"), 2, 5, dt.datetime(2020, 1, 20, 8, 0)),
            (12, 101, dt.date(2020, 3, 1), Decimal("-1.00"), 1, 6, dt.datetime(2020, 3, 9, 8, 0)),
            (13, 100, dt.date(2020, 3, 15), Decimal("7.00"), 2, 5, dt.datetime(2020, 3, 16, 6, 0))]
    return base + late


def test_daily_replay_matches_a_load_per_arrival_day(spark, tmp_path):
    bank = golden.write_source(spark, str(tmp_path / "bank"), account_details=_arrivals())
    src = Source(spark, bank)
    dims = dimensions.build_dimensions(src, check=False)
    one_pass = daily.replayed_fact(src.ledger, src, dims)
    fact = spark.createDataFrame([], FACT_ACCOUNT_DETAILS.schema)
    days = sorted({r[0] for r in src.ledger.select(utc_date(F.col("RecordedAt"))).distinct().collect()})
    for day in days:
        arrived = src.ledger.where(utc_date(F.col("RecordedAt")) <= F.lit(day))
        new = incremental_fact_rows(arrived, src.account, src.customer, src.currency, src.employee,
                                    src.location_table, src.location_type, dims, fact)
        top = fact.agg(F.max("AccountDetailsKey")).collect()[0][0] or 0
        fact = spark.createDataFrame(fact.unionByName(number_incremental_rows(new, top)).collect(),
                                     FACT_ACCOUNT_DETAILS.schema)
    assert rows(one_pass) == rows(fact)
