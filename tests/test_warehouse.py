"""Warehouse jobs on the hand-worked bank, and their properties on generated tables."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontora.operators.checks import ConstraintViolation
from kontora.plans import dimensions, warehouse
from kontora.plans.changes import merge_account_dimension, merge_into_stored_dimension
from kontora.plans.dimensions import account_dimension, date_dimension
from kontora.plans.facts import incremental_fact_rows
from kontora.sources.reader import Source
from kontora.sources.schemas import DIM_ACCOUNT, FACT_ACCOUNT_DETAILS, SOURCE_SCHEMAS, WAREHOUSE_TABLES
from tests import golden
from tests.conftest import sf_dir

M = Decimal
MEASURES = ["AccountKey", "EmployeeKey", "DateKey", "CurrentBalance", "InflowTransactionsQuantity",
            "InflowAmount", "OutflowTransactionsQuantity", "OutflowAmount",
            "OutflowTransactionsQuantityATM", "OutflowAmountATM"]

G2 = [
    (1, 1, dt.date(2020, 1, 31), M("1020.00"), 2, M("1200.00"), 3, M("-230.00"), 2, M("-200.00")),
    (1, 1, dt.date(2020, 3, 31), M("1000.00"), 0, M("0.00"), 1, M("-20.00"), 0, M("0.00")),
    (2, 2, dt.date(2020, 2, 29), None, 0, M("0.00"), 0, M("0.00"), 0, M("0.00")),
    (2, 2, dt.date(2020, 3, 31), M("-40.00"), 0, M("0.00"), 1, M("-40.00"), 1, M("-40.00")),
]

G3 = [
    (1, 1, dt.date(2020, 1, 5), M("1000.00"), 1, M("1000.00"), 0, M("0.00"), 0, M("0.00")),
    (1, 1, dt.date(2020, 1, 10), M("870.00"), 0, M("0.00"), 2, M("-200.00"), 2, M("-200.00")),
    (1, 2, dt.date(2020, 1, 10), M("870.00"), 0, M("0.00"), 1, M("-30.00"), 0, M("0.00")),
    (1, 1, dt.date(2020, 1, 31), M("1070.00"), 1, M("200.00"), 0, M("0.00"), 0, M("0.00")),
    (1, 1, dt.date(2020, 3, 15), M("1070.00"), 0, M("0.00"), 0, M("0.00"), 0, M("0.00")),
    (2, 2, dt.date(2020, 2, 29), None, 0, M("0.00"), 0, M("0.00"), 0, M("0.00")),
    (2, 2, dt.date(2020, 3, 1), M("-40.00"), 0, M("0.00"), 1, M("-40.00"), 1, M("-40.00")),
]


def rows(df, cols=MEASURES):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def bank(spark, tmp_path):
    return golden.write_source(spark, str(tmp_path / "bank"))


def test_calendar_matches_hand_checked_days(spark):
    cal = date_dimension(spark)
    assert cal.count() == 10958
    assert cal.where("IsWeekend").count() == 3132
    assert [r.DateKey for r in cal.where("WeekOfYear = 54").orderBy("DateKey").collect()] == [
        dt.date(2000, 12, 31), dt.date(2028, 12, 31)]
    picked = {r.DateKey: r for r in cal.where(F.col("DateKey").isin(
        dt.date(2000, 1, 1), dt.date(2000, 2, 29), dt.date(2021, 1, 3), dt.date(2029, 12, 31))).collect()}
    want = {
        dt.date(2000, 1, 1): ("st", 7, 1, 1, 1, 52, "Jan2000"),
        dt.date(2000, 2, 29): ("th", 3, 5, 5, 10, 9, "Feb2000"),
        dt.date(2021, 1, 3): ("rd", 1, 1, 2, 2, 53, "Jan2021"),
        dt.date(2029, 12, 31): ("st", 2, 5, 6, 53, 1, "Dec2029"),
    }
    for day, expected in want.items():
        r = picked[day]
        assert (r.DaySuffix, r.Weekday, r.DOWInMonth, r.WeekOfMonth, r.WeekOfYear, r.ISOWeekOfYear,
                r.MonthYear) == expected


def test_calendar_agrees_with_python_datetime(spark):
    cal = date_dimension(spark).collect()
    for r in cal:
        d = r.DateKey
        assert r.Day == d.day and r.DayOfYear == d.timetuple().tm_yday
        assert r.Weekday == d.isoweekday() % 7 + 1
        assert r.ISOWeekOfYear == d.isocalendar()[1]
        assert r.WeekDayName == d.strftime("%A") and r.MonthName == d.strftime("%B")
        jan1 = dt.date(d.year, 1, 1)
        assert r.WeekOfYear == (d.timetuple().tm_yday + jan1.isoweekday() % 7 - 1) // 7 + 1
        assert r.MMYYYY == d.strftime("%m%Y") and r.LastDayOfYear == dt.date(d.year, 12, 31)


def test_monthly_snapshot_golden(spark, bank):
    fact = warehouse.fact_monthly_snapshot(spark, bank)
    assert rows(fact) == sorted(G2)
    assert rows(fact, ["CustomerKey", "CurrencyKey", "AccountKey"]) == [(1, 1, 1), (1, 1, 1), (2, 2, 2), (2, 2, 2)]
    assert sorted(r[0] for r in fact.select("AccountDetailsKey").collect()) == [1, 2, 3, 4]


def test_monthly_snapshot_fails_on_missing_customer(spark, tmp_path):
    accounts = [golden.ACCOUNT[0], (101, "A-101", None, 12, 2, 6), golden.ACCOUNT[2]]
    bank = golden.write_source(spark, str(tmp_path / "bank"), bank_account=accounts)
    with pytest.raises(ConstraintViolation):
        warehouse.fact_monthly_snapshot(spark, bank)


def test_incremental_fact_after_monthly_snapshot(spark, bank):
    src = Source(spark, bank)
    dims = dimensions.build_dimensions(src)
    monthly = warehouse.fact_monthly_snapshot(spark, bank)
    added = incremental_fact_rows(src.ledger, src.account, src.customer, src.currency, src.employee,
                                  src.location_table, src.location_type, dims, monthly)
    got = rows(added, ["DateKey", "CurrentBalance"])
    assert len(got) == 5
    assert (dt.date(2020, 3, 15), M("870.00")) in got
    assert all(d not in (dt.date(2020, 1, 31), dt.date(2020, 2, 29)) for d, _ in got)


def test_incremental_fact_repeats_per_account_version(spark, bank):
    src = Source(spark, bank)
    dims = dimensions.build_dimensions(src)
    extra = spark.createDataFrame([(4, 100, "A-100", Decimal("700"))], dims["dimension.Account"].schema)
    dims["dimension.Account"] = dims["dimension.Account"].unionByName(extra)
    empty = spark.createDataFrame([], FACT_ACCOUNT_DETAILS.schema)
    added = incremental_fact_rows(src.ledger, src.account, src.customer, src.currency, src.employee,
                                  src.location_table, src.location_type, dims, empty)
    assert added.count() == 12
    doubled = {r.DateKey: r.CurrentBalance for r in added.where("AccountKey = 4").collect()}
    assert doubled[dt.date(2020, 1, 5)] == M("2000.00")


def test_account_dimension_merge_golden(spark):
    schema = SOURCE_SCHEMAS["bank_account"]
    dim = account_dimension(spark.createDataFrame(golden.ACCOUNT, schema))
    source = spark.createDataFrame([
        (100, "A-100X", M("800"), 10, 1, 5), (101, "A-101", M("300"), 11, 2, 6),
        (102, None, M("0"), 10, 2, 5), (103, "A-103", M("50"), 10, 1, 5)], schema)
    once = merge_account_dimension(dim, source)
    assert sorted(tuple(r) for r in once.collect()) == [
        (1, 100, "A-100X", M("500.000")), (2, 101, "A-101", None), (3, 102, "A-102", M("0.000")),
        (4, 103, "A-103", M("50.000")), (5, 100, "A-100X", M("800.000"))]
    twice = merge_account_dimension(once, source)
    assert twice.count() == 6
    higher = source.withColumn("AllowedOverdraft", F.when(F.col("ID") == 100, F.lit(M("900")).cast("decimal(10,3)"))
                               .otherwise(F.col("AllowedOverdraft")))
    assert merge_account_dimension(twice, higher).count() == 9


def test_merging_one_account_rewrites_one_folder(spark, bank, tmp_path):
    store = warehouse.initial_build(spark, bank, str(tmp_path / "w"))
    before = {name.rsplit("/", 2)[1] for name in store.read(DIM_ACCOUNT.name).inputFiles()}
    assert len(before) > 1
    source = Source(spark, bank).account
    with store.transaction() as tx:
        merge_into_stored_dimension(tx, source.withColumn("AccountNumber", F.when(F.col("ID") == 101, "new").otherwise(F.col("AccountNumber"))))
    first, second = store.segments(DIM_ACCOUNT.name)
    assert len({name.rsplit("/", 2)[1] for name in store.read(DIM_ACCOUNT.name).inputFiles() if second in name}) == 1
    assert {r.AccountID: r.AccountNumber for r in store.read(DIM_ACCOUNT.name).collect()} == {100: "A-100", 101: "new", 102: "A-102"}


def test_initial_build_counts_and_rerun(spark, bank):
    first = {r.table_name: r.row_count for r in warehouse.warehouse_initial_build(spark, bank).collect()}
    assert first == {"dimension.Date": 10958, "dimension.Currency": 2, "dimension.Employee": 2,
                     "dimension.Customer": 2, "dimension.Account": 3, "fact.AccountDetails": 4}
    again = {r.table_name: r.row_count for r in warehouse.warehouse_initial_build(spark, bank).collect()}
    assert again == first
    report = warehouse.warehouse_constraint_check(spark, bank)
    assert report.count() == 23 and report.where("violations > 0").count() == 0


def test_failed_build_leaves_published_tables(spark, tmp_path):
    bank = golden.write_source(spark, str(tmp_path / "bank"))
    store = warehouse.initial_build(spark, bank)
    before = store.catalog()
    too_long = [(100, "A" * 25, M("500"), 10, 1, 5)] + golden.ACCOUNT[1:]
    golden.write_source(spark, bank, bank_account=too_long)
    with pytest.raises(ConstraintViolation):
        warehouse.initial_build(spark, bank)
    assert store.catalog() == before


def test_keys_do_not_depend_on_partitioning(spark):
    accounts = Source(spark, sf_dir("sf0.01")).account
    a = {r.AccountID: r.AccountKey for r in account_dimension(accounts.repartition(1)).collect()}
    b = {r.AccountID: r.AccountKey for r in account_dimension(accounts.repartition(13)).collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_refresh_on_generated_tables(spark):
    out = {r.table_name: (r.rows_before, r.rows_after)
           for r in warehouse.warehouse_incremental_refresh(spark, sf_dir("sf0.001")).collect()}
    dim_before, dim_after = out["dimension.Account"]
    fact_before, fact_after = out["fact.AccountDetails"]
    assert dim_after > dim_before and fact_after > fact_before


def test_incremental_load_reads_only_the_years_of_its_ledger(spark, sf0001, tmp_path, monkeypatch):
    store = warehouse.initial_build(spark, sf0001, str(tmp_path / "w"))
    before = store.read(FACT_ACCOUNT_DETAILS.name).count()
    full = Source(spark, sf0001)
    ledger = full.ledger.where("year(TransactionDate) IN (2021, 2023)")
    source = Source(spark, sf0001, tables={"account_details": ledger})
    dims = {spec.name: store.read(spec.name) for spec in WAREHOUSE_TABLES[:-1]}
    seen = []
    rows_of = warehouse.incremental_fact_rows

    def watched(*args):
        seen.append(args[8])
        return rows_of(*args)

    monkeypatch.setattr(warehouse, "incremental_fact_rows", watched)
    added = warehouse.load_incremental_fact(spark, source, store, dims)
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[_part#\d+ IN \(2021,2023\)\]", plan), plan
    fact = store.read(FACT_ACCOUNT_DETAILS.name)
    assert added > 0 and fact.count() == before + added
    assert fact.agg({"AccountDetailsKey": "max"}).first()[0] == before + added
    assert warehouse.load_incremental_fact(spark, source, store, dims) == 0  # all pairs are loaded now
