"""The scheduled refresh: every run against tables built from scratch, repeated runs and rejected ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kontora.operators.checks import ConstraintViolation
from kontora.plans import load_control, statements, warehouse
from kontora.plans.daily import SNAPSHOT_COLUMNS, daily_measures
from kontora.sources.schemas import FACT_ACCOUNT_DETAILS
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

STATES = [dt.date(2024, 12, 31), dt.date(2025, 1, 6), dt.date(2025, 2, 3)]
VERSION = ["AccountID", "valid_from", "AccountNumber", "AllowedOverdraft", "valid_to", "is_current"]


def keyed(df, columns):
    return {tuple(row)[:2]: tuple(row)[2:] for row in df.select(*columns).collect()}


def test_a_damaged_fact_fails_the_reconciliation_and_leaves_the_report(spark, tmp_path):
    store = warehouse.initial_build(spark, sf_dir("sf0.001"), str(tmp_path / "w"))
    fact = store.read(FACT_ACCOUNT_DETAILS.name)
    assert warehouse.reconcile(store).where("not ok").count() == 0
    row = fact.where("CurrentBalance is not null").groupBy("AccountKey").agg(F.max("DateKey").alias("d"), F.count("*").alias("n")
                                                                             ).where("n > 2").first()
    off = (F.col("AccountKey") == row.AccountKey) & (F.col("DateKey") == F.lit(row.d))
    with store.transaction() as tx:
        tx.replace(FACT_ACCOUNT_DETAILS.name, fact.withColumn(
            "CurrentBalance", F.when(off, F.col("CurrentBalance") + 1).otherwise(F.col("CurrentBalance")).cast("decimal(18,2)")))
    with pytest.raises(ConstraintViolation):
        warehouse.reconcile(store)
    assert store.read(warehouse.RECONCILIATION).where("not ok").count() == 1


def test_a_fact_with_an_unknown_key_is_rejected(spark, tmp_path):
    store = warehouse.initial_build(spark, sf_dir("sf0.001"), str(tmp_path / "w"))
    dims = {spec.name: store.read(spec.name) for spec in warehouse.WAREHOUSE_TABLES[:-1]}
    fact = store.read(FACT_ACCOUNT_DETAILS.name)
    warehouse.fact_check(dims)(fact)
    with pytest.raises(ConstraintViolation, match="EmployeeKey: 1$"):
        warehouse.fact_check(dims)(fact.withColumn(
            "EmployeeKey", F.when(F.col("AccountDetailsKey") == 1, 10**8).otherwise(F.col("EmployeeKey"))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statements_match_reference(spark, scale):
    assert_same(statements.account_statements(spark, sf_dir(scale)), duck(sf_dir(scale)), statements.ACCOUNT_STATEMENTS_SQL)


def test_control_totals_match_reference_and_notice_a_difference(spark):
    totals = load_control.fact_load_control_totals(spark, sf_dir("sf0.001"))
    assert_same(totals, duck(sf_dir("sf0.001")), load_control.FACT_LOAD_CONTROL_TOTALS_SQL)
    fact = spark.createDataFrame([(dt.date(2024, 5, 2), 1, 0)], "DateKey date, InflowAmount int, OutflowAmount int").select(
        "DateKey", *[F.col(c).cast("decimal(18,2)") for c in ("InflowAmount", "OutflowAmount")])
    assert load_control.differing_months(totals.limit(0), fact).count() == 1


def test_report_table_matches_reference(spark):
    assert_same(warehouse.monthly_fact_report_table(spark, sf_dir("sf0.001")), duck(sf_dir("sf0.001")),
                warehouse.MONTHLY_FACT_REPORT_TABLE_SQL)
