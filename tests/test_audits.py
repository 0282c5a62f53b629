"""Audits and the ledger ingest against reference SQL, plus the outlier report."""

import pytest
from pyspark.sql import functions as F

from kontora.plans import audits as A
from kontora.plans import reports as R
from tests.conftest import sf_dir
from tests.oracle import assert_same, duck

CASES = {
    "ledger_quality_profile": (A.ledger_quality_profile, A.LEDGER_QUALITY_PROFILE_SQL,
                               "month_start total_rows distinct_ids repeated_rows null_amounts zero_amounts "
                               "null_locations unknown_locations null_employees unknown_accounts"),
    "late_transaction_report": (A.late_transaction_report, A.LATE_TRANSACTION_REPORT_SQL,
                                "month_start late_rows late_amount accounts_affected max_days_late"),
    "source_reference_audit": (A.source_reference_audit, A.SOURCE_REFERENCE_AUDIT_SQL,
                               "table_name column_name rows_checked null_count orphan_count"),
    "duplicate_keys": (A.duplicate_keys, A.DUPLICATE_KEYS_SQL, "table_name key_value occurrences"),
    "column_violations": (A.column_violations, A.COLUMN_VIOLATIONS_SQL,
                          "table_name column_name rule violations"),
    "ledger_ingest_quarantine": (A.ledger_ingest_quarantine, A.LEDGER_INGEST_QUARANTINE_SQL,
                                 "ID AccountId TransactionDate Amount LocationId EmployeeId RecordedAt reason"),
    "unusual_transactions": (R.unusual_transactions, R.UNUSUAL_TRANSACTIONS_SQL,
                             "ID AccountId TransactionDate Amount median mad"),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_audit_matches_reference_sql(spark, name, scale):
    fn, sql, columns = CASES[name]
    location = sf_dir(scale)
    assert_same(fn(spark, location), duck(location), sql, columns.split())


def test_ingest_rerun_replaces_tables(spark):
    location = sf_dir("odd")
    first = A.ledger_ingest_quarantine(spark, location)
    second = A.ledger_ingest_quarantine(spark, location)
    assert first.count() == second.count() == second.select("ID").distinct().count()


def test_ingest_rejects_a_mismatched_schema(spark, tmp_path):
    from kontora.sources.reader import SchemaMismatch, read_source

    bad = tmp_path / "src"
    ledger = spark.read.parquet(f"{sf_dir('sf0.001')}/account_details.parquet")
    ledger.withColumn("Amount", F.col("Amount").cast("double")).write.parquet(
        str(bad / "account_details.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(bad), "account_details", verify=True)
