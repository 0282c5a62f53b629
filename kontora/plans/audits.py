"""Data-quality audits of the source tables and the ledger ingest with quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.dates import month_start, utc_date
from kontora.operators.checks import rule_counts
from kontora.runtime import default_warehouse, stage
from kontora.sources.reader import Source, read_source
from kontora.sources.schemas import LEDGER_COLUMNS, MONEY_TOTAL
from kontora.sources.store import TableStore

# ---- ledger quality per month -------------------------------------------------------------

LEDGER_QUALITY_PROFILE_SQL = """
WITH r AS (SELECT ID, count(*) AS copies, any_value(AccountId) AS AccountId,
             any_value(TransactionDate) AS TransactionDate, any_value(Amount) AS Amount,
             any_value(LocationId) AS LocationId, any_value(EmployeeId) AS EmployeeId
           FROM account_details GROUP BY ID),
known AS (SELECT ID FROM bank_account UNION SELECT ID FROM account_extract)
SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start,
  CAST(sum(copies) AS BIGINT) AS total_rows, count(*) AS distinct_ids,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
  count(*) FILTER (WHERE Amount IS NULL) AS null_amounts,
  count(*) FILTER (WHERE Amount = 0) AS zero_amounts,
  count(*) FILTER (WHERE LocationId IS NULL) AS null_locations,
  count(*) FILTER (WHERE LocationId IS NOT NULL
                   AND LocationId NOT IN (SELECT ID FROM bank_location)) AS unknown_locations,
  count(*) FILTER (WHERE EmployeeId IS NULL) AS null_employees,
  count(*) FILTER (WHERE AccountId NOT IN (SELECT ID FROM known)) AS unknown_accounts
FROM r GROUP BY 1
"""


def ledger_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly data-quality profile of the raw ledger.

    The ledger is collapsed by ID once, which also counts the copies. Its rows are then
    counted by month and account and by month and location, so that one join, with one
    row per month and referenced id, tells which ids are unknown.
    """
    src = Source(spark, source_dir)
    per_id = src.ledger.groupBy("ID").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(name).alias(name) for name in ("AccountId", "TransactionDate", "Amount", "LocationId", "EmployeeId")])
    rows = per_id.select("*", month_start(F.col("TransactionDate")).alias("month_start"), F.col("AccountId").alias("account"),
                         F.col("LocationId").alias("location"))
    counted = {"total_rows": F.sum("copies"), "distinct_ids": F.count(F.lit(1)),
               "null_amounts": F.count_if(F.col("Amount").isNull()), "zero_amounts": F.count_if(F.col("Amount") == 0),
               "null_locations": F.count_if(F.col("LocationId").isNull()),
               "null_employees": F.count_if(F.col("EmployeeId").isNull())}
    month, account, location = F.col("month_start"), F.col("account"), F.col("location")
    grouped = rows.groupingSets([[month, account], [month, location]], month, account, location).agg(
        F.grouping("account").alias("by_location"), *[value.alias(name) for name, value in counted.items()])
    known = (src.account.select("ID").unionByName(src.extract.select("ID")).withColumn("by_location", F.lit(0))
             .unionByName(src.location_table.select("ID", F.lit(1).alias("by_location")))
             .select(F.col("ID").alias("id"), F.col("by_location").cast("byte"), F.lit(True).alias("known")).distinct())
    flagged = grouped.withColumn("id", F.coalesce("account", "location")).join(known, ["id", "by_location"], "left")
    unknown = F.col("id").isNotNull() & F.col("known").isNull()

    def total(name: str, condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0)).cast("bigint")

    by_account = F.col("by_location") == 0
    return flagged.groupBy("month_start").agg(
        *[total(name, by_account).alias(name) for name in counted],
        total("distinct_ids", unknown & ~by_account).alias("unknown_locations"),
        total("distinct_ids", unknown & by_account).alias("unknown_accounts")).select(
        "month_start", "total_rows", "distinct_ids", (F.col("total_rows") - F.col("distinct_ids")).alias("repeated_rows"),
        "null_amounts", "zero_amounts", "null_locations", "unknown_locations", "null_employees", "unknown_accounts")


# ---- late arrivals ------------------------------------------------------------------------

LATE_TRANSACTION_REPORT_SQL = """
WITH l AS (SELECT DISTINCT * FROM account_details),
x AS (SELECT *, CAST(DATE '1970-01-01' + CAST(floor(epoch(RecordedAt) / 86400) AS INTEGER) AS DATE) AS rd
      FROM l)
SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start, count(*) AS late_rows,
  CAST(coalesce(sum(Amount), 0) AS DECIMAL(28,2)) AS late_amount,
  count(DISTINCT AccountId) AS accounts_affected,
  CAST(max(datediff('day', last_day(TransactionDate), rd)) AS INTEGER) AS max_days_late
FROM x WHERE rd > last_day(TransactionDate)
GROUP BY 1
"""


def late_transaction_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, ledger rows recorded after the month had closed (UTC dates)."""
    src = Source(spark, source_dir)
    days = F.datediff(utc_date(F.col("RecordedAt")), F.last_day("TransactionDate"))
    # Repeated deliveries are equal in every column, so the filter may come before they collapse.
    late = src.ledger.where(days > 0).dropDuplicates(["ID"]).withColumn("_days", days)
    per_account = late.groupBy(month_start(F.col("TransactionDate")).alias("month_start"), "AccountId").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Amount").alias("_amt"), F.max("_days").alias("_days"))
    return per_account.groupBy("month_start").agg(
        F.sum("_n").cast("bigint").alias("late_rows"),
        F.coalesce(F.sum("_amt"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("late_amount"),
        F.count(F.lit(1)).alias("accounts_affected"),
        F.max("_days").cast("int").alias("max_days_late"))


# ---- referential integrity ----------------------------------------------------------------

# (table, column, parent table) for every foreign-key column of the source tables.
REFERENCES = [
    ("bank_customer", "CityId", "bank_city"),
    ("bank_employee", "CityId", "bank_city"),
    ("bank_location", "CityId", "bank_city"),
    ("bank_location", "LocationTypeId", "location_type"),
    ("bank_account", "CustomerId", "bank_customer"),
    ("bank_account", "CurrencyId", "bank_currency"),
    ("bank_account", "EmployeeId", "bank_employee"),
    ("account_details", "AccountId", "bank_account"),
    ("account_details", "LocationId", "bank_location"),
    ("account_details", "EmployeeId", "bank_employee"),
]

SOURCE_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows_checked, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT ID FROM {p})) AS orphan_count "
    f"FROM {t}" for t, c, p in REFERENCES)


def reference_counts(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Rows, NULLs and orphans of one reference column.

    Values are counted per referenced id first, so the anti-join meets one row
    per id whatever the number of rows pointing at it.
    """
    per_value = child.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col("ID").alias("_pid")).dropDuplicates()
    flagged = per_value.join(parents, F.col(column) == F.col("_pid"), "left")
    return flagged.agg(
        F.sum("_n").cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col(column).isNotNull() & F.col("_pid").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("orphan_count"))


def source_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each foreign-key column of the source: rows checked, NULLs and orphans."""
    parts = []
    for table, column, parent in REFERENCES:
        counts = reference_counts(read_source(spark, source_dir, table), column,
                                  read_source(spark, source_dir, parent))
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                   "rows_checked", "null_count", "orphan_count"))
    return reduce(DataFrame.unionByName, parts)


# ---- repeated keys ------------------------------------------------------------------------

KEYED_TABLES = ["bank_city", "bank_currency", "location_type", "bank_location", "bank_employee",
                "bank_customer", "bank_account", "account_details"]

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, CAST(ID AS VARCHAR) AS key_value, count(*) AS occurrences "
     f"FROM {t} GROUP BY ID HAVING count(*) > 1" for t in KEYED_TABLES]
    + ["SELECT 'account_extract' AS table_name, CAST(ID AS VARCHAR) || '|' || strftime(ExtractDate, '%Y-%m-%d') "
       "AS key_value, count(*) AS occurrences FROM account_extract GROUP BY ID, ExtractDate HAVING count(*) > 1"])


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one row in tables whose key should identify one row."""
    parts = []
    for table in KEYED_TABLES:
        counted = (read_source(spark, source_dir, table).groupBy("ID")
                   .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    F.col("ID").cast("string").alias("key_value"), "occurrences"))
    extract = (read_source(spark, source_dir, "account_extract").groupBy("ID", "ExtractDate")
               .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
    parts.append(extract.select(
        F.lit("account_extract").alias("table_name"),
        F.concat(F.col("ID").cast("string"), F.lit("|"), F.date_format("ExtractDate", "yyyy-MM-dd")).alias("key_value"),
        "occurrences"))
    return reduce(DataFrame.unionByName, parts)


# ---- column rules -------------------------------------------------------------------------

# Warehouse NOT NULL and width rules applied to the source columns that feed them.
SOURCE_COLUMN_RULES = {
    "bank_customer": (["FirstName", "LastName", "isActive"],
                      {"FirstName": 100, "LastName": 100, "Gender": 1, "NationalIDNumber": 15, "PhoneNumber": 20}),
    "bank_employee": (["FirstName", "LastName"],
                      {"FirstName": 100, "LastName": 100, "NationalIDNumber": 15, "JobTitle": 50,
                       "MaritalStatus": 1, "Gender": 1}),
    "bank_city": ([], {"CityName": 100, "Region": 100, "EastWest": 1}),
    "bank_currency": ([], {"Code": 5, "Name": 100, "ShortName": 20, "CountryName": 100}),
    "bank_account": ([], {"AccountNumber": 20}),
}

COLUMN_VIOLATIONS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'null' AS rule, count(*) AS violations "
     f"FROM {t} WHERE {c} IS NULL" for t, (req, _) in SOURCE_COLUMN_RULES.items() for c in req]
    + [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'too_long' AS rule, count(*) AS violations "
       f"FROM {t} WHERE length({c}) > {w}" for t, (_, widths) in SOURCE_COLUMN_RULES.items()
       for c, w in widths.items()]) + "\n) WHERE violations > 0"


def column_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values that would break the warehouse's NOT NULL and width rules."""
    parts = []
    for table, (required, widths) in SOURCE_COLUMN_RULES.items():
        counts = rule_counts(read_source(spark, source_dir, table), required, widths)
        parts.append(counts.select(F.lit(table).alias("table_name"), "column_name", "rule",
                                   F.col("violations").cast("bigint")))
    return reduce(DataFrame.unionByName, parts).where(F.col("violations") > 0)


# ---- ledger ingest with quarantine --------------------------------------------------------

CLEAN_LEDGER = "ledger.Transactions"
QUARANTINE = "ledger.Quarantine"

LEDGER_INGEST_QUARANTINE_SQL = """
WITH l AS (SELECT DISTINCT * FROM account_details),
known AS (SELECT ID FROM bank_account UNION SELECT ID FROM account_extract)
SELECT l.*, CASE
    WHEN l.AccountId NOT IN (SELECT ID FROM known) THEN 'unknown_account'
    WHEN l.Amount IS NULL THEN 'null_amount'
    WHEN l.TransactionDate > CAST(DATE '1970-01-01' + CAST(floor(epoch(l.RecordedAt) / 86400) AS INTEGER) AS DATE)
      THEN 'future_date'
  END AS reason
FROM l
"""


def validate_ledger(ledger: DataFrame, known_accounts: DataFrame) -> DataFrame:
    """One row per transaction ID with ``reason``: NULL when clean, else the first failed rule."""
    rows = ledger.dropDuplicates(["ID"])
    known = known_accounts.select(F.col("ID").alias("AccountId"), F.lit(True).alias("_known")).dropDuplicates(
        ["AccountId"])
    flagged = rows.join(known, "AccountId", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_account"))
              .when(F.col("Amount").isNull(), F.lit("null_amount"))
              .when(F.col("TransactionDate") > utc_date(F.col("RecordedAt")), F.lit("future_date")))
    return flagged.select(*LEDGER_COLUMNS, reason.alias("reason"))


def ingest_ledger(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Read the raw ledger by its declared schema (failing on a mismatch), collapse
    repeated deliveries, and publish clean rows and quarantined rows together.
    A rerun replaces both tables."""
    src = Source(spark, source_dir)
    raw = read_source(spark, source_dir, "account_details", verify=True)
    known = src.account.select("ID").unionByName(src.extract.select("ID"))
    checked = stage(validate_ledger(raw, known))
    with store.transaction() as tx:
        tx.replace(CLEAN_LEDGER, checked.where(F.col("reason").isNull()).drop("reason"))
        tx.replace(QUARANTINE, checked.where(F.col("reason").isNotNull()))
    return checked


def ledger_ingest_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the ledger; return the clean and quarantined rows, read back, with their reason."""
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/ingest")
    ingest_ledger(spark, source_dir, store)
    clean = store.read(CLEAN_LEDGER).withColumn("reason", F.lit(None).cast("string"))
    return clean.unionByName(store.read(QUARANTINE))
