"""Warehouse jobs: the initial build, the incremental refresh and their checks.

All tables of one job are published in a single catalog commit, so a failed
check leaves the previously published tables untouched, and a job never
overwrites a folder that its own plan reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.dates import DEFAULT_START_YEAR, DEFAULT_YEARS, calendar_bounds
from kontora.functions.flows import FACT_MEASURE_COLUMNS
from kontora.operators.checks import ConstraintViolation, any_of, too_long, unknown_references
from kontora.plans.dimensions import SPLIT, build_dimensions, by_rules, key_check
from kontora.plans.facts import (
    FACT_YEAR, empty_fact, fact_by_rules, fact_check, incremental_fact_rows, ledger_years, max_key, monthly_fact,
    number_incremental_rows,
)
from kontora.plans.changes import merge_into_stored_dimension
from kontora.runtime import default_warehouse, release_copies, stage
from kontora.sources.reader import Source
from kontora.sources.schemas import (
    DIM_ACCOUNT, DIM_DATE, FACT_ACCOUNT_DETAILS, FACT_FOREIGN_KEYS, WAREHOUSE_TABLES,
)
from kontora.sources.store import TableStore

DEFAULT_EXTRACT_DATE = "2025-01-06"
RECONCILIATION = "report.Reconciliation"
MONTHLY_REPORT = "report.MonthlyAccounts"
#: Published with the fact: its highest key, after which the next load goes on numbering.
LAST_FACT_KEY = "fact.AccountDetails.last_key"


def initial_build(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                  start_year: int = DEFAULT_START_YEAR, years: int = DEFAULT_YEARS) -> TableStore:
    """Create the typed tables and load calendar, dimensions and the monthly fact.

    Every table is replaced; the six new tables become visible together only
    after all loads and checks succeed.
    """
    store = TableStore(spark, warehouse_dir or default_warehouse(spark, source_dir))
    store.create_tables(WAREHOUSE_TABLES)
    src = Source(spark, source_dir)
    start, end = calendar_bounds(start_year, years)
    with release_copies(spark), store.transaction() as tx:
        dims = build_dimensions(src, start_year, years, check=False)
        for spec in WAREHOUSE_TABLES[:-1]:
            tx.replace(spec.name, by_rules(dims[spec.name], spec), check=key_check(spec), split_by=SPLIT.get(spec.name))
        written = {spec.name: tx.read(spec.name) for spec in WAREHOUSE_TABLES[:-1]}
        tx.replace(FACT_ACCOUNT_DETAILS.name, fact_by_rules(monthly_fact(src, written, start, end)),
                   sort_within=["AccountKey", "DateKey"], check=fact_check(written), split_by=FACT_YEAR)
        tx.set_property(LAST_FACT_KEY, str(tx.checked[FACT_ACCOUNT_DETAILS.name] or 0))
    return store


def append_incremental_facts(tx, source: Source, account: DataFrame, dims: dict[str, DataFrame]) -> int:
    """Append fact rows for the (account, date) pairs that the fact doesn't hold yet; return their number.

    Only the years that the ledger has rows in are read from the stored fact.
    """
    start, end = _calendar_range(dims[DIM_DATE.name])
    loaded = tx.read(FACT_ACCOUNT_DETAILS.name, parts=ledger_years(source.ledger, start, end))
    rows = incremental_fact_rows(source.ledger, account, source.customer, source.currency, source.employee,
                                 source.location_table, source.location_type, dims, loaded, start, end)
    last = tx.properties.get(LAST_FACT_KEY)
    last = int(last) if last else max_key(tx.read(FACT_ACCOUNT_DETAILS.name), "AccountDetailsKey")
    tx.append(FACT_ACCOUNT_DETAILS.name, fact_by_rules(number_incremental_rows(rows, last)),
              sort_within=["AccountKey", "DateKey"], check=fact_check(dims))
    highest = tx.checked[FACT_ACCOUNT_DETAILS.name] or last
    tx.set_property(LAST_FACT_KEY, str(highest))
    return highest - last  # keys have no gaps


def warehouse_initial_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema and report each table's row count after the build.

    The report is one query over the published tables (row counts come from
    Parquet footers), evaluated when it is read.
    """
    store = initial_build(spark, source_dir)
    counts = [store.read(spec.name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(spec.name).alias("table_name"), "row_count") for spec in WAREHOUSE_TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def incremental_refresh(spark: SparkSession, source_dir: str, store: TableStore,
                        extract_date: str = DEFAULT_EXTRACT_DATE) -> list[tuple[str, int, int]]:
    """Refresh the account dimension and append daily facts from one account extract.

    The extract becomes the source account table. It is staged once, so the
    dimension merge and the fact load see the same rows. Both tables are
    published in one commit.
    """
    with release_copies(spark):
        return _refresh(spark, Source(spark, source_dir), store, extract_date)


def _refresh(spark: SparkSession, src: Source, store: TableStore, extract_date: str) -> list[tuple[str, int, int]]:
    extract = stage(src.extract.where(F.col("ExtractDate") == F.lit(extract_date))
                    .drop("ExtractDate"))
    old_dim = store.read(DIM_ACCOUNT.name)
    dims = {spec.name: store.read(spec.name) for spec in WAREHOUSE_TABLES[:-1]}
    dim_before, fact_before = old_dim.count(), store.read(FACT_ACCOUNT_DETAILS.name).count()
    with store.transaction() as tx:
        merge_into_stored_dimension(tx, extract)
        dims[DIM_ACCOUNT.name] = tx.read(DIM_ACCOUNT.name)
        added = append_incremental_facts(tx, src, extract, dims)
        dim_after = dims[DIM_ACCOUNT.name].count()
    return [(DIM_ACCOUNT.name, dim_before, dim_after),
            (FACT_ACCOUNT_DETAILS.name, fact_before, fact_before + added)]


def _calendar_range(calendar: DataFrame):
    row = calendar.agg(F.min("DateKey"), F.max("DateKey")).collect()[0]
    return row[0], row[1]


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str,
                                  extract_date: str = DEFAULT_EXTRACT_DATE) -> DataFrame:
    """Build the warehouse, then refresh it from the extract; report rows before and after."""
    store = initial_build(spark, source_dir)
    rows = incremental_refresh(spark, source_dir, store, extract_date)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def fact_monthly_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly account fact, loaded into an emptied table together with the dimensions its keys point to."""
    return initial_build(spark, source_dir).read(FACT_ACCOUNT_DETAILS.name)


def load_incremental_fact(spark: SparkSession, source: Source, store: TableStore,
                          dims: dict[str, DataFrame]) -> int:
    """Append fact rows for unloaded (account, date) pairs; returns rows appended."""
    with store.transaction() as tx:
        return append_incremental_facts(tx, source, source.account, dims)


def incremental_fact_store(spark: SparkSession, source_dir: str) -> TableStore:
    """Run the incremental load into an emptied fact table, using freshly built dimensions."""
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/incremental")
    with store.transaction() as tx:
        tx.replace(FACT_ACCOUNT_DETAILS.name, empty_fact(spark), split_by=FACT_YEAR)
        tx.set_property(LAST_FACT_KEY, "0")
    src = Source(spark, source_dir)
    with release_copies(spark):
        dims = {name: stage(dim) for name, dim in build_dimensions(src, check=False).items()}
        load_incremental_fact(spark, src, store, dims)
    return store


def fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental daily fact: the rows that the load writes into an empty table."""
    return incremental_fact_store(spark, source_dir).read(FACT_ACCOUNT_DETAILS.name)


def fact_in_key_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, read the stored fact back and list it by AccountDetailsKey."""
    store = initial_build(spark, source_dir)
    return store.read(FACT_ACCOUNT_DETAILS.name).orderBy("AccountDetailsKey")


def constraint_report(store: TableStore) -> DataFrame:
    """Per table and rule, the number of violating rows (23 rows)."""
    spark = store.spark
    parts = []
    for spec in WAREHOUSE_TABLES:
        df = store.read(spec.name)
        key = spec.key
        keyed = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))),
                       F.lit(0)).cast("bigint").alias("primary_key"))
        nulls = any_of([F.col(c).isNull() for c in spec.required])
        longs = any_of([too_long(c, w) for c, w in spec.widths.items()])
        rows = df.agg(F.count(F.when(nulls, F.lit(1))).cast("bigint").alias("not_null"),
                      F.count(F.when(longs, F.lit(1))).cast("bigint").alias("width"))
        parts.append(keyed.crossJoin(rows).selectExpr(
            f"stack(3, '{spec.name}', 'primary_key', primary_key, '{spec.name}', 'not_null', "
            f"not_null, '{spec.name}', 'width', width) as (table_name, rule, violations)"))
    refs = {col: (store.read(spec.name), spec.key) for col, spec in FACT_FOREIGN_KEYS.items()}
    parts.append(unknown_references(store.read(FACT_ACCOUNT_DETAILS.name), refs).select(
        F.lit(FACT_ACCOUNT_DETAILS.name).alias("table_name"),
        F.concat(F.lit("foreign_key:"), "column_name").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, count violations per table and rule, fail if any is non-zero."""
    store = initial_build(spark, source_dir)
    report = stage(constraint_report(store))
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.table_name} {r.rule}: {r.violations}" for r in bad)
        raise ConstraintViolation(f"warehouse constraint check failed: {detail}")
    return report


def reconciliation(fact: DataFrame) -> DataFrame:
    """Per fact row: the balance implied by the previous row plus the month's flows.

    The first row of an account has no expectation. A NULL balance reads as 0.
    """
    w = Window.partitionBy("AccountKey").orderBy("DateKey")
    previous = F.lag("CurrentBalance").over(w)
    first = F.row_number().over(w) == 1
    expected = F.when(first, F.lit(None)).otherwise(
        F.coalesce(previous, F.lit(0)) + F.col("InflowAmount") + F.col("OutflowAmount")).cast("decimal(20,2)")
    return (fact.select("AccountKey", "DateKey", "CurrentBalance", "InflowAmount", "OutflowAmount")
            .withColumn("expected_balance", expected)
            .select("AccountKey", "DateKey", "expected_balance",
                    (F.col("expected_balance").isNull()
                     | (F.col("expected_balance") == F.coalesce(F.col("CurrentBalance"), F.lit(0)))).alias("ok")))


def reconcile(store: TableStore) -> DataFrame:
    """Check the stored fact's arithmetic row by row and publish the report; then fail if any row is off."""
    with store.transaction() as tx:
        tx.replace(RECONCILIATION, reconciliation(tx.read(FACT_ACCOUNT_DETAILS.name)))
    report = store.read(RECONCILIATION)
    if report.where(~F.col("ok")).limit(1).count():
        raise ConstraintViolation(
            f"monthly fact: a closing balance does not follow from the previous one, see {RECONCILIATION}")
    return report


def snapshot_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the monthly fact and reconcile it as stored."""
    return reconcile(initial_build(spark, source_dir))


def monthly_fact_report_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse and flatten its fact into one wide table for reporting tools.

    Each fact row gets the attributes of the five dimension rows that its keys point to.
    """
    store = initial_build(spark, source_dir)
    table = {spec.name.split(".")[1]: store.read(spec.name) for spec in WAREHOUSE_TABLES}
    wide = (table["AccountDetails"]
            .join(table["Account"].select("AccountKey", "AccountID", "AccountNumber"), "AccountKey")
            .join(table["Customer"].select("CustomerKey", "CustomerId", "isActive", "CityName", "Region"), "CustomerKey")
            .join(table["Currency"].select("CurrencyKey", F.col("Code").alias("CurrencyCode")), "CurrencyKey")
            .join(table["Employee"].select("EmployeeKey", "EmployeeID"), "EmployeeKey")
            .join(table["Date"].select("DateKey", "Year", "QuarterName", "MonthName"), "DateKey"))
    with store.transaction() as tx:
        tx.replace(MONTHLY_REPORT, wide.select(
            "AccountID", "AccountNumber", "CustomerId", "isActive", "CityName", "Region", "CurrencyCode", "EmployeeID",
            "DateKey", "Year", "QuarterName", "MonthName", "CurrentBalance", *FACT_MEASURE_COLUMNS))
    return store.read(MONTHLY_REPORT)


# ---- reference SQL (DuckDB dialect) --------------------------------------------------------

_FACT_CTES = """
WITH atm AS (SELECT loc.ID FROM bank_location loc JOIN location_type lt ON lt.ID = loc.LocationTypeId
             WHERE upper(rtrim(lt.Name)) = 'ATM'),
l AS (SELECT ad.*, coalesce(ad.LocationId IN (SELECT ID FROM atm), false) AS is_atm FROM account_details ad
      WHERE ad.AccountId IN (SELECT ID FROM bank_account)),
m AS (SELECT AccountId, last_day(TransactionDate) AS DateKey,
        count(*) FILTER (WHERE Amount > 0) AS ic, coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS ia,
        count(*) FILTER (WHERE Amount < 0) AS oc, coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS oa,
        count(*) FILTER (WHERE Amount < 0 AND is_atm) AS ac,
        coalesce(sum(Amount) FILTER (WHERE Amount < 0 AND is_atm), 0) AS aa
      FROM l WHERE TransactionDate BETWEEN DATE '2000-01-01' AND DATE '2029-12-31' GROUP BY 1, 2),
b AS (SELECT m.*, (SELECT sum(Amount) FROM l WHERE l.AccountId = m.AccountId AND l.TransactionDate <= m.DateKey)
        AS bal FROM m),
dcu AS (SELECT row_number() OVER (ORDER BY cu.ID) AS k, cu.ID FROM bank_customer cu
        JOIN bank_city c ON c.ID = cu.CityId),
dcr AS (SELECT row_number() OVER (ORDER BY ID, Code, Name) AS k, ID FROM bank_currency),
dem AS (SELECT row_number() OVER (ORDER BY e.ID) AS k, e.ID FROM bank_employee e JOIN bank_city c ON c.ID = e.CityId),
dac AS (SELECT row_number() OVER (ORDER BY ID, AccountNumber NULLS FIRST) AS k, ID FROM bank_account),
f AS (SELECT CAST(row_number() OVER (ORDER BY dac.k, b.DateKey) AS BIGINT) AS AccountDetailsKey,
        CAST(dcu.k AS INTEGER) AS CustomerKey, CAST(dcr.k AS INTEGER) AS CurrencyKey,
        CAST(dem.k AS INTEGER) AS EmployeeKey, CAST(dac.k AS INTEGER) AS AccountKey, b.DateKey,
        CAST(b.bal AS DECIMAL(18,2)) AS CurrentBalance, CAST(b.ic AS INTEGER) AS InflowTransactionsQuantity,
        CAST(b.ia AS DECIMAL(18,2)) AS InflowAmount, CAST(b.oc AS INTEGER) AS OutflowTransactionsQuantity,
        CAST(b.oa AS DECIMAL(18,2)) AS OutflowAmount, CAST(b.ac AS INTEGER) AS OutflowTransactionsQuantityATM,
        CAST(b.aa AS DECIMAL(18,2)) AS OutflowAmountATM
      FROM b JOIN bank_account a ON a.ID = b.AccountId
      LEFT JOIN dcu ON dcu.ID = a.CustomerId LEFT JOIN dcr ON dcr.ID = a.CurrencyId
      LEFT JOIN dem ON dem.ID = a.EmployeeId LEFT JOIN dac ON dac.ID = a.ID)
"""

FACT_MONTHLY_SNAPSHOT_SQL = _FACT_CTES + "SELECT * FROM f"

FACT_IN_KEY_ORDER_SQL = _FACT_CTES + "SELECT * FROM f ORDER BY AccountDetailsKey"

SNAPSHOT_RECONCILIATION_SQL = _FACT_CTES + """
SELECT AccountKey, DateKey,
  CAST(CASE WHEN row_number() OVER w = 1 THEN NULL
            ELSE coalesce(lag(CurrentBalance) OVER w, 0) + InflowAmount + OutflowAmount END AS DECIMAL(20,2))
    AS expected_balance,
  true AS ok
FROM f WINDOW w AS (PARTITION BY AccountKey ORDER BY DateKey)
"""

WAREHOUSE_INITIAL_BUILD_SQL = _FACT_CTES + """
SELECT 'dimension.Date' AS table_name, CAST(10958 AS BIGINT) AS row_count
UNION ALL SELECT 'dimension.Currency', count(*) FROM bank_currency
UNION ALL SELECT 'dimension.Employee', count(*) FROM bank_employee e JOIN bank_city c ON c.ID = e.CityId
UNION ALL SELECT 'dimension.Customer', count(*) FROM bank_customer cu JOIN bank_city c ON c.ID = cu.CityId
UNION ALL SELECT 'dimension.Account', count(*) FROM bank_account
UNION ALL SELECT 'fact.AccountDetails', count(*) FROM f
"""


FACT_INCREMENTAL_SQL = """
WITH dcu AS (SELECT row_number() OVER (ORDER BY cu.ID) AS k, cu.ID FROM bank_customer cu
             JOIN bank_city c ON c.ID = cu.CityId),
dcr AS (SELECT row_number() OVER (ORDER BY ID, Code, Name) AS k, ID FROM bank_currency),
dem AS (SELECT row_number() OVER (ORDER BY e.ID) AS k, e.ID FROM bank_employee e JOIN bank_city c ON c.ID = e.CityId),
dac AS (SELECT row_number() OVER (ORDER BY ID, AccountNumber NULLS FIRST) AS k, ID FROM bank_account),
r AS (SELECT ad.AccountId, ad.TransactionDate AS DateKey, ad.Amount, dcu.k AS CustomerKey, dcr.k AS CurrencyKey,
        dem.k AS EmployeeKey, dac.k AS AccountKey, upper(rtrim(lt.Name)) AS TransactionType
      FROM account_details ad JOIN bank_account a ON a.ID = ad.AccountId
      JOIN bank_customer c ON c.ID = a.CustomerId JOIN bank_currency cu ON cu.ID = a.CurrencyId
      JOIN bank_employee e ON e.ID = ad.EmployeeId JOIN bank_location l ON l.ID = ad.LocationId
      JOIN location_type lt ON lt.ID = l.LocationTypeId
      JOIN dcu ON dcu.ID = a.CustomerId JOIN dcr ON dcr.ID = a.CurrencyId JOIN dem ON dem.ID = ad.EmployeeId
      JOIN dac ON dac.ID = a.ID
      WHERE ad.TransactionDate BETWEEN DATE '2000-01-01' AND DATE '2029-12-31'),
g AS (SELECT CustomerKey, CurrencyKey, EmployeeKey, AccountKey, DateKey, AccountId, Amount, TransactionType,
        count(*) FILTER (WHERE Amount > 0) AS ic, coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS ia,
        count(*) FILTER (WHERE Amount < 0) AS oc, coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS oa,
        count(*) FILTER (WHERE Amount < 0 AND TransactionType = 'ATM') AS ac,
        coalesce(sum(Amount) FILTER (WHERE Amount < 0 AND TransactionType = 'ATM'), 0) AS aa
      FROM r GROUP BY ALL),
ds AS (SELECT AccountId, DateKey, sum(Amount) AS s FROM g GROUP BY 1, 2),
b AS (SELECT AccountId, DateKey, sum(s) OVER (PARTITION BY AccountId ORDER BY DateKey) AS bal FROM ds)
SELECT CAST(row_number() OVER (ORDER BY AccountKey, DateKey, EmployeeKey, TransactionType NULLS FIRST,
                                        Amount NULLS FIRST) AS BIGINT) AS AccountDetailsKey,
  CAST(CustomerKey AS INTEGER) AS CustomerKey, CAST(CurrencyKey AS INTEGER) AS CurrencyKey,
  CAST(EmployeeKey AS INTEGER) AS EmployeeKey, CAST(AccountKey AS INTEGER) AS AccountKey, DateKey,
  CAST(b.bal AS DECIMAL(18,2)) AS CurrentBalance, CAST(ic AS INTEGER) AS InflowTransactionsQuantity,
  CAST(ia AS DECIMAL(18,2)) AS InflowAmount, CAST(oc AS INTEGER) AS OutflowTransactionsQuantity,
  CAST(oa AS DECIMAL(18,2)) AS OutflowAmount, CAST(ac AS INTEGER) AS OutflowTransactionsQuantityATM,
  CAST(aa AS DECIMAL(18,2)) AS OutflowAmountATM
FROM g JOIN b USING (AccountId, DateKey)
"""

WAREHOUSE_CONSTRAINT_CHECK_SQL = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{spec.name}', '{rule}', CAST(0 AS BIGINT))" for spec in WAREHOUSE_TABLES
     for rule in ("primary_key", "not_null", "width")]
    + [f"('{FACT_ACCOUNT_DETAILS.name}', 'foreign_key:{col}', CAST(0 AS BIGINT))" for col in FACT_FOREIGN_KEYS]
) + ") AS t(table_name, rule, violations)"


WAREHOUSE_INCREMENTAL_REFRESH_SQL = _FACT_CTES + """,
ex AS (SELECT * FROM account_extract WHERE ExtractDate = DATE '2025-01-06'),
s1 AS (SELECT DISTINCT ID AS AccountID, AccountNumber AS sn, AllowedOverdraft AS so FROM ex),
ins AS (SELECT ex.ID AS AccountID FROM ex WHERE ex.ID NOT IN (SELECT ID FROM bank_account)),
ver AS (SELECT ex.ID AS AccountID, ex.AllowedOverdraft AS so FROM ex JOIN bank_account a ON a.ID = ex.ID
        WHERE ex.AllowedOverdraft IS NOT NULL AND a.AllowedOverdraft IS NOT NULL
          AND ex.AllowedOverdraft <> a.AllowedOverdraft),
n AS (SELECT 1 AS step, AccountID FROM ins UNION ALL SELECT 2, AccountID FROM ver),
dn AS (SELECT dac.k AS AccountKey, dac.ID AS AccountID FROM dac
       UNION ALL SELECT (SELECT max(k) FROM dac) + row_number() OVER (ORDER BY step, AccountID), AccountID FROM n),
r AS (SELECT DISTINCT dcu.k AS CustomerKey, dcr.k AS CurrencyKey, dem.k AS EmployeeKey, dn.AccountKey,
        ad.TransactionDate AS DateKey, ad.AccountId, ad.Amount, upper(rtrim(lt.Name)) AS TransactionType
      FROM account_details ad JOIN ex a ON a.ID = ad.AccountId
      JOIN bank_customer c ON c.ID = a.CustomerId JOIN bank_currency cu ON cu.ID = a.CurrencyId
      JOIN bank_employee e ON e.ID = ad.EmployeeId JOIN bank_location l ON l.ID = ad.LocationId
      JOIN location_type lt ON lt.ID = l.LocationTypeId
      JOIN dcu ON dcu.ID = a.CustomerId JOIN dcr ON dcr.ID = a.CurrencyId JOIN dem ON dem.ID = ad.EmployeeId
      JOIN dn ON dn.AccountID = a.ID
      WHERE ad.TransactionDate BETWEEN DATE '2000-01-01' AND DATE '2029-12-31'
        AND NOT EXISTS (SELECT 1 FROM f WHERE f.AccountKey = dn.AccountKey AND f.DateKey = ad.TransactionDate))
SELECT 'dimension.Account' AS table_name, (SELECT count(*) FROM dac) AS rows_before,
  (SELECT count(*) FROM dn) AS rows_after
UNION ALL
SELECT 'fact.AccountDetails', (SELECT count(*) FROM f), (SELECT count(*) FROM f) + (SELECT count(*) FROM r)
"""

MONTHLY_FACT_REPORT_TABLE_SQL = _FACT_CTES + """
SELECT a.ID AS AccountID, a.AccountNumber, cu.ID AS CustomerId, cu.isActive, c.CityName, c.Region, cr.Code AS CurrencyCode,
  a.EmployeeId AS EmployeeID, f.DateKey, CAST(year(f.DateKey) AS INTEGER) AS Year,
  ['First', 'Second', 'Third', 'Fourth'][quarter(f.DateKey)] AS QuarterName, monthname(f.DateKey) AS MonthName,
  f.CurrentBalance, f.InflowTransactionsQuantity, f.InflowAmount, f.OutflowTransactionsQuantity, f.OutflowAmount,
  f.OutflowTransactionsQuantityATM, f.OutflowAmountATM
FROM f JOIN dac ON dac.k = f.AccountKey JOIN bank_account a ON a.ID = dac.ID
  JOIN bank_customer cu ON cu.ID = a.CustomerId JOIN bank_city c ON c.ID = cu.CityId
  JOIN bank_currency cr ON cr.ID = a.CurrencyId
"""
