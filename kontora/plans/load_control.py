"""Control totals of the incremental fact load: what it took from the ledger, and why it left the rest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.dates import CALENDAR_END, CALENDAR_START, month_start
from kontora.functions.flows import is_inflow, is_outflow
from kontora.operators.checks import ConstraintViolation
from kontora.operators.ledger import dealt, flag_known
from kontora.plans.dimensions import build_dimensions
from kontora.plans.warehouse import incremental_fact_store
from kontora.runtime import release_copies
from kontora.sources.reader import Source
from kontora.sources.schemas import DIM_CURRENCY, DIM_CUSTOMER, DIM_EMPLOYEE, FACT_ACCOUNT_DETAILS

CONTROL_TOTALS = "report.LoadControlTotals"
TOTAL = "decimal(28,2)"
#: What a ledger row needs to be loaded, in the order in which a lack is reported.
NEEDS = ("account", "customer", "currency", "employee", "location", "location_type", "date")


def control_totals(source: Source, dims: dict[str, DataFrame]) -> DataFrame:
    """Per month and outcome: ledger rows and the sums of their inflows and outflows.

    The ledger is first added up per month, account, employee and location, so the
    lookups see fewer rows and no busy account stands out. Most of these sums have a single row, so
    rows are dealt to small shares before they are added up.
    """
    def ids(table: DataFrame, column: str, name: str) -> DataFrame:
        return table.select(F.col(column).alias(name)).distinct()

    amount = F.col("Amount")
    in_calendar = F.col("TransactionDate").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    grain = ["month_start", "has_date", "AccountId", "EmployeeId", "LocationId"]
    rows = source.ledger.withColumns({"month_start": month_start(F.col("TransactionDate")), "has_date": in_calendar})
    sums = dealt(rows.select(*grain, "Amount"), *grain).groupBy(*grain).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(is_inflow(amount), amount)).alias("inflow"),
        F.sum(F.when(is_outflow(amount), amount)).alias("outflow"))

    accounts = source.account.select(F.col("ID").alias("AccountId"), "CustomerId", "CurrencyId").dropDuplicates(["AccountId"])
    accounts = flag_known(accounts, "CustomerId", ids(dims[DIM_CUSTOMER.name], "CustomerId", "CustomerId"), "has_customer")
    accounts = flag_known(accounts, "CurrencyId", ids(dims[DIM_CURRENCY.name], "Currencyid", "CurrencyId"), "has_currency")
    locations = source.location_table.select(F.col("ID").alias("LocationId"), "LocationTypeId").dropDuplicates(["LocationId"])
    locations = flag_known(locations, "LocationTypeId", ids(source.location_type, "ID", "LocationTypeId"), "has_location_type")

    sums = sums.join(accounts.select("AccountId", "has_customer", "has_currency", F.lit(True).alias("has_account")),
                     "AccountId", "left")
    sums = flag_known(sums, "EmployeeId", ids(dims[DIM_EMPLOYEE.name], "EmployeeID", "EmployeeId"), "has_employee")
    sums = flag_known(sums, "LocationId", locations.select("LocationId"), "has_location")
    typed = locations.where("has_location_type").select("LocationId")
    sums = flag_known(sums, "LocationId", typed, "has_location_type")

    lacks = [F.when(~F.coalesce(F.col(f"has_{need}"), F.lit(False)), F.lit(need)) for need in NEEDS]
    return sums.groupBy("month_start", F.coalesce(*lacks, F.lit("loaded")).alias("outcome")).agg(
        F.sum("rows").alias("row_count"), F.coalesce(F.sum("inflow"), F.lit(0)).cast(TOTAL).alias("inflow_amount"),
        F.coalesce(F.sum("outflow"), F.lit(0)).cast(TOTAL).alias("outflow_amount"))


def differing_months(totals: DataFrame, fact: DataFrame) -> DataFrame:
    """Months whose loaded amounts are not those of the fact."""
    loaded = totals.where(F.col("outcome") == "loaded").select("month_start", "inflow_amount", "outflow_amount")
    written = fact.groupBy(month_start(F.col("DateKey")).alias("month_start")).agg(
        (-F.sum("InflowAmount")).alias("inflow_amount"), (-F.sum("OutflowAmount")).alias("outflow_amount"))
    return (reduce(DataFrame.unionByName, [loaded, written]).groupBy("month_start")
            .agg(F.sum("inflow_amount").alias("inflow"), F.sum("outflow_amount").alias("outflow"))
            .where("inflow != 0 or outflow != 0"))


def fact_load_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the incremental fact load, publish its control totals, and fail if they differ from the fact."""
    source = Source(spark, source_dir)
    store = incremental_fact_store(spark, source_dir)
    with release_copies(spark), store.transaction() as tx:
        tx.replace(CONTROL_TOTALS, control_totals(source, build_dimensions(source, check=False)))
    totals = store.read(CONTROL_TOTALS)
    months = [str(row.month_start) for row in
              differing_months(totals, store.read(FACT_ACCOUNT_DETAILS.name)).orderBy("month_start").limit(12).collect()]
    if months:
        raise ConstraintViolation(f"the fact's amounts differ from the ledger's in {', '.join(months)}, see {CONTROL_TOTALS}")
    return totals


FACT_LOAD_CONTROL_TOTALS_SQL = """
WITH r AS (
  SELECT ad.*, CASE
      WHEN a.ID IS NULL THEN 'account'
      WHEN NOT EXISTS (SELECT 1 FROM bank_customer cu JOIN bank_city c ON c.ID = cu.CityId WHERE cu.ID = a.CustomerId)
        THEN 'customer'
      WHEN NOT EXISTS (SELECT 1 FROM bank_currency cr WHERE cr.ID = a.CurrencyId) THEN 'currency'
      WHEN NOT EXISTS (SELECT 1 FROM bank_employee e JOIN bank_city c ON c.ID = e.CityId WHERE e.ID = ad.EmployeeId)
        THEN 'employee'
      WHEN l.ID IS NULL THEN 'location'
      WHEN NOT EXISTS (SELECT 1 FROM location_type t WHERE t.ID = l.LocationTypeId) THEN 'location_type'
      WHEN ad.TransactionDate NOT BETWEEN DATE '2000-01-01' AND DATE '2029-12-31' THEN 'date'
      ELSE 'loaded' END AS outcome
  FROM account_details ad LEFT JOIN bank_account a ON a.ID = ad.AccountId LEFT JOIN bank_location l ON l.ID = ad.LocationId)
SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start, outcome, count(*) AS row_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount
FROM r GROUP BY 1, 2
"""
