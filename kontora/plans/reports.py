"""Ledger reports: flows, balances and activity by account, customer, currency,
region, location, employee and calendar period.

Every report follows the same plan shape: collapse repeated deliveries by
transaction ID, aggregate to the finest grain the report needs (partial
aggregation runs map-side, so a hot account or currency costs no more than
any other), and only then join dimensions and roll up. Distinct counts are
taken as a two-level aggregation instead of ``countDistinct`` so that no
group collects its members. Windows run over per-account or per-currency
series with at most one row per day or month.

Each report has a reference SQL text (DuckDB dialect, source tables as views
under their own names) stating the same result independently; the tests run
both and compare.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.dates import (
    CALENDAR_START, in_calendar, iso_week_start, iso_year, month_start,
)
from kontora.functions.flows import count_where, flow_aggregates, is_inflow, is_outflow
from kontora.functions.text import squeeze_blanks_upper, text_equals
from kontora.operators.ledger import atm_location_ids, dealt, distinct_transactions, running_sum, spread_over_grid
from kontora.plans.dimensions import date_dimension
from kontora.runtime import stage
from kontora.sources.reader import Source
from kontora.sources.schemas import MONEY, MONEY_TOTAL

YEAR_END_2024 = _dt.date(2024, 12, 31)
SERIES_START = _dt.date(2018, 1, 1)

LEDGER_CTE = "WITH l AS (SELECT DISTINCT * FROM account_details)"


def _ledger(spark: SparkSession, source_dir: str, keep: Column | None = None) -> tuple[Source, DataFrame]:
    """The source and its transactions, each once.

    ``keep`` filters rows before repeated deliveries collapse: they are equal in every
    column, so the result is the same, and the filter reaches the scan.
    """
    src = Source(spark, source_dir)
    return src, distinct_transactions(src.ledger if keep is None else src.ledger.where(keep))


def _amount() -> Column:
    return F.col("Amount")


def _sums(amount: Column | None = None) -> list[Column]:
    """Partial inflow and outflow sums (NULL when none), for a later roll-up."""
    amount = _amount() if amount is None else amount
    return [F.sum(F.when(is_inflow(amount), amount)).alias("_in"),
            F.sum(F.when(is_outflow(amount), amount)).alias("_out")]


def _rolled(t: str = "decimal(28,2)") -> list[Column]:
    zero = F.lit(0).cast(MONEY_TOTAL)
    return [F.coalesce(F.sum("_in"), zero).cast(t).alias("inflow_amount"),
            F.coalesce(F.sum("_out"), zero).cast(t).alias("outflow_amount")]


# ---- monthly_account_flows ------------------------------------------------------------

MONTHLY_ACCOUNT_FLOWS_SQL = LEDGER_CTE + """
SELECT AccountId, CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start,
  count(*) FILTER (WHERE Amount > 0) AS inflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(18,2)) AS inflow_amount,
  count(*) FILTER (WHERE Amount < 0) AS outflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(18,2)) AS outflow_amount,
  count(*) FILTER (WHERE Amount = 0) AS zero_count,
  count(*) FILTER (WHERE Amount IS NULL) AS null_count
FROM l GROUP BY 1, 2
"""


def monthly_account_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month: inflow and outflow counts and sums, zero and NULL counts."""
    _, l = _ledger(spark, source_dir)
    return l.groupBy("AccountId", month_start(F.col("TransactionDate")).alias("month_start")).agg(
        *flow_aggregates(_amount(), "bigint", MONEY),
        count_where(_amount() == 0).alias("zero_count"),
        count_where(_amount().isNull()).alias("null_count"))


# ---- monthly_flows_by_currency --------------------------------------------------------

MONTHLY_FLOWS_BY_CURRENCY_SQL = LEDGER_CTE + """
SELECT a.CurrencyId, CAST(date_trunc('month', l.TransactionDate) AS DATE) AS month_start,
  c.Code AS code,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0)
       + coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS net_amount,
  count(DISTINCT l.AccountId) AS active_accounts
FROM l JOIN bank_account a ON l.AccountId = a.ID
LEFT JOIN bank_currency c ON c.ID = a.CurrencyId
GROUP BY 1, 2, 3
"""


def monthly_flows_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly inflow, outflow and net totals per currency, with active accounts."""
    src, l = _ledger(spark, source_dir)
    per_account = l.groupBy("AccountId", month_start(F.col("TransactionDate")).alias("month_start")).agg(*_sums())
    acct = src.account.select(F.col("ID").alias("AccountId"), "CurrencyId")
    rolled = (per_account.join(acct, "AccountId")
              .groupBy("CurrencyId", "month_start")
              .agg(*_rolled(), F.count(F.lit(1)).alias("active_accounts")))
    codes = F.broadcast(src.currency.select(F.col("ID").alias("CurrencyId"), F.col("Code").alias("code")))
    return (rolled.join(codes, "CurrencyId", "left")
            .select("CurrencyId", "month_start", "code", "inflow_amount", "outflow_amount",
                    (F.col("inflow_amount") + F.col("outflow_amount")).cast(MONEY_TOTAL).alias("net_amount"),
                    "active_accounts"))


# ---- monthly_flows_by_region ----------------------------------------------------------

MONTHLY_FLOWS_BY_REGION_SQL = LEDGER_CTE + """
SELECT ci.Region AS region, CAST(date_trunc('month', l.TransactionDate) AS DATE) AS month_start,
  count(*) FILTER (WHERE Amount > 0) AS inflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  count(*) FILTER (WHERE Amount < 0) AS outflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount,
  count(DISTINCT a.CustomerId) AS customers
FROM l JOIN bank_account a ON l.AccountId = a.ID
LEFT JOIN bank_customer cu ON cu.ID = a.CustomerId
LEFT JOIN bank_city ci ON ci.ID = cu.CityId
GROUP BY 1, 2
"""


def _holder_city(src: Source) -> DataFrame:
    """Account id with its customer id and the customer's city row (NULL when missing)."""
    cities = F.broadcast(src.city.select(F.col("ID").alias("CityId"), "CityName", "Region", "EastWest"))
    return (src.account.select(F.col("ID").alias("AccountId"), "CustomerId")
            .join(src.customer.select(F.col("ID").alias("CustomerId"), "CityId"), "CustomerId", "left")
            .join(cities, "CityId", "left"))


def monthly_flows_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly inflow and outflow totals by the region of the account holder's city."""
    src, l = _ledger(spark, source_dir)
    per_account = l.groupBy("AccountId", month_start(F.col("TransactionDate")).alias("month_start")).agg(
        count_where(is_inflow(_amount())).alias("_ic"), count_where(is_outflow(_amount())).alias("_oc"), *_sums())
    per_customer = (per_account.join(_holder_city(src), "AccountId")
                    .groupBy(F.col("Region").alias("region"), "month_start", "CustomerId")
                    .agg(F.sum("_ic").alias("_ic"), F.sum("_oc").alias("_oc"),
                         F.sum("_in").alias("_in"), F.sum("_out").alias("_out")))
    zero = F.lit(0).cast(MONEY_TOTAL)
    return per_customer.groupBy("region", "month_start").agg(
        F.sum("_ic").cast("bigint").alias("inflow_count"),
        F.coalesce(F.sum("_in"), zero).cast(MONEY_TOTAL).alias("inflow_amount"),
        F.sum("_oc").cast("bigint").alias("outflow_count"),
        F.coalesce(F.sum("_out"), zero).cast(MONEY_TOTAL).alias("outflow_amount"),
        F.count(F.lit(1)).alias("customers"))


# ---- atm_share_by_city ----------------------------------------------------------------

ATM_SHARE_BY_CITY_SQL = LEDGER_CTE + """
SELECT loc.CityId, CAST(year(l.TransactionDate) AS INTEGER) AS year,
  CAST(sum(l.Amount) AS DECIMAL(28,2)) AS outflow_amount,
  CAST(coalesce(sum(l.Amount) FILTER (WHERE upper(rtrim(lt.Name)) = 'ATM'), 0) AS DECIMAL(28,2))
    AS atm_outflow_amount,
  CAST(coalesce(sum(l.Amount) FILTER (WHERE upper(rtrim(lt.Name)) = 'ATM'), 0) AS DOUBLE)
    / CAST(sum(l.Amount) AS DOUBLE) AS atm_share
FROM l JOIN bank_location loc ON l.LocationId = loc.ID
LEFT JOIN location_type lt ON lt.ID = loc.LocationTypeId
WHERE l.Amount < 0
GROUP BY 1, 2
"""


def atm_share_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location city and year: outflow amount and the share withdrawn at ATMs."""
    src, l = _ledger(spark, source_dir, is_outflow(_amount()) & F.col("LocationId").isNotNull())
    per_location = (l.groupBy("LocationId", F.year("TransactionDate").alias("year"))
                    .agg(F.sum(_amount()).alias("_out")))
    atm_types = F.broadcast(src.location_type.select(
        F.col("ID").alias("LocationTypeId"), text_equals(F.col("Name"), "ATM").alias("_atm")))
    locations = (src.location_table.select(F.col("ID").alias("LocationId"), "LocationTypeId", "CityId")
                 .join(atm_types, "LocationTypeId", "left"))
    rolled = (per_location.join(locations, "LocationId")
              .groupBy("CityId", "year")
              .agg(F.sum("_out").cast(MONEY_TOTAL).alias("outflow_amount"),
                   F.coalesce(F.sum(F.when(F.col("_atm"), F.col("_out"))),
                              F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("atm_outflow_amount")))
    return rolled.withColumn("atm_share", F.col("atm_outflow_amount").cast("double")
                             / F.col("outflow_amount").cast("double"))


# ---- balances at the end of 2024 ------------------------------------------------------

def _balances_upto(l: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per account: sum of non-NULL amounts dated on or before ``as_of`` (NULL if none)
    and the latest such date."""
    return (l.where(F.col("TransactionDate") <= F.lit(as_of))
            .groupBy("AccountId").agg(F.sum(_amount()).alias("_bal"),
                                      F.max("TransactionDate").alias("_last")))


EMPLOYEE_PORTFOLIO_SQL = LEDGER_CTE + """,
b AS (SELECT AccountId, sum(Amount) AS bal FROM l
      WHERE TransactionDate <= DATE '2024-12-31' GROUP BY 1)
SELECT a.EmployeeId, e.LastName AS last_name, count(*) AS accounts,
  count(DISTINCT a.CustomerId) AS customers, CAST(sum(b.bal) AS DECIMAL(28,2)) AS total_balance
FROM bank_account a LEFT JOIN b ON b.AccountId = a.ID
LEFT JOIN bank_employee e ON e.ID = a.EmployeeId
WHERE a.EmployeeId IS NOT NULL
GROUP BY 1, 2
"""


def employee_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account manager: accounts, customers and their total balance at the end of 2024."""
    src, l = _ledger(spark, source_dir, F.col("TransactionDate") <= F.lit(YEAR_END_2024))
    balances = _balances_upto(l, YEAR_END_2024)
    managed = (src.account.where(F.col("EmployeeId").isNotNull())
               .select(F.col("ID").alias("AccountId"), "EmployeeId", "CustomerId")
               .join(balances, "AccountId", "left"))
    per_customer = managed.groupBy("EmployeeId", "CustomerId").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_bal").alias("_bal"))
    per_manager = per_customer.groupBy("EmployeeId").agg(
        F.sum("_n").cast("bigint").alias("accounts"), F.count(F.lit(1)).alias("customers"),
        F.sum("_bal").cast(MONEY_TOTAL).alias("total_balance"))
    names = src.employee.select(F.col("ID").alias("EmployeeId"), F.col("LastName").alias("last_name"))
    return (per_manager.join(names, "EmployeeId", "left")
            .select("EmployeeId", "last_name", "accounts", "customers", "total_balance"))


CUSTOMER_BALANCE_SUMMARY_SQL = LEDGER_CTE + """,
b AS (SELECT AccountId, sum(Amount) AS bal, max(TransactionDate) AS last FROM l
      WHERE TransactionDate <= DATE '2024-12-31' GROUP BY 1)
SELECT a.CustomerId, a.CurrencyId, count(*) AS accounts,
  CAST(sum(b.bal) AS DECIMAL(28,2)) AS balance, max(b.last) AS last_activity
FROM bank_account a LEFT JOIN b ON b.AccountId = a.ID
GROUP BY 1, 2
"""


def customer_balance_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and currency: number of accounts, balance and last activity at the end of 2024."""
    src, l = _ledger(spark, source_dir, F.col("TransactionDate") <= F.lit(YEAR_END_2024))
    balances = _balances_upto(l, YEAR_END_2024)
    return (src.account.select(F.col("ID").alias("AccountId"), "CustomerId", "CurrencyId")
            .join(balances, "AccountId", "left")
            .groupBy("CustomerId", "CurrencyId")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.sum("_bal").cast(MONEY_TOTAL).alias("balance"),
                 F.max("_last").alias("last_activity")))


# ---- daily balances ---------------------------------------------------------------------

def _daily_balances(l: DataFrame) -> DataFrame:
    """Per account and active day: day_net (NULL if all NULL) and the running balance."""
    days = l.groupBy("AccountId", "TransactionDate").agg(F.sum(_amount()).alias("day_net"))
    return running_sum(days, ["AccountId"], "TransactionDate", "day_net", "balance")


RUNNING_DAILY_BALANCE_SQL = LEDGER_CTE + """,
d AS (SELECT AccountId, TransactionDate, sum(Amount) AS s FROM l GROUP BY 1, 2)
SELECT AccountId, TransactionDate, CAST(s AS DECIMAL(18,2)) AS day_net,
  CAST(sum(s) OVER (PARTITION BY AccountId ORDER BY TransactionDate) AS DECIMAL(18,2)) AS balance
FROM d
"""


def running_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day running balance per account for every day with ledger activity."""
    _, l = _ledger(spark, source_dir)
    return _daily_balances(l).select("AccountId", "TransactionDate",
                                     F.col("day_net").cast(MONEY).alias("day_net"), "balance")


OVERDRAFT_BREACH_DAYS_SQL = LEDGER_CTE + """,
d AS (SELECT AccountId, TransactionDate, sum(Amount) AS s FROM l GROUP BY 1, 2),
r AS (SELECT AccountId, TransactionDate,
        sum(s) OVER (PARTITION BY AccountId ORDER BY TransactionDate) AS bal FROM d)
SELECT a.ID AS AccountID, r.TransactionDate, CAST(r.bal AS DECIMAL(18,2)) AS balance,
  a.AllowedOverdraft AS allowed_overdraft,
  CAST(-a.AllowedOverdraft - r.bal AS DECIMAL(20,3)) AS shortfall
FROM r JOIN bank_account a ON a.ID = r.AccountId
WHERE a.AllowedOverdraft IS NOT NULL AND r.bal < -a.AllowedOverdraft
"""


def overdraft_breach_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which an account closed below its allowed overdraft limit."""
    src, l = _ledger(spark, source_dir)
    limits = src.account.where(F.col("AllowedOverdraft").isNotNull()).select(
        F.col("ID").alias("AccountId"), F.col("AllowedOverdraft").alias("allowed_overdraft"))
    days = l.join(limits.select("AccountId"), "AccountId", "left_semi")
    return (_daily_balances(days).join(limits, "AccountId")
            .where(F.col("balance") < -F.col("allowed_overdraft"))
            .select(F.col("AccountId").alias("AccountID"), "TransactionDate", "balance",
                    "allowed_overdraft",
                    (-F.col("allowed_overdraft") - F.col("balance")).cast("decimal(20,3)").alias("shortfall")))


# ---- dormant accounts -------------------------------------------------------------------

DORMANT_ACCOUNTS_SQL = LEDGER_CTE + """,
x AS (SELECT AccountId,
        count(*) FILTER (WHERE TransactionDate >= DATE '2024-07-01') AS recent,
        max(TransactionDate) FILTER (WHERE TransactionDate <= DATE '2024-06-30') AS last,
        sum(Amount) AS bal
      FROM l WHERE TransactionDate <= DATE '2024-12-31' GROUP BY 1)
SELECT a.ID AS AccountID, x.last AS last_transaction_date, CAST(x.bal AS DECIMAL(18,2)) AS balance
FROM bank_account a LEFT JOIN x ON x.AccountId = a.ID
WHERE coalesce(x.recent, 0) = 0
"""


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts without ledger activity from 2024-07-01 to 2024-12-31."""
    d = F.col("TransactionDate")
    src, l = _ledger(spark, source_dir, d <= F.lit(YEAR_END_2024))
    activity = (l.groupBy("AccountId").agg(
        count_where(d >= F.lit(_dt.date(2024, 7, 1))).alias("_recent"),
        F.max(F.when(d <= F.lit(_dt.date(2024, 6, 30)), d)).alias("last_transaction_date"),
        F.sum(_amount()).cast(MONEY).alias("balance")))
    return (src.account.select(F.col("ID").alias("AccountId"))
            .join(activity, "AccountId", "left")
            .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select(F.col("AccountId").alias("AccountID"), "last_transaction_date", "balance"))


# ---- calendar roll-ups --------------------------------------------------------------------

def _per_day(l: DataFrame, in_range: Column | None = None) -> DataFrame:
    """Per transaction date: inflow and outflow counts and partial sums, distinct rows."""
    rows = l.where(in_range) if in_range is not None else l
    return rows.groupBy("TransactionDate").agg(
        count_where(is_inflow(_amount())).alias("_ic"), count_where(is_outflow(_amount())).alias("_oc"),
        F.count(F.lit(1)).alias("_rows"), *_sums())


def _rolled_counts() -> list[Column]:
    zero = F.lit(0).cast(MONEY_TOTAL)
    return [F.sum("_ic").cast("bigint").alias("inflow_count"),
            F.coalesce(F.sum("_in"), zero).cast(MONEY_TOTAL).alias("inflow_amount"),
            F.sum("_oc").cast("bigint").alias("outflow_count"),
            F.coalesce(F.sum("_out"), zero).cast(MONEY_TOTAL).alias("outflow_amount")]


WEEKDAY_WEEKEND_FLOWS_SQL = LEDGER_CTE + """
SELECT CAST(year(TransactionDate) AS INTEGER) AS Year,
  CAST(dayofweek(TransactionDate) + 1 AS TINYINT) AS Weekday,
  dayname(TransactionDate) AS WeekDayName,
  dayofweek(TransactionDate) IN (0, 6) AS IsWeekend,
  count(*) FILTER (WHERE Amount > 0) AS inflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  count(*) FILTER (WHERE Amount < 0) AS outflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount
FROM l WHERE TransactionDate BETWEEN DATE '2000-01-01' AND DATE '2029-12-31'
GROUP BY 1, 2, 3, 4
"""


def weekday_weekend_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly inflow and outflow counts and amounts per weekday, from the calendar dimension.

    The ledger is reduced to one row per date before the join, and the
    calendar (a fixed 30-year range) is broadcast.
    """
    _, l = _ledger(spark, source_dir)
    days = _per_day(l)
    calendar = F.broadcast(date_dimension(spark).select(
        F.col("DateKey").alias("TransactionDate"), "Year", "Weekday", "WeekDayName", "IsWeekend"))
    return (days.join(calendar, "TransactionDate")
            .groupBy("Year", "Weekday", "WeekDayName", "IsWeekend").agg(*_rolled_counts()))


QUARTERLY_ROLLUP_SQL = LEDGER_CTE + """
SELECT CASE GROUPING(year(TransactionDate), quarter(TransactionDate), month(TransactionDate))
         WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
  CAST(year(TransactionDate) AS INTEGER) AS year, CAST(quarter(TransactionDate) AS INTEGER) AS quarter,
  CAST(month(TransactionDate) AS INTEGER) AS month,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount,
  count(*) AS rows
FROM l WHERE TransactionDate BETWEEN DATE '2000-01-01' AND DATE '2029-12-31'
GROUP BY ROLLUP (year(TransactionDate), quarter(TransactionDate), month(TransactionDate))
"""


def quarterly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inflow and outflow totals rolled up by year, quarter and month, with subtotals."""
    d = F.col("TransactionDate")
    _, l = _ledger(spark, source_dir, in_calendar(d))
    days = _per_day(l, in_calendar(d))
    parts = days.select(F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                        F.month(d).alias("month"), "_in", "_out", "_rows")
    zero = F.lit(0).cast(MONEY_TOTAL)
    rolled = parts.rollup("year", "quarter", "month").agg(
        F.grouping_id().alias("_g"),
        F.coalesce(F.sum("_in"), zero).cast(MONEY_TOTAL).alias("inflow_amount"),
        F.coalesce(F.sum("_out"), zero).cast(MONEY_TOTAL).alias("outflow_amount"),
        F.sum("_rows").cast("bigint").alias("rows"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "year", "quarter", "month", "inflow_amount",
                         "outflow_amount", "rows")


WEEKLY_FLOWS_ISO_SQL = LEDGER_CTE + """
SELECT CAST(isoyear(TransactionDate) AS INTEGER) AS iso_year,
  CAST(week(TransactionDate) AS INTEGER) AS iso_week,
  CAST(date_trunc('week', TransactionDate) AS DATE) AS week_start,
  count(*) FILTER (WHERE Amount > 0) AS inflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  count(*) FILTER (WHERE Amount < 0) AS outflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount
FROM l GROUP BY 1, 2, 3
"""


def weekly_flows_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inflow and outflow totals per ISO 8601 week."""
    _, l = _ledger(spark, source_dir)
    d = F.col("TransactionDate")
    return (_per_day(l).groupBy(iso_year(d).alias("iso_year"), F.weekofyear(d).alias("iso_week"),
                                iso_week_start(d).alias("week_start"))
            .agg(*_rolled_counts()))


# ---- top accounts, cohorts, month over month ----------------------------------------------

TOP_OUTFLOW_ACCOUNTS_PER_MONTH_SQL = LEDGER_CTE + """,
m AS (SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start, AccountId,
        sum(Amount) AS outflow FROM l WHERE Amount < 0 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY outflow, AccountId) AS rn FROM m)
SELECT month_start, CAST(rn AS INTEGER) AS rank, AccountId, CAST(outflow AS DECIMAL(18,2)) AS outflow_amount
FROM r WHERE rn <= 10
"""


def top_outflow_accounts_per_month(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """For each month, the ``n`` accounts with the largest total outflow.

    The ``row_number() <= n`` filter lets Spark keep only the top rows per
    month in every task before the shuffle (a partial window group limit).
    """
    _, l = _ledger(spark, source_dir, is_outflow(_amount()))
    outflows = (l.groupBy(month_start(F.col("TransactionDate")).alias("month_start"), "AccountId")
                .agg(F.sum(_amount()).cast(MONEY).alias("outflow_amount")))
    w = Window.partitionBy("month_start").orderBy(F.col("outflow_amount").asc(), F.col("AccountId").asc())
    return (outflows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("month_start", F.col("rank").cast("int"), "AccountId", "outflow_amount"))


ACCOUNT_COHORT_ACTIVITY_SQL = LEDGER_CTE + """,
am AS (SELECT DISTINCT AccountId, CAST(date_trunc('month', TransactionDate) AS DATE) AS m FROM l
       WHERE TransactionDate BETWEEN DATE '2000-01-01' AND DATE '2029-12-31'),
c AS (SELECT AccountId, min(m) AS cohort FROM am GROUP BY 1),
x AS (SELECT c.cohort, CAST(datediff('month', c.cohort, am.m) AS INTEGER) AS k, am.AccountId
      FROM am JOIN c USING (AccountId)),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT x.cohort AS cohort_month, x.k AS month_offset, s.n AS cohort_size, count(*) AS active_accounts
FROM x JOIN s USING (cohort) GROUP BY 1, 2, 3
"""


def account_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts grouped by the month of their first transaction, active counts per later month."""
    _, l = _ledger(spark, source_dir, in_calendar(F.col("TransactionDate")))
    active = (l.groupBy("AccountId", month_start(F.col("TransactionDate")).alias("month"))
              .agg(F.count(F.lit(1)).alias("_n")))
    first = F.min("month").over(Window.partitionBy("AccountId"))
    offsets = active.select("AccountId", first.alias("cohort_month"), "month").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"))
    counted = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_accounts"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_accounts"))).over(
        Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "month_offset", size.alias("cohort_size"), "active_accounts")


MONTH_OVER_MONTH_BALANCE_CHANGE_SQL = LEDGER_CTE + """,
m AS (SELECT AccountId, CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start,
        sum(Amount) AS net FROM l GROUP BY 1, 2),
b AS (SELECT *, sum(net) OVER (PARTITION BY AccountId ORDER BY month_start) AS bal FROM m),
p AS (SELECT *, lag(month_start) OVER (PARTITION BY AccountId ORDER BY month_start) AS pm,
        lag(bal) OVER (PARTITION BY AccountId ORDER BY month_start) AS pb FROM b)
SELECT AccountId, month_start, CAST(bal AS DECIMAL(18,2)) AS closing_balance, pm AS prev_month_start,
  CAST(pb AS DECIMAL(18,2)) AS prev_closing_balance, CAST(bal - pb AS DECIMAL(19,2)) AS change
FROM p
"""


def month_over_month_balance_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balance per account and active month, with the previous active month's."""
    _, l = _ledger(spark, source_dir)
    months = l.groupBy("AccountId", month_start(F.col("TransactionDate")).alias("month_start")).agg(
        F.sum(_amount()).alias("_net"))
    balances = running_sum(months, ["AccountId"], "month_start", "_net", "closing_balance")
    w = Window.partitionBy("AccountId").orderBy("month_start")
    return balances.select(
        "AccountId", "month_start", "closing_balance",
        F.lag("month_start").over(w).alias("prev_month_start"),
        F.lag("closing_balance").over(w).alias("prev_closing_balance")).withColumn(
        "change", (F.col("closing_balance") - F.col("prev_closing_balance")).cast("decimal(19,2)"))


# ---- customers ------------------------------------------------------------------------------

INACTIVE_CUSTOMERS_WITH_ACTIVITY_SQL = LEDGER_CTE + """
SELECT c.ID AS CustomerId, count(DISTINCT l.AccountId) AS active_accounts, count(*) AS rows_2024,
  max(l.TransactionDate) AS last_transaction_date
FROM l JOIN bank_account a ON a.ID = l.AccountId JOIN bank_customer c ON c.ID = a.CustomerId
WHERE NOT c.isActive AND year(l.TransactionDate) = 2024
GROUP BY 1
"""


def inactive_customers_with_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers flagged inactive whose accounts moved money in 2024."""
    d = F.col("TransactionDate")
    src, l = _ledger(spark, source_dir, d.between(F.lit(_dt.date(2024, 1, 1)), F.lit(YEAR_END_2024)))
    per_account = (l.groupBy("AccountId").agg(F.count(F.lit(1)).alias("_n"), F.max(d).alias("_last")))
    inactive = src.customer.where(~F.col("isActive")).select(F.col("ID").alias("CustomerId"))
    return (per_account.join(src.account.select(F.col("ID").alias("AccountId"), "CustomerId"), "AccountId")
            .join(inactive, "CustomerId", "left_semi")
            .groupBy("CustomerId").agg(F.count(F.lit(1)).alias("active_accounts"),
                                       F.sum("_n").cast("bigint").alias("rows_2024"),
                                       F.max("_last").alias("last_transaction_date")))


CUSTOMER_360_SQL = LEDGER_CTE + """,
x AS (SELECT AccountId, min(TransactionDate) AS f, max(TransactionDate) AS t,
        sum(Amount) FILTER (WHERE Amount > 0) AS i, sum(Amount) FILTER (WHERE Amount < 0) AS o,
        sum(Amount) FILTER (WHERE TransactionDate <= DATE '2024-12-31') AS b FROM l GROUP BY 1),
y AS (SELECT a.CustomerId, count(*) AS n, min(x.f) AS f, max(x.t) AS t, sum(x.i) AS i, sum(x.o) AS o,
        sum(x.b) AS b FROM bank_account a LEFT JOIN x ON x.AccountId = a.ID GROUP BY 1)
SELECT c.ID AS CustomerId, ci.CityName AS city_name, c.isActive AS is_active,
  coalesce(y.n, 0) AS accounts, y.f AS first_transaction_date, y.t AS last_transaction_date,
  CAST(coalesce(y.i, 0) AS DECIMAL(28,2)) AS inflow_amount,
  CAST(coalesce(y.o, 0) AS DECIMAL(28,2)) AS outflow_amount, CAST(y.b AS DECIMAL(28,2)) AS balance
FROM bank_customer c LEFT JOIN bank_city ci ON ci.ID = c.CityId LEFT JOIN y ON y.CustomerId = c.ID
"""


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One summary row per customer: city, accounts, activity span, lifetime flows and balance."""
    src, l = _ledger(spark, source_dir)
    d = F.col("TransactionDate")
    per_account = l.groupBy("AccountId").agg(
        F.min(d).alias("_f"), F.max(d).alias("_t"), *_sums(),
        F.sum(F.when(d <= F.lit(YEAR_END_2024), _amount())).alias("_b"))
    per_customer = (src.account.select(F.col("ID").alias("AccountId"), "CustomerId")
                    .join(per_account, "AccountId", "left")
                    .groupBy("CustomerId").agg(
                        F.count(F.lit(1)).alias("_n"), F.min("_f").alias("first_transaction_date"),
                        F.max("_t").alias("last_transaction_date"), F.sum("_in").alias("_in"),
                        F.sum("_out").alias("_out"), F.sum("_b").alias("_b")))
    cities = F.broadcast(src.city.select(F.col("ID").alias("CityId"), F.col("CityName").alias("city_name")))
    zero = F.lit(0).cast(MONEY_TOTAL)
    return (src.customer.select(F.col("ID").alias("CustomerId"), "CityId", F.col("isActive").alias("is_active"))
            .join(cities, "CityId", "left")
            .join(per_customer, "CustomerId", "left")
            .select("CustomerId", "city_name", "is_active",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("accounts"),
                    "first_transaction_date", "last_transaction_date",
                    F.coalesce(F.col("_in"), zero).cast(MONEY_TOTAL).alias("inflow_amount"),
                    F.coalesce(F.col("_out"), zero).cast(MONEY_TOTAL).alias("outflow_amount"),
                    F.col("_b").cast(MONEY_TOTAL).alias("balance")))


CUSTOMER_AGE_BAND_FLOWS_SQL = LEDGER_CTE + """,
x AS (SELECT l.*, cu.ID AS cid,
        CASE WHEN cu.DateOfBirth IS NULL THEN NULL
             ELSE year(l.TransactionDate) - year(cu.DateOfBirth)
                  - CASE WHEN strftime(l.TransactionDate, '%m%d') < strftime(cu.DateOfBirth, '%m%d')
                         THEN 1 ELSE 0 END END AS age
      FROM l JOIN bank_account a ON a.ID = l.AccountId LEFT JOIN bank_customer cu ON cu.ID = a.CustomerId)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 25 THEN 'under 25'
            WHEN age < 40 THEN '25-39' WHEN age < 60 THEN '40-59' ELSE '60+' END AS band,
  CAST(year(TransactionDate) AS INTEGER) AS year,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount,
  count(DISTINCT cid) AS customers
FROM x GROUP BY 1, 2
"""

# Age bands of the account holder, youngest first: (label, upper age bound exclusive).
AGE_BANDS = [("under 25", 25), ("25-39", 40), ("40-59", 60), ("60+", None)]


def whole_years(born: Column, on: Column) -> Column:
    """Completed years from ``born`` to ``on``; a 29 February birthday counts on 1 March."""
    before_birthday = F.date_format(on, "MMdd") < F.date_format(born, "MMdd")
    return F.year(on) - F.year(born) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull() | (age < 0), F.lit("unknown"))
    for label, bound in AGE_BANDS:
        expr = expr.when(age < bound, F.lit(label)) if bound is not None else expr.otherwise(F.lit(label))
    return expr


def customer_age_band_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly inflows and outflows by the holder's age band at the time of each transaction.

    The ledger is first reduced to (account, date) rows, then joined to the
    holder's date of birth; customers are counted distinct with a two-level
    aggregation.
    """
    src, l = _ledger(spark, source_dir)
    per_day = l.groupBy("AccountId", "TransactionDate").agg(*_sums())
    holders = (src.account.select(F.col("ID").alias("AccountId"), "CustomerId")
               .join(src.customer.select(F.col("ID").alias("_cid"), "DateOfBirth"),
                     F.col("CustomerId") == F.col("_cid"), "left"))
    aged = per_day.join(holders, "AccountId").select(
        age_band(whole_years(F.col("DateOfBirth"), F.col("TransactionDate"))).alias("band"),
        F.year("TransactionDate").alias("year"), "_cid", "_in", "_out")
    per_customer = aged.groupBy("band", "year", "_cid").agg(F.sum("_in").alias("_in"),
                                                            F.sum("_out").alias("_out"))
    return per_customer.groupBy("band", "year").agg(
        *_rolled(), F.count(F.col("_cid")).alias("customers"))


# ---- currency positions and month-end balances --------------------------------------------

DAILY_CASH_POSITION_SQL = LEDGER_CTE + """,
d AS (SELECT a.CurrencyId, l.TransactionDate, coalesce(sum(l.Amount), 0) AS day_net
      FROM l JOIN bank_account a ON a.ID = l.AccountId GROUP BY 1, 2)
SELECT CurrencyId, TransactionDate, CAST(day_net AS DECIMAL(28,2)) AS day_net,
  CAST(sum(day_net) OVER (PARTITION BY CurrencyId ORDER BY TransactionDate) AS DECIMAL(28,2)) AS position
FROM d
"""


def daily_cash_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per currency and active day: the day's net movement and the cumulative position."""
    src, l = _ledger(spark, source_dir)
    per_account = l.groupBy("AccountId", "TransactionDate").agg(F.sum(_amount()).alias("_net"))
    acct = src.account.select(F.col("ID").alias("AccountId"), "CurrencyId")
    days = (per_account.join(acct, "AccountId").groupBy("CurrencyId", "TransactionDate")
            .agg(F.coalesce(F.sum("_net"), F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("day_net")))
    return running_sum(days, ["CurrencyId"], "TransactionDate", "day_net", "position", "decimal(28,2)")


def month_end_balances(src: Source, l: DataFrame, first: _dt.date = SERIES_START,
                       last: _dt.date = YEAR_END_2024) -> DataFrame:
    """Balance of every source account at every month end from ``first`` to ``last``.

    Per account, monthly nets and their running sum give the balance at each
    active month; each such value is repeated on the month ends up to the
    account's next active month. Returns AccountId, CurrencyId, month_end and
    balance (NULL when the account has no non-NULL amount yet); accounts
    without rows up to a month end are absent for it.
    """
    months = l.groupBy("AccountId", month_start(F.col("TransactionDate")).alias("month")).agg(
        F.sum(_amount()).alias("_net"))
    acct = src.account.select(F.col("ID").alias("AccountId"), "CurrencyId")
    balances = running_sum(months.join(acct.select("AccountId"), "AccountId", "left_semi"),
                           ["AccountId"], "month", "_net", "balance")
    grid_first = _dt.date(first.year, first.month, 1)
    spread = spread_over_grid(balances, ["AccountId"], "month", grid_first, last, "_m", step="month")
    return (spread.join(acct, "AccountId")
            .select("AccountId", "CurrencyId", F.last_day("_m").alias("month_end"), "balance"))


def _month_end_grid(src: Source, first: _dt.date = SERIES_START, last: _dt.date = YEAR_END_2024) -> DataFrame:
    """Every currency present in the account table, at every month end (no cross join)."""
    return (src.account.select("CurrencyId").dropDuplicates()
            .select("CurrencyId", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
                    .alias("_m"))
            .select("CurrencyId", F.last_day("_m").alias("month_end")))


CURRENCY_EXPOSURE_MONTH_END_SQL = LEDGER_CTE + """,
me AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
       FROM range(DATE '2018-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
bal AS (SELECT a.CurrencyId, me.month_end,
          (SELECT sum(Amount) FROM l WHERE l.AccountId = a.ID AND l.TransactionDate <= me.month_end) AS b
        FROM bank_account a, me)
SELECT CurrencyId, month_end, CAST(sum(b) AS DECIMAL(28,2)) AS total_balance, count(b) AS accounts_with_balance
FROM bal GROUP BY 1, 2
"""


def currency_exposure_month_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total closing balance per currency at every month end of 2018-2024."""
    src, l = _ledger(spark, source_dir)
    totals = (month_end_balances(src, l).groupBy("CurrencyId", "month_end")
              .agg(F.sum("balance").cast(MONEY_TOTAL).alias("total_balance"),
                   F.count("balance").alias("accounts_with_balance")))
    return (_month_end_grid(src).join(totals, ["CurrencyId", "month_end"], "left")
            .select("CurrencyId", "month_end", "total_balance",
                    F.coalesce(F.col("accounts_with_balance"), F.lit(0)).alias("accounts_with_balance")))


BALANCE_PERCENTILES_BY_CURRENCY_SQL = LEDGER_CTE + """,
me AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
       FROM range(DATE '2018-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
bal AS (SELECT a.CurrencyId, me.month_end,
          (SELECT sum(Amount) FROM l WHERE l.AccountId = a.ID AND l.TransactionDate <= me.month_end) AS b
        FROM bank_account a, me),
r AS (SELECT *, row_number() OVER (PARTITION BY CurrencyId, month_end ORDER BY b) AS rn,
        count(*) OVER (PARTITION BY CurrencyId, month_end) AS n FROM bal WHERE b IS NOT NULL)
SELECT CurrencyId, month_end, max(n) AS accounts,
  CAST(max(b) FILTER (WHERE rn = (n + 1) // 2) AS DECIMAL(18,2)) AS p50,
  CAST(max(b) FILTER (WHERE rn = (9 * n + 9) // 10) AS DECIMAL(18,2)) AS p90
FROM r GROUP BY 1, 2
"""


def balance_percentiles_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of balances per currency and month end."""
    from kontora.operators.ranks import kth_smallest

    src, l = _ledger(spark, source_dir)
    values = stage(month_end_balances(src, l).where(F.col("balance").isNotNull()).select(
        "CurrencyId", "month_end", "balance"))
    counts = values.groupBy("CurrencyId", "month_end").agg(F.count(F.lit(1)).alias("accounts"))
    targets = counts.select("CurrencyId", "month_end", F.explode(F.array(
        F.struct(F.lit("p50").alias("_target"), F.expr("(5 * accounts + 9) div 10").alias("_k")),
        F.struct(F.lit("p90").alias("_target"), F.expr("(9 * accounts + 9) div 10").alias("_k")))).alias("t")
    ).select("CurrencyId", "month_end", "t._target", "t._k")
    picked = kth_smallest(values, ["CurrencyId", "month_end"], "balance", targets)
    wide = picked.groupBy("CurrencyId", "month_end").agg(
        F.max(F.when(F.col("_target") == "p50", F.col("balance"))).cast(MONEY).alias("p50"),
        F.max(F.when(F.col("_target") == "p90", F.col("balance"))).cast(MONEY).alias("p90"))
    return counts.join(wide, ["CurrencyId", "month_end"]).select(
        "CurrencyId", "month_end", "accounts", "p50", "p90")


def approx_balance_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of balances per currency and month end.

    ``percentile_approx`` keeps a bounded, mergeable sketch per group, so a
    currency holding most accounts costs no more memory than any other; the
    rank error is at most n / accuracy.
    """
    src, l = _ledger(spark, source_dir)
    values = month_end_balances(src, l).where(F.col("balance").isNotNull())
    return values.groupBy("CurrencyId", "month_end").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.percentile_approx("balance", [0.5, 0.9], accuracy).alias("_q")).select(
        "CurrencyId", "month_end", "accounts", F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"))


DAILY_BALANCE_FILLED_SQL = LEDGER_CTE + """,
d AS (SELECT AccountId, TransactionDate, sum(Amount) AS s FROM l GROUP BY 1, 2),
acc AS (SELECT d.AccountId, min(TransactionDate) AS f FROM d JOIN bank_account a ON a.ID = d.AccountId
        WHERE TransactionDate BETWEEN DATE '2018-01-01' AND DATE '2024-12-31' GROUP BY 1),
grid AS (SELECT acc.AccountId, CAST(g AS DATE) AS day_date
         FROM acc, generate_series(CAST(acc.f AS TIMESTAMP), TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(g)),
x AS (SELECT g.AccountId, g.day_date, d.s, d.AccountId IS NOT NULL AS act FROM grid g
        LEFT JOIN d ON d.AccountId = g.AccountId AND d.TransactionDate = g.day_date
      UNION ALL
      SELECT d.AccountId, d.TransactionDate, d.s, true FROM d JOIN acc USING (AccountId)
      WHERE d.TransactionDate < acc.f),
y AS (SELECT *, sum(s) OVER (PARTITION BY AccountId ORDER BY day_date ROWS UNBOUNDED PRECEDING) AS bal FROM x)
SELECT y.AccountId AS AccountID, y.day_date, CAST(y.bal AS DECIMAL(18,2)) AS balance, y.act AS active
FROM y JOIN acc USING (AccountId) WHERE y.day_date >= acc.f
"""


def daily_balance_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every account's end-of-day balance for every day from its first 2018-2024
    transaction to the end of 2024, idle days included.

    Running balances are computed on active days only; each is then repeated
    on the days up to the account's next active day by exploding a date
    sequence in place, so the gap filling adds no shuffle.
    """
    src, l = _ledger(spark, source_dir)
    days = _daily_balances(l.join(src.account.select(F.col("ID").alias("AccountId")), "AccountId",
                                  "left_semi"))
    d = F.col("TransactionDate")
    in_range = d.between(F.lit(SERIES_START), F.lit(YEAR_END_2024))
    first = F.min(F.when(in_range, d)).over(Window.partitionBy("AccountId"))
    points = days.withColumn("_first", first).where(F.col("_first").isNotNull())
    w = Window.partitionBy("AccountId").orderBy("TransactionDate")
    nxt = F.lead("TransactionDate").over(w)
    lo = F.greatest(d, F.col("_first"))
    hi = F.least(F.coalesce(F.date_sub(nxt, 1), F.lit(YEAR_END_2024)), F.lit(YEAR_END_2024))
    spread = (points.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
              .withColumn("day_date", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY")))))
    return spread.select(F.col("AccountId").alias("AccountID"), "day_date", "balance",
                         (F.col("day_date") == d).alias("active"))


# ---- locations, tellers, regions ------------------------------------------------------------

LOCATION_USAGE_MONTHLY_SQL = LEDGER_CTE + """
SELECT l.LocationId, CAST(date_trunc('month', l.TransactionDate) AS DATE) AS month_start,
  lt.Name AS type_name, count(*) AS transactions, count(DISTINCT l.AccountId) AS accounts,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount
FROM l JOIN bank_location loc ON loc.ID = l.LocationId
LEFT JOIN location_type lt ON lt.ID = loc.LocationTypeId
GROUP BY 1, 2, 3
"""


def location_usage_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly transactions, distinct accounts and amounts per location, with its type."""
    src, l = _ledger(spark, source_dir, F.col("LocationId").isNotNull())
    per_account = (l.groupBy("LocationId", month_start(F.col("TransactionDate")).alias("month_start"), "AccountId")
                   .agg(F.count(F.lit(1)).alias("_n"), *_sums()))
    per_location = per_account.groupBy("LocationId", "month_start").agg(
        F.sum("_n").cast("bigint").alias("transactions"), F.count(F.lit(1)).alias("accounts"), *_rolled())
    types = F.broadcast(src.location_type.select(F.col("ID").alias("LocationTypeId"),
                                                 F.col("Name").alias("type_name")))
    locations = (src.location_table.select(F.col("ID").alias("LocationId"), "LocationTypeId")
                 .join(types, "LocationTypeId", "left"))
    return per_location.join(locations, "LocationId").select(
        "LocationId", "month_start", "type_name", "transactions", "accounts", "inflow_amount",
        "outflow_amount")


TELLER_ACTIVITY_MONTHLY_SQL = LEDGER_CTE + """
SELECT l.EmployeeId, CAST(date_trunc('month', l.TransactionDate) AS DATE) AS month_start,
  bool_or(e.ID IS NOT NULL) AS known, count(*) AS transactions, count(DISTINCT l.AccountId) AS accounts,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS cash_in,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS cash_out
FROM l LEFT JOIN bank_employee e ON e.ID = l.EmployeeId
WHERE l.EmployeeId IS NOT NULL
GROUP BY 1, 2
"""


def teller_activity_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly workload per teller: transactions, distinct accounts, cash in and cash out."""
    src, l = _ledger(spark, source_dir, F.col("EmployeeId").isNotNull())
    per_account = (l.groupBy("EmployeeId", month_start(F.col("TransactionDate")).alias("month_start"), "AccountId")
                   .agg(F.count(F.lit(1)).alias("_n"), *_sums()))
    zero = F.lit(0).cast(MONEY_TOTAL)
    per_teller = per_account.groupBy("EmployeeId", "month_start").agg(
        F.sum("_n").cast("bigint").alias("transactions"), F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("_in"), zero).cast(MONEY_TOTAL).alias("cash_in"),
        F.coalesce(F.sum("_out"), zero).cast(MONEY_TOTAL).alias("cash_out"))
    known = src.employee.select(F.col("ID").alias("EmployeeId"), F.lit(True).alias("_known")).dropDuplicates(
        ["EmployeeId"])
    return per_teller.join(known, "EmployeeId", "left").select(
        "EmployeeId", "month_start", F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        "transactions", "accounts", "cash_in", "cash_out")


EAST_WEST_FLOWS_SQL = LEDGER_CTE + """
SELECT CASE WHEN upper(regexp_replace(ci.EastWest, '\\s', '', 'g')) = '' THEN NULL
            ELSE upper(regexp_replace(ci.EastWest, '\\s', '', 'g')) END AS side,
  CAST(year(l.TransactionDate) AS INTEGER) AS year,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(28,2)) AS inflow_amount,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(28,2)) AS outflow_amount,
  count(DISTINCT l.AccountId) AS accounts
FROM l JOIN bank_account a ON a.ID = l.AccountId
LEFT JOIN bank_customer cu ON cu.ID = a.CustomerId LEFT JOIN bank_city ci ON ci.ID = cu.CityId
GROUP BY 1, 2
"""


def east_west_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly inflows and outflows by the east or west side of the holder's city."""
    src, l = _ledger(spark, source_dir)
    per_account = l.groupBy("AccountId", F.year("TransactionDate").alias("year")).agg(*_sums())
    return (per_account.join(_holder_city(src), "AccountId")
            .groupBy(squeeze_blanks_upper(F.col("EastWest")).alias("side"), "year")
            .agg(*_rolled(), F.count(F.lit(1)).alias("accounts")))


# ---- single transactions ------------------------------------------------------------------

LARGE_TRANSACTION_REPORT_SQL = LEDGER_CTE + """
SELECT l.ID, l.AccountId, l.TransactionDate, l.Amount, a.AccountNumber AS account_number,
  CASE WHEN cu.ID IS NULL THEN NULL ELSE trim(cu.FirstName) || ' ' || trim(cu.LastName) END AS holder_name
FROM l LEFT JOIN bank_account a ON a.ID = l.AccountId LEFT JOIN bank_customer cu ON cu.ID = a.CustomerId
WHERE abs(l.Amount) >= 1000000
"""


def large_transaction_report(spark: SparkSession, source_dir: str,
                             threshold: str = "1000000.00") -> DataFrame:
    """Transactions of at least ``threshold`` in either direction, with account number and holder."""
    limit = F.lit(threshold).cast(MONEY)
    src, large = _ledger(spark, source_dir, (_amount() >= limit) | (_amount() <= F.lit("-" + threshold).cast(MONEY)))
    acct = src.account.select(F.col("ID").alias("AccountId"), F.col("AccountNumber").alias("account_number"),
                              "CustomerId")
    holders = src.customer.select(
        F.col("ID").alias("CustomerId"),
        F.concat_ws(" ", F.trim(F.col("FirstName")), F.trim(F.col("LastName"))).alias("holder_name"))
    return (large.join(acct, "AccountId", "left").join(holders, "CustomerId", "left")
            .select("ID", "AccountId", "TransactionDate", "Amount", "account_number", "holder_name"))


OUT_OF_CALENDAR_TRANSACTIONS_SQL = LEDGER_CTE + """
SELECT *, CASE WHEN TransactionDate < DATE '2000-01-01' THEN 'before' ELSE 'after' END AS side
FROM l WHERE TransactionDate NOT BETWEEN DATE '2000-01-01' AND DATE '2029-12-31'
"""


def out_of_calendar_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions dated outside the default calendar, which fact loads cannot place."""
    d = F.col("TransactionDate")
    _, l = _ledger(spark, source_dir, ~in_calendar(d))
    return l.withColumn("side", F.when(d < F.lit(CALENDAR_START), "before").otherwise("after"))


IDENTICAL_TRANSACTIONS_SQL = LEDGER_CTE + """
SELECT min(ID) AS first_id, AccountId, TransactionDate, Amount, LocationId, EmployeeId, count(*) AS id_count
FROM l GROUP BY AccountId, TransactionDate, Amount, LocationId, EmployeeId HAVING count(*) >= 2
"""


def identical_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of distinct transactions equal in account, date, amount, location and employee."""
    _, l = _ledger(spark, source_dir)
    return (l.groupBy("AccountId", "TransactionDate", "Amount", "LocationId", "EmployeeId")
            .agg(F.min("ID").alias("first_id"), F.count(F.lit(1)).alias("id_count"))
            .where(F.col("id_count") >= 2)
            .select("first_id", "AccountId", "TransactionDate", "Amount", "LocationId", "EmployeeId",
                    "id_count"))


FIRST_TRANSACTION_PER_ACCOUNT_MONTH_SQL = LEDGER_CTE + """,
r AS (SELECT *, CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start,
        row_number() OVER (PARTITION BY AccountId, date_trunc('month', TransactionDate)
                           ORDER BY TransactionDate, ID) AS rn,
        count(*) OVER (PARTITION BY AccountId, date_trunc('month', TransactionDate)) AS month_rows
      FROM l)
SELECT AccountId, month_start, ID, TransactionDate, Amount, month_rows FROM r WHERE rn = 1
"""


def first_transaction_per_account_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest transaction (ties to the smallest ID) per account and month, with the month's count.

    ``min`` over a (date, ID, amount) struct picks the row in one partial
    aggregation instead of a window over each group.
    """
    _, l = _ledger(spark, source_dir)
    first = F.min(F.struct("TransactionDate", "ID", "Amount")).alias("_first")
    return (l.groupBy("AccountId", month_start(F.col("TransactionDate")).alias("month_start"))
            .agg(first, F.count(F.lit(1)).alias("month_rows"))
            .select("AccountId", "month_start", "_first.ID", "_first.TransactionDate", "_first.Amount",
                    "month_rows"))


BALANCE_AS_OF_DATE_SQL = LEDGER_CTE + """
SELECT a.ID AS AccountID,
  CAST((SELECT sum(Amount) FROM l WHERE l.AccountId = a.ID AND l.TransactionDate <= DATE '2023-12-31')
       AS DECIMAL(18,2)) AS balance
FROM bank_account a
"""


def balance_as_of_date(spark: SparkSession, source_dir: str, as_of: _dt.date = _dt.date(2023, 12, 31)) -> DataFrame:
    """Balance of every source account as of ``as_of``, from all ledger history up to it."""
    src, l = _ledger(spark, source_dir, F.col("TransactionDate") <= F.lit(as_of))
    balances = l.groupBy("AccountId").agg(F.sum(_amount()).cast(MONEY).alias("balance"))
    return (src.account.select(F.col("ID").alias("AccountId"))
            .join(balances, "AccountId", "left")
            .select(F.col("AccountId").alias("AccountID"), "balance"))


MONTHLY_FLOWS_PIVOT_SQL = LEDGER_CTE + "\nSELECT AccountId, CAST(year(TransactionDate) AS INTEGER) AS year,\n" + \
    ",\n".join(f"  CAST(sum(Amount) FILTER (WHERE month(TransactionDate) = {m}) AS DECIMAL(18,2)) AS m{m:02d}"
               for m in range(1, 13)) + \
    ",\n  CAST(sum(Amount) AS DECIMAL(18,2)) AS year_net\nFROM l GROUP BY 1, 2\n"


def monthly_flows_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and year, the net amount of each month side by side (m01-m12) and the year's."""
    _, l = _ledger(spark, source_dir)
    m = F.month("TransactionDate")
    cols = [F.sum(F.when(m == k, _amount())).cast(MONEY).alias(f"m{k:02d}") for k in range(1, 13)]
    return (l.groupBy("AccountId", F.year("TransactionDate").alias("year"))
            .agg(*cols, F.sum(_amount()).cast(MONEY).alias("year_net")))


def approx_distinct_active_accounts(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct active accounts per month (HyperLogLog++).

    The sketch is idempotent, so repeated deliveries need no collapsing first.
    """
    src = Source(spark, source_dir)
    return (src.ledger.groupBy(month_start(F.col("TransactionDate")).alias("month_start"))
            .agg(F.approx_count_distinct("AccountId", rsd).cast("double").alias("active_accounts_estimate")))


def approx_top_locations(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Locations carrying at least ``share`` of a month's located transactions.

    Counts are exact: a per-(month, location) count is a partial aggregation
    whose shuffle holds one row per location and month per task, so it stays
    bounded without a sketch; the threshold join is against one row per month.
    """
    _, l = _ledger(spark, source_dir, F.col("LocationId").isNotNull())
    counts = (l.groupBy(month_start(F.col("TransactionDate")).alias("month_start"), "LocationId")
              .agg(F.count(F.lit(1)).alias("_n")))
    totals = counts.groupBy("month_start").agg(F.sum("_n").alias("_total"))
    return (counts.join(F.broadcast(totals), "month_start")
            .where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select("month_start", "LocationId", F.col("_n").cast("double").alias("estimated_rows")))


ACCOUNT_LIFETIME_SQL = LEDGER_CTE + """,
ids AS (SELECT ID FROM bank_account UNION SELECT ID FROM account_extract),
x AS (SELECT AccountId, min(TransactionDate) AS f, max(TransactionDate) AS t, count(*) AS n FROM l
      WHERE TransactionDate BETWEEN DATE '2000-01-01' AND DATE '2029-12-31' GROUP BY 1)
SELECT ids.ID AS AccountID, ids.ID IN (SELECT ID FROM bank_account) AS in_first_state,
  ids.ID IN (SELECT ID FROM account_extract WHERE ExtractDate = DATE '2025-02-03') AS in_latest_extract,
  x.f AS first_date, x.t AS last_date, coalesce(x.n, 0) AS transactions
FROM ids LEFT JOIN x ON x.AccountId = ids.ID
"""


def account_lifetime(spark: SparkSession, source_dir: str, latest_extract: str = "2025-02-03") -> DataFrame:
    """Per account: presence in the first state and the latest extract, and its activity span."""
    src, l = _ledger(spark, source_dir, in_calendar(F.col("TransactionDate")))
    first = src.account.select(F.col("ID").alias("AccountID"), F.lit(True).alias("_first"))
    extract = src.extract.select(F.col("ID").alias("AccountID"),
                                 (F.col("ExtractDate") == F.lit(latest_extract)).alias("_latest"))
    ids = (first.select("AccountID", "_first", F.lit(False).alias("_latest"))
           .unionByName(extract.select("AccountID", F.lit(False).alias("_first"), "_latest"))
           .groupBy("AccountID").agg(F.max("_first").alias("in_first_state"),
                                     F.max("_latest").alias("in_latest_extract")))
    activity = (l.groupBy(F.col("AccountId").alias("AccountID"))
                .agg(F.min("TransactionDate").alias("first_date"), F.max("TransactionDate").alias("last_date"),
                     F.count(F.lit(1)).alias("transactions")))
    return (ids.join(activity, "AccountID", "left")
            .select("AccountID", "in_first_state", "in_latest_extract", "first_date", "last_date",
                    F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions")))


ENRICHED_LEDGER_SQL = """
SELECT l.ID, l.AccountId, a.CustomerId, a.CurrencyId, l.EmployeeId, l.TransactionDate, l.Amount,
  lt.Name AS TransactionType
FROM account_details l JOIN bank_account a ON a.ID = l.AccountId
JOIN bank_customer c ON c.ID = a.CustomerId JOIN bank_currency cu ON cu.ID = a.CurrencyId
JOIN bank_employee e ON e.ID = l.EmployeeId JOIN bank_location loc ON loc.ID = l.LocationId
JOIN location_type lt ON lt.ID = loc.LocationTypeId
"""


def enriched_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows (every delivery) joined to all six parents; rows missing any parent drop out.

    Parents are first combined at their own grain (account with customer and
    currency, location with its type), so the ledger meets three joins.
    """
    src = Source(spark, source_dir)
    accounts = (src.account.select(F.col("ID").alias("AccountId"), "CustomerId", "CurrencyId")
                .join(src.customer.select(F.col("ID").alias("CustomerId")), "CustomerId")
                .join(F.broadcast(src.currency.select(F.col("ID").alias("CurrencyId"))), "CurrencyId"))
    locations = (src.location_table.select(F.col("ID").alias("LocationId"), "LocationTypeId")
                 .join(F.broadcast(src.location_type.select(F.col("ID").alias("LocationTypeId"),
                                                            F.col("Name").alias("TransactionType"))),
                       "LocationTypeId"))
    employees = src.employee.select(F.col("ID").alias("EmployeeId"))
    return (src.ledger.join(accounts, "AccountId").join(employees, "EmployeeId").join(locations, "LocationId")
            .select("ID", "AccountId", "CustomerId", "CurrencyId", "EmployeeId", "TransactionDate", "Amount",
                    "TransactionType"))


UNUSUAL_TRANSACTIONS_SQL = LEDGER_CTE + """,
v AS (SELECT * FROM l WHERE Amount IS NOT NULL AND Amount <> 0),
n AS (SELECT AccountId, count(*) AS n FROM v GROUP BY 1),
r AS (SELECT v.*, n.n, row_number() OVER (PARTITION BY v.AccountId ORDER BY v.Amount) AS rn
      FROM v JOIN n USING (AccountId)),
m AS (SELECT AccountId, max(Amount) FILTER (WHERE rn = (n + 1) // 2) AS med, max(n) AS n FROM r GROUP BY 1),
d AS (SELECT v.*, abs(v.Amount - m.med) AS dev, m.med, m.n FROM v JOIN m USING (AccountId)),
dr AS (SELECT *, row_number() OVER (PARTITION BY AccountId ORDER BY dev) AS drn FROM d),
mad AS (SELECT AccountId, max(dev) FILTER (WHERE drn = (n + 1) // 2) AS mad FROM dr GROUP BY 1)
SELECT d.ID, d.AccountId, d.TransactionDate, d.Amount, CAST(d.med AS DECIMAL(18,2)) AS median,
  CAST(mad.mad AS DECIMAL(18,2)) AS mad
FROM d JOIN mad USING (AccountId)
WHERE d.n >= 20 AND mad.mad > 0 AND d.dev > 10 * mad.mad
"""


def unusual_transactions(spark: SparkSession, source_dir: str, min_rows: int = 20,
                         factor: int = 10) -> DataFrame:
    """Transactions far from their account's median by a median-absolute-deviation rule.

    Median and MAD are exact lower medians (the ceil(n/2)-th smallest value),
    found with the distributed order-statistic operator, so an account holding
    a large share of the ledger is still split across many tasks.
    """
    from kontora.operators.ranks import kth_smallest

    _, l = _ledger(spark, source_dir, _amount() != 0)
    # All later steps read these rows; freeze them once instead of re-running the ID collapse.
    values = stage(l.select("ID", "AccountId", "TransactionDate", "Amount"))
    counts = values.groupBy("AccountId").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    targets = counts.select("AccountId", F.lit("median").alias("_target"),
                            F.expr("(_n + 1) div 2").alias("_k"))
    # Accounts with fewer rows have no target, hence no median, and drop out with the next join.
    medians = stage(kth_smallest(values.select("AccountId", "Amount"), ["AccountId"], "Amount", targets).select(
        "AccountId", F.col("Amount").alias("median")))
    deviations = values.join(medians, "AccountId").withColumn(
        "_dev", F.abs(F.col("Amount") - F.col("median")))
    mads = stage(kth_smallest(deviations.select("AccountId", "_dev"), ["AccountId"], "_dev", targets).select(
        "AccountId", F.col("_dev").alias("mad")))
    # Both are joined by account first, so that the transactions meet one small table.
    return (values.join(medians.join(mads, "AccountId"), "AccountId")
            .where((F.col("mad") > 0) & (F.abs(F.col("Amount") - F.col("median")) > F.lit(factor) * F.col("mad")))
            .select("ID", "AccountId", "TransactionDate", "Amount", F.col("median").cast(MONEY),
                    F.col("mad").cast(MONEY)))


ATM_OUTFLOWS_MONTHLY_SQL = LEDGER_CTE + """
SELECT l.AccountId, CAST(date_trunc('month', l.TransactionDate) AS DATE) AS month_start, count(*) AS atm_count,
  CAST(sum(l.Amount) AS DECIMAL(18,2)) AS atm_amount
FROM l JOIN bank_location loc ON loc.ID = l.LocationId JOIN location_type lt ON lt.ID = loc.LocationTypeId
WHERE l.Amount < 0 AND upper(rtrim(lt.Name)) = 'ATM'
GROUP BY 1, 2
"""


def atm_outflows_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and month: number and sum of cash withdrawals at ATM locations.

    Other rows are dropped first, so only withdrawals are shuffled. Most accounts have few in a
    month; dealt by account and month to small shares, they are added up where they arrive.
    """
    src = Source(spark, source_dir)
    outflows = src.ledger.where(is_outflow(_amount()) & F.col("LocationId").isNotNull())
    withdrawals = outflows.join(atm_location_ids(src.location_table, src.location_type), "LocationId", "left_semi")
    monthly = distinct_transactions(withdrawals).select(
        "AccountId", month_start(F.col("TransactionDate")).alias("month_start"), "Amount")
    return (dealt(monthly, "AccountId", "month_start").groupBy("AccountId", "month_start")
            .agg(F.count(F.lit(1)).alias("atm_count"), F.sum(_amount()).cast(MONEY).alias("atm_amount")))
