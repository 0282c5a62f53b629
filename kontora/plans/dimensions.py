"""Dimension loads: calendar, currency, employee, customer and account.

Each builder is a pure function from source DataFrames to the dimension with
its surrogate key; ``load_*`` jobs add the width and NOT NULL checks and
publish the table. City is a fixed reference list (a few hundred rows), the
only side these loads broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.dates import DEFAULT_START_YEAR, DEFAULT_YEARS, calendar_bounds, calendar_columns
from kontora.operators.checks import require_columns, require_keys, ruled
from kontora.operators.keys import assign_keys
from kontora.runtime import default_warehouse, stage
from kontora.sources.reader import Source
from kontora.sources.schemas import (
    DIM_ACCOUNT, DIM_CURRENCY, DIM_CUSTOMER, DIM_DATE, DIM_EMPLOYEE, TableSpec,
)
from kontora.sources.store import TableStore, bucket

CITY_ATTRIBUTES = ["CityName", "Region", "Population", "EastWest"]


def date_spine(spark: SparkSession, start: _dt.date, end: _dt.date, name: str = "DateKey") -> DataFrame:
    """Consecutive days from ``start`` up to, not including, ``end``; generated by
    ``spark.range``, so the days are spread over partitions without any input."""
    return spark.range(max((end - start).days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def date_dimension(spark: SparkSession, start_year: int = DEFAULT_START_YEAR,
                   years: int = DEFAULT_YEARS) -> DataFrame:
    """One row per day of ``years`` whole years from 1 January of ``start_year``."""
    start, end = calendar_bounds(start_year, years)
    days = date_spine(spark, start, end + _dt.timedelta(days=1))
    attrs = calendar_columns(F.col("DateKey"))
    return days.select("DateKey", *[c.alias(k) for k, c in attrs.items()])


def currency_dimension(currency: DataFrame) -> DataFrame:
    rows = currency.select(F.col("ID").alias("Currencyid"), "Code", "Name", "ShortName",
                           "CountryName")
    return assign_keys(rows, "CurrencyKey", ["Currencyid", "Code", "Name"], bucket_by="Currencyid")


def _with_city(people: DataFrame, city: DataFrame) -> DataFrame:
    cities = F.broadcast(city.select(F.col("ID").alias("CityId"), *CITY_ATTRIBUTES))
    return people.join(cities, "CityId", "inner")


def employee_dimension(employee: DataFrame, city: DataFrame) -> DataFrame:
    """Employees with their city's attributes; employees without a known city drop out."""
    rows = _with_city(employee, city).select(
        F.col("ID").alias("EmployeeID"), "FirstName", "LastName", "NationalIDNumber",
        "JobTitle", "DateOfBirth", "MaritalStatus", "Gender", "HireDate", *CITY_ATTRIBUTES)
    return assign_keys(rows, "EmployeeKey", ["EmployeeID"], bucket_by="EmployeeID")


def customer_dimension(customer: DataFrame, city: DataFrame) -> DataFrame:
    """Customers, active or not, with their city's attributes; RegionName stays NULL."""
    rows = _with_city(customer, city).select(
        F.col("ID").alias("CustomerId"), "FirstName", "LastName", "Gender",
        "NationalIDNumber", "DateOfBirth", F.lit(None).cast("string").alias("RegionName"),
        "PhoneNumber", "isActive", *CITY_ATTRIBUTES)
    return assign_keys(rows, "CustomerKey", ["CustomerId"], bucket_by="CustomerId")


def account_dimension(account: DataFrame) -> DataFrame:
    rows = account.select(F.col("ID").alias("AccountID"), "AccountNumber", "AllowedOverdraft")
    return assign_keys(rows, "AccountKey", ["AccountID", "AccountNumber"], bucket_by="AccountID")


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def checked(df: DataFrame, spec: TableSpec, freeze: bool = False) -> DataFrame:
    """Fail on NULL required columns or over-long strings, then return the rows.

    Keyed dimensions are a deterministic function of their source rows, so
    the check and a later write see the same rows; ``freeze`` stages inputs
    that are not.
    """
    rows = conform(df, spec)
    if freeze:
        rows = stage(rows)
    require_columns(rows, spec.name, spec.required, spec.widths)
    return rows


def build_dimensions(src: Source, start_year: int = DEFAULT_START_YEAR,
                     years: int = DEFAULT_YEARS, check: bool = True) -> dict[str, DataFrame]:
    """All five dimensions keyed by table name (not yet written).

    With ``check`` each is checked for its NOT NULL and width rules, as a load
    must before writing; lookups of keys alone can skip it.
    """
    built = {
        DIM_DATE.name: (date_dimension(src.spark, start_year, years), DIM_DATE),
        DIM_CURRENCY.name: (currency_dimension(src.currency), DIM_CURRENCY),
        DIM_EMPLOYEE.name: (employee_dimension(src.employee, src.city), DIM_EMPLOYEE),
        DIM_CUSTOMER.name: (customer_dimension(src.customer, src.city), DIM_CUSTOMER),
        DIM_ACCOUNT.name: (account_dimension(src.account), DIM_ACCOUNT),
    }
    return {name: checked(df, spec) if check else conform(df, spec) for name, (df, spec) in built.items()}


def by_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose write fails on the first one that breaks a NOT NULL or width rule of ``spec``."""
    return ruled(df, spec.name, spec.required, spec.widths)


#: How dimensions are split that later loads change in a few places.
SPLIT = {DIM_ACCOUNT.name: bucket("AccountID")}


def key_check(spec: TableSpec):
    """A check for rows as written: a unique key. Returns the highest one."""
    return lambda rows: require_keys(rows, spec.name, spec.key)


def _load_one(spark: SparkSession, source_dir: str, spec: TableSpec, build) -> DataFrame:
    src = Source(spark, source_dir)
    store = TableStore(spark, default_warehouse(spark, source_dir))
    with store.transaction() as tx:
        tx.replace(spec.name, by_rules(conform(build(src), spec), spec), check=key_check(spec), split_by=SPLIT.get(spec.name))
    return store.read(spec.name)


def load_currency_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency dimension: every source currency with a surrogate key, checked and published."""
    return _load_one(spark, source_dir, DIM_CURRENCY, lambda s: currency_dimension(s.currency))


def load_employee_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension flattened with city attributes, checked and published."""
    return _load_one(spark, source_dir, DIM_EMPLOYEE,
                     lambda s: employee_dimension(s.employee, s.city))


def load_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension flattened with city attributes, checked and published."""
    return _load_one(spark, source_dir, DIM_CUSTOMER,
                     lambda s: customer_dimension(s.customer, s.city))


def load_account_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial account dimension: id, number and overdraft with surrogate keys."""
    return _load_one(spark, source_dir, DIM_ACCOUNT, lambda s: account_dimension(s.account))


# ---- reference SQL (DuckDB dialect); keys follow the same order as the loads ----------------

DIM_CURRENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ID, Code, Name) AS INTEGER) AS CurrencyKey, ID AS Currencyid,
  Code, Name, ShortName, CountryName
FROM bank_currency
"""

DIM_EMPLOYEE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY e.ID) AS INTEGER) AS EmployeeKey, e.ID AS EmployeeID, e.FirstName,
  e.LastName, e.NationalIDNumber, e.JobTitle, e.DateOfBirth, e.MaritalStatus, e.Gender, e.HireDate,
  c.CityName, c.Region, c.Population, c.EastWest
FROM bank_employee e JOIN bank_city c ON c.ID = e.CityId
"""

DIM_CUSTOMER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cu.ID) AS INTEGER) AS CustomerKey, cu.ID AS CustomerId, cu.FirstName,
  cu.LastName, cu.Gender, cu.NationalIDNumber, cu.DateOfBirth, CAST(NULL AS VARCHAR) AS RegionName,
  cu.PhoneNumber, cu.isActive, c.CityName, c.Region, c.Population, c.EastWest
FROM bank_customer cu JOIN bank_city c ON c.ID = cu.CityId
"""

DIM_ACCOUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ID, AccountNumber NULLS FIRST) AS INTEGER) AS AccountKey,
  ID AS AccountID, AccountNumber, AllowedOverdraft
FROM bank_account
"""
