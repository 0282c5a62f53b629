"""Declared schemas of the source system and of the warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(28, 2)
OVERDRAFT = T.DecimalType(10, 3)


_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(),
    "tinyint": T.ByteType(), "string": T.StringType(), "date": T.DateType(),
    "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "double": T.DoubleType(),
}
_FIELD = re.compile(r"\s*(\w+)\s+(decimal\((\d+),(\d+)\)|\w+)\s*(?:,|$)")


def _struct(spec: str) -> T.StructType:
    """Schema from a column list such as ``"ID bigint, Amount decimal(18,2)"``."""
    fields = []
    for m in _FIELD.finditer(spec):
        name, type_name, precision, scale = m.groups()
        dt = (T.DecimalType(int(precision), int(scale)) if precision is not None
              else _SIMPLE_TYPES[type_name])
        fields.append(T.StructField(name, dt, True))
    return T.StructType(fields)


# Operational tables as the warehouse load reads them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "bank_city": _struct(
        "ID bigint, CityName string, Region string, Population int, EastWest string"
    ),
    "bank_currency": _struct(
        "ID bigint, Code string, Name string, ShortName string, CountryName string"
    ),
    "location_type": _struct("ID bigint, Name string"),
    "bank_location": _struct(
        "ID bigint, LocationTypeId bigint, CityId bigint, Address string"
    ),
    "bank_employee": _struct(
        "ID bigint, FirstName string, LastName string, NationalIDNumber string, "
        "JobTitle string, DateOfBirth date, MaritalStatus string, Gender string, "
        "HireDate date, CityId bigint"
    ),
    "bank_customer": _struct(
        "ID bigint, FirstName string, LastName string, Gender string, "
        "NationalIDNumber string, DateOfBirth date, PhoneNumber string, "
        "isActive boolean, CityId bigint"
    ),
    "bank_account": _struct(
        "ID bigint, AccountNumber string, AllowedOverdraft decimal(10,3), "
        "CustomerId bigint, CurrencyId bigint, EmployeeId bigint"
    ),
    "account_extract": _struct(
        "ID bigint, AccountNumber string, AllowedOverdraft decimal(10,3), "
        "CustomerId bigint, CurrencyId bigint, EmployeeId bigint, ExtractDate date"
    ),
    "account_limit_archive": _struct("ID bigint, AllowedOverdraft decimal(10,3), ExtractDate date"),
    "account_details": _struct(
        "ID bigint, AccountId bigint, TransactionDate date, Amount decimal(18,2), "
        "LocationId bigint, EmployeeId bigint, RecordedAt timestamp"
    ),
}

LEDGER_COLUMNS = [f.name for f in SOURCE_SCHEMAS["account_details"].fields]
ACCOUNT_COLUMNS = [f.name for f in SOURCE_SCHEMAS["bank_account"].fields]


# Warehouse tables. Each entry: schema, NOT NULL columns, string widths.
class TableSpec:
    def __init__(self, name: str, ddl: str, required: list[str], widths: dict[str, int]):
        self.name = name
        self.schema = _struct(ddl)
        self.required = required
        self.widths = widths

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


DIM_DATE = TableSpec(
    "dimension.Date",
    "DateKey date, Day tinyint, DaySuffix string, Weekday tinyint, WeekDayName string, "
    "IsWeekend boolean, IsHoliday boolean, HolidayText string, DOWInMonth tinyint, "
    "DayOfYear smallint, WeekOfMonth tinyint, WeekOfYear tinyint, ISOWeekOfYear tinyint, "
    "Month tinyint, MonthName string, Quarter tinyint, QuarterName string, Year int, "
    "MMYYYY string, MonthYear string, FirstDayOfMonth date, LastDayOfMonth date, "
    "FirstDayOfQuarter date, LastDayOfQuarter date, FirstDayOfYear date, LastDayOfYear date, "
    "FirstDayOfNextMonth date, FirstDayOfNextYear date",
    required=[
        "DateKey", "Day", "DaySuffix", "Weekday", "WeekDayName", "IsWeekend", "IsHoliday",
        "DOWInMonth", "DayOfYear", "WeekOfMonth", "WeekOfYear", "ISOWeekOfYear", "Month",
        "MonthName", "Quarter", "QuarterName", "Year", "MMYYYY", "MonthYear",
        "FirstDayOfMonth", "LastDayOfMonth", "FirstDayOfQuarter", "LastDayOfQuarter",
        "FirstDayOfYear", "LastDayOfYear", "FirstDayOfNextMonth", "FirstDayOfNextYear",
    ],
    widths={"DaySuffix": 2, "WeekDayName": 10, "HolidayText": 64, "MonthName": 10,
            "QuarterName": 6, "MMYYYY": 6, "MonthYear": 7},
)

DIM_CURRENCY = TableSpec(
    "dimension.Currency",
    "CurrencyKey int, Currencyid bigint, Code string, Name string, ShortName string, "
    "CountryName string",
    required=["CurrencyKey", "Currencyid"],
    widths={"Code": 5, "Name": 100, "ShortName": 20, "CountryName": 100},
)

DIM_EMPLOYEE = TableSpec(
    "dimension.Employee",
    "EmployeeKey int, EmployeeID bigint, FirstName string, LastName string, "
    "NationalIDNumber string, JobTitle string, DateOfBirth date, MaritalStatus string, "
    "Gender string, HireDate date, CityName string, Region string, Population int, "
    "EastWest string",
    required=["EmployeeKey", "EmployeeID", "FirstName", "LastName"],
    widths={"FirstName": 100, "LastName": 100, "NationalIDNumber": 15, "JobTitle": 50,
            "MaritalStatus": 1, "Gender": 1, "CityName": 100, "Region": 100, "EastWest": 1},
)

DIM_CUSTOMER = TableSpec(
    "dimension.Customer",
    "CustomerKey int, CustomerId bigint, FirstName string, LastName string, Gender string, "
    "NationalIDNumber string, DateOfBirth date, RegionName string, PhoneNumber string, "
    "isActive boolean, CityName string, Region string, Population int, EastWest string",
    required=["CustomerKey", "CustomerId", "FirstName", "LastName", "isActive"],
    widths={"FirstName": 100, "LastName": 100, "Gender": 1, "NationalIDNumber": 15,
            "RegionName": 100, "PhoneNumber": 20, "CityName": 100, "Region": 100,
            "EastWest": 1},
)

DIM_ACCOUNT = TableSpec(
    "dimension.Account",
    "AccountKey int, AccountID bigint, AccountNumber string, AllowedOverdraft decimal(10,3)",
    required=["AccountKey", "AccountID"],
    widths={"AccountNumber": 20},
)

FACT_ACCOUNT_DETAILS = TableSpec(
    "fact.AccountDetails",
    "AccountDetailsKey bigint, CustomerKey int, CurrencyKey int, EmployeeKey int, "
    "AccountKey int, DateKey date, CurrentBalance decimal(18,2), "
    "InflowTransactionsQuantity int, InflowAmount decimal(18,2), "
    "OutflowTransactionsQuantity int, OutflowAmount decimal(18,2), "
    "OutflowTransactionsQuantityATM int, OutflowAmountATM decimal(18,2)",
    required=["AccountDetailsKey", "CustomerKey", "CurrencyKey", "EmployeeKey", "AccountKey",
              "DateKey", "InflowTransactionsQuantity", "InflowAmount",
              "OutflowTransactionsQuantity", "OutflowAmount",
              "OutflowTransactionsQuantityATM", "OutflowAmountATM"],
    widths={},
)

WAREHOUSE_TABLES: list[TableSpec] = [
    DIM_DATE, DIM_CURRENCY, DIM_EMPLOYEE, DIM_CUSTOMER, DIM_ACCOUNT, FACT_ACCOUNT_DETAILS,
]

# Foreign keys of the fact: column -> dimension spec holding it as first column.
FACT_FOREIGN_KEYS = {
    "CustomerKey": DIM_CUSTOMER,
    "CurrencyKey": DIM_CURRENCY,
    "EmployeeKey": DIM_EMPLOYEE,
    "AccountKey": DIM_ACCOUNT,
    "DateKey": DIM_DATE,
}
