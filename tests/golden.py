"""A tiny bank whose results were worked out by hand.

All names, numbers and account details are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kontora.sources.schemas import SOURCE_SCHEMAS

D = dt.date
M = Decimal

CITY = [(1, "Alpha", "North", 1000, "E"), (2, "Beta", "South", 2000, "W")]
CURRENCY = [(1, "AAA", "Alpha unit", "AU", "Alphaland"), (2, "BBB", "Beta unit", "BU", "Betaland")]
CUSTOMER = [
    (10, "Ann", "Ash", "F", "1001", D(1980, 2, 29), "555-0100", True, 1),
    (11, "Bob", "Birch", "M", "1002", D(1990, 6, 1), "555-0101", True, 2),
    (12, "Cid", "Cedar", "M", "1003", D(2000, 1, 1), "555-0102", False, None),
]
EMPLOYEE = [
    (5, "Eve", "Elm", "2001", "Teller", D(1970, 1, 1), "S", "F", D(2000, 1, 1), 1),
    (6, "Fay", "Fir", "2002", "Teller", D(1971, 1, 1), "M", "F", D(2001, 1, 1), 2),
    (7, "Gus", "Gum", "2003", "Teller", D(1972, 1, 1), "S", "M", D(2002, 1, 1), 99),
]
LOCATION_TYPE = [(1, "ATM"), (2, "Branch")]
LOCATION = [(1, 1, 1, "1 Main St"), (2, 2, 2, "2 High St")]
ACCOUNT = [
    (100, "A-100", M("500"), 10, 1, 5),
    (101, "A-101", None, 11, 2, 6),
    (102, "A-102", M("0"), 10, 2, 5),
]
# (AccountId, TransactionDate, Amount, LocationId, EmployeeId)
LEDGER = [
    (100, D(1999, 12, 31), M("50.00"), 2, 5),
    (100, D(2020, 1, 5), M("1000.00"), 2, 5),
    (100, D(2020, 1, 10), M("-100.00"), 1, 5),
    (100, D(2020, 1, 10), M("-100.00"), 1, 5),
    (100, D(2020, 1, 10), M("-30.00"), 2, 6),
    (100, D(2020, 1, 31), M("200.00"), 1, 5),
    (100, D(2020, 3, 2), M("-20.00"), None, 5),
    (100, D(2020, 3, 15), M("0.00"), 2, 5),
    (101, D(2020, 2, 29), None, 2, 6),
    (101, D(2020, 3, 1), M("-40.00"), 1, 6),
]


def ledger_rows(rows=LEDGER, first_id: int = 1):
    out = []
    for i, (acc, day, amount, loc, emp) in enumerate(rows, start=first_id):
        recorded = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6, 0)) + dt.timedelta(seconds=i)
        out.append((i, acc, day, amount, loc, emp, recorded))
    return out


def write_source(spark, folder: str, **overrides) -> str:
    tables = {
        "bank_city": CITY, "bank_currency": CURRENCY, "bank_customer": CUSTOMER,
        "bank_employee": EMPLOYEE, "location_type": LOCATION_TYPE, "bank_location": LOCATION,
        "bank_account": ACCOUNT, "account_details": ledger_rows(),
        "account_extract": [],
    }
    tables.update(overrides)
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
