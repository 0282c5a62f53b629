"""Account facts: the monthly snapshot, the incremental daily load and the
corrected daily snapshot.

The monthly snapshot's closing balance is "all history up to the month end".
Instead of one correlated sum per output row, the ledger is aggregated once
to (account, month) -- net amount and the six flow measures -- and a running
sum over each account's months gives the balance. Months outside the
calendar are dropped only after the running sum, so older history still
counts toward the balance.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontora.functions.dates import CALENDAR_END, CALENDAR_START
from kontora.functions.flows import FACT_MEASURE_COLUMNS, fact_measures
from kontora.functions.text import text_key
from kontora.operators.checks import require_keys, ruled
from kontora.operators.keys import assign_keys
from kontora.operators.ledger import dealt, flag_channel, running_sum
from kontora.runtime import stage
from kontora.sources.schemas import (
    DIM_ACCOUNT, DIM_CURRENCY, DIM_CUSTOMER, DIM_EMPLOYEE, FACT_ACCOUNT_DETAILS, FACT_FOREIGN_KEYS,
)
from kontora.sources.store import dealt_to_buckets

KEY_COLUMNS = ["CustomerKey", "CurrencyKey", "EmployeeKey", "AccountKey"]


def period_flows(ledger: DataFrame, location: DataFrame, location_type: DataFrame, period: Column,
                 once: bool = False) -> DataFrame:
    """Net amount (``_net``) and the six flow measures per account and active period.

    With ``once``, each transaction ID counts once. Copies of an ID have the same account and
    date, so rows dealt by account and period need no second shuffle to be added up.
    """
    rows = ledger.select(*(["ID"] if once else []), F.col("AccountId").alias("AccountID"), period.alias("DateKey"),
                         "Amount", "LocationId")
    flagged = flag_channel(rows, location, location_type, "is_atm").drop("LocationId")
    if once:
        flagged = dealt(flagged, "AccountID", "DateKey").dropDuplicates(["AccountID", "DateKey", "ID"])
    return flagged.groupBy("AccountID", "DateKey").agg(
        F.sum("Amount").alias("_net"), *fact_measures(F.col("Amount"), F.col("is_atm")))


def period_measures(ledger: DataFrame, account_ids: DataFrame, location: DataFrame,
                    location_type: DataFrame, period: Column, start: _dt.date = CALENDAR_START,
                    end: _dt.date = CALENDAR_END, once: bool = False, to_buckets: bool = False) -> DataFrame:
    """Closing balance and the six flow measures per account and active period.

    ``period`` maps TransactionDate to the period's DateKey (the day itself, or
    the month's last day). Returns AccountID, DateKey, CurrentBalance and the
    measures for accounts in ``account_ids`` (a one-column ``AccountID`` frame)
    and periods whose DateKey lies in [start, end]. Every ledger row given
    counts, or each transaction ID once if ``once`` is set. With ``to_buckets``, the rows come
    dealt to the folders of a table that is split by ``bucket("AccountID")``.
    """
    per_period = period_flows(ledger, location, location_type, period, once)
    if to_buckets:
        per_period = dealt_to_buckets(per_period, "AccountID")
    balanced = running_sum(per_period, ["AccountID"], "DateKey", "_net", "CurrentBalance")
    in_calendar = balanced.where(F.col("DateKey").between(F.lit(start), F.lit(end)))
    return (in_calendar.join(account_ids, "AccountID", "left_semi")
            .select("AccountID", "DateKey", "CurrentBalance", *FACT_MEASURE_COLUMNS))


def monthly_measures(ledger: DataFrame, account: DataFrame, location: DataFrame,
                     location_type: DataFrame, start: _dt.date = CALENDAR_START,
                     end: _dt.date = CALENDAR_END) -> DataFrame:
    """Monthly snapshot measures by natural account id; every ledger row counts."""
    ids = account.select(F.col("ID").alias("AccountID"))
    return period_measures(ledger, ids, location, location_type,
                           F.last_day("TransactionDate"), start, end)


def monthly_snapshot_fact(measures: DataFrame, account: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Attach the four surrogate keys through the source account, then number the rows.

    Keys are looked up with left joins, so a missing dimension member shows as
    a NULL key, which the load's checks reject.
    """
    acct = account.select(F.col("ID").alias("AccountID"), "CustomerId", "CurrencyId", "EmployeeId")
    cust = dims[DIM_CUSTOMER.name].select("CustomerId", "CustomerKey")
    curr = dims[DIM_CURRENCY.name].select(F.col("Currencyid").alias("CurrencyId"), "CurrencyKey")
    emp = dims[DIM_EMPLOYEE.name].select(F.col("EmployeeID").alias("EmployeeId"), "EmployeeKey")
    acc = dims[DIM_ACCOUNT.name].select("AccountID", "AccountKey")
    rows = (measures.join(acct, "AccountID", "inner")
            .join(cust, "CustomerId", "left")
            .join(F.broadcast(curr), "CurrencyId", "left")
            .join(emp, "EmployeeId", "left")
            .join(acc, "AccountID", "left"))
    # Numbering uses its input twice; a copy of these few rows saves a second pass over the ledger.
    rows = stage(rows.select(*KEY_COLUMNS, "DateKey", "CurrentBalance", *FACT_MEASURE_COLUMNS))
    keyed = assign_keys(rows, "AccountDetailsKey", ["AccountKey", "DateKey"], key_type="bigint",
                        bucket_by="AccountKey")
    return conform_fact(keyed)


def conform_fact(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in FACT_ACCOUNT_DETAILS.schema.fields])


#: The stored fact has a folder for each year, so that a load reads the years it adds to.
FACT_YEAR = "year(DateKey)"


def fact_by_rules(df: DataFrame) -> DataFrame:
    """Fact rows whose write fails on the first NULL in a required column."""
    return ruled(df, FACT_ACCOUNT_DETAILS.name, FACT_ACCOUNT_DETAILS.required, {})


def fact_check(dims: dict[str, DataFrame]):
    """A check for fact rows as written: a unique AccountDetailsKey, and every dimension key
    present in the dimension that it points to. Returns the highest AccountDetailsKey."""
    return lambda fact: require_keys(
        fact, FACT_ACCOUNT_DETAILS.name, "AccountDetailsKey",
        {column: (dims[spec.name], spec.key) for column, spec in FACT_FOREIGN_KEYS.items()})


def ledger_years(ledger: DataFrame, start: _dt.date, end: _dt.date) -> list[int]:
    """The calendar years that the ledger has rows in."""
    dates = ledger.where(F.col("TransactionDate").between(F.lit(start), F.lit(end)))
    return sorted(row[0] for row in dates.select(F.year("TransactionDate")).distinct().collect())


def monthly_fact(src, dims: dict[str, DataFrame], start: _dt.date = CALENDAR_START,
                 end: _dt.date = CALENDAR_END) -> DataFrame:
    """The monthly account fact (not yet checked)."""
    measures = monthly_measures(src.ledger, src.account, src.location_table, src.location_type,
                                start, end)
    return monthly_snapshot_fact(measures, src.account, dims)


# ---- incremental daily fact --------------------------------------------------------------

def incremental_fact_rows(ledger: DataFrame, account: DataFrame, customer: DataFrame,
                          currency: DataFrame, employee: DataFrame, location: DataFrame,
                          location_type: DataFrame, dims: dict[str, DataFrame],
                          loaded: DataFrame, start: _dt.date = CALENDAR_START,
                          end: _dt.date = CALENDAR_END, extra_keys: list[str] | None = None) -> DataFrame:
    """Per-day fact rows for (AccountKey, DateKey) pairs not yet in ``loaded``.

    A ledger row is used only when its account, the account's customer and
    currency, its own employee, its location and the location's type exist in
    the source and in the dimensions, and its date is in the calendar. Rows are
    grouped by keys, date, amount and type name (case and trailing blanks
    ignored). The balance is the running sum of the groups' amounts per
    natural account id, each group once, computed from per-day totals so the
    window never holds more than one row per account and day. With
    ``extra_keys`` the rows are also grouped by those columns and returned
    without a balance.
    """
    extra = list(extra_keys or [])
    acct = (account.select(F.col("ID").alias("AccountId"), "CustomerId", "CurrencyId")
            .join(customer.select(F.col("ID").alias("CustomerId")), "CustomerId")
            .join(F.broadcast(currency.select(F.col("ID").alias("CurrencyId"))), "CurrencyId")
            .join(dims[DIM_CUSTOMER.name].select("CustomerId", "CustomerKey"), "CustomerId")
            .join(F.broadcast(dims[DIM_CURRENCY.name].select(
                F.col("Currencyid").alias("CurrencyId"), "CurrencyKey")), "CurrencyId")
            .join(dims[DIM_ACCOUNT.name].select(F.col("AccountID").alias("AccountId"),
                                                "AccountKey"), "AccountId")
            .select("AccountId", "CustomerKey", "CurrencyKey", "AccountKey"))
    emp = (employee.select(F.col("ID").alias("EmployeeId"))
           .join(dims[DIM_EMPLOYEE.name].select(F.col("EmployeeID").alias("EmployeeId"),
                                                "EmployeeKey"), "EmployeeId"))
    loc = (location.select(F.col("ID").alias("LocationId"), "LocationTypeId")
           .join(F.broadcast(location_type.select(F.col("ID").alias("LocationTypeId"),
                                                  text_key(F.col("Name")).alias("TransactionType"))),
                 "LocationTypeId")
           .select("LocationId", "TransactionType"))
    rows = (ledger.where(F.col("TransactionDate").between(F.lit(start), F.lit(end)))
            .select("AccountId", F.col("TransactionDate").alias("DateKey"), "Amount",
                    "LocationId", "EmployeeId", *extra)
            .join(acct, "AccountId").join(emp, "EmployeeId").join(loc, "LocationId"))
    pairs = loaded.select("AccountKey", "DateKey")
    # Nearly every row is a group of its own, so rows are dealt before they are grouped.
    unloaded = dealt(rows, "AccountKey", "DateKey").join(pairs, ["AccountKey", "DateKey"], "left_anti")
    groups = (unloaded.groupBy(*KEY_COLUMNS, "DateKey", "AccountId", "Amount", "TransactionType", *extra)
              .agg(*fact_measures(F.col("Amount"), F.col("TransactionType") == "ATM")))
    if extra:
        return groups
    return with_group_balance(groups)


def with_group_balance(groups: DataFrame, run_keys: list[str] | None = None) -> DataFrame:
    """Running sum of group amounts per natural account (and run), each group once.

    Groups are first summed per account and day, so the window holds at most
    one row per account and day however many groups a busy account has.
    """
    run = list(run_keys or [])
    days = groups.groupBy("AccountId", *run, "DateKey").agg(F.sum("Amount").alias("_day"))
    balances = running_sum(dealt(days, "AccountId", *run), ["AccountId", *run], "DateKey", "_day", "CurrentBalance").drop("_day")
    return groups.join(balances, ["AccountId", *run, "DateKey"])


def number_incremental_rows(rows: DataFrame, after: int) -> DataFrame:
    keyed = assign_keys(rows, "AccountDetailsKey",
                        ["AccountKey", "DateKey", "EmployeeKey", "TransactionType", "Amount"],
                        start=after, key_type="bigint")
    return conform_fact(keyed)


def max_key(df: DataFrame, key: str) -> int:
    value = df.agg(F.max(key)).collect()[0][0]
    return int(value) if value is not None else 0


def empty_fact(spark) -> DataFrame:
    return spark.createDataFrame([], FACT_ACCOUNT_DETAILS.schema)


__all__ = [
    "FACT_YEAR", "empty_fact", "fact_by_rules", "fact_check", "incremental_fact_rows", "ledger_years", "max_key",
    "monthly_fact", "monthly_measures", "monthly_snapshot_fact", "number_incremental_rows",
    "period_flows", "period_measures", "with_group_balance",
]
