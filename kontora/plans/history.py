"""Scheduled refresh of the corrected warehouse: account history and daily account fact.

Each run takes one new source state. Keys of existing account versions never
change, only accounts with new ledger rows are recomputed, and both tables and
the run's report are published together or not at all.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.dates import CALENDAR_END, CALENDAR_START
from kontora.operators.checks import require_parents
from kontora.operators.keys import assign_keys
from kontora.plans.changes import ACCOUNT_HISTORY, FIRST_STATE_DATE, account_history, account_states
from kontora.plans.daily import SNAPSHOT_COLUMNS, restated, version_key
from kontora.plans.dimensions import date_spine
from kontora.plans.facts import max_key
from kontora.runtime import default_warehouse, release_copies, stage
from kontora.sources.reader import Source
from kontora.sources.schemas import FACT_ACCOUNT_DETAILS
from kontora.sources.store import TableStore

SNAPSHOT = "fact.DailySnapshot"
RUNS = "report.HistoryRuns"
LAST_STATE = "history.last_state"
HISTORY_SCHEMA = ("AccountKey int, AccountID bigint, AccountNumber string, AllowedOverdraft decimal(10,3), "
                  "valid_from date, valid_to date, is_current boolean")
RUNS_SCHEMA = ("run_date date, table_name string, rows_before bigint, rows_added bigint, rows_changed bigint, "
               "rows_after bigint")


def create_history(store: TableStore) -> None:
    """Empty tables, as before the first run."""
    types = {f.name: f.dataType.simpleString() for f in FACT_ACCOUNT_DETAILS.schema.fields} | {"AccountID": "bigint"}
    snapshot = ", ".join(f"{name} {types[name]}" for name in ["AccountKey", *SNAPSHOT_COLUMNS])
    with store.transaction() as tx:
        for name, schema in ((ACCOUNT_HISTORY, HISTORY_SCHEMA), (SNAPSHOT, snapshot), (RUNS, RUNS_SCHEMA)):
            tx.set(name, [], store.spark.createDataFrame([], schema).schema)
        tx.set_property(LAST_STATE, None)


def _start_of(day: _dt.date):
    """00:00 UTC of a day, whatever the session time zone."""
    return F.timestamp_micros(F.lit((day - _dt.date(1970, 1, 1)).days * 86_400_000_000))


def _with_stable_keys(history: DataFrame, before: DataFrame) -> DataFrame:
    """Known versions keep their AccountKey; new ones get keys after the largest."""
    known = before.select("AccountID", "valid_from", F.col("AccountKey").alias("_key"))
    rows = stage(history.drop("AccountKey").join(known, ["AccountID", "valid_from"], "left"))
    new = assign_keys(rows.where(F.col("_key").isNull()).drop("_key"), "AccountKey", ["AccountID", "valid_from"],
                      start=max_key(before, "AccountKey"), bucket_by="AccountID")
    kept = rows.where(F.col("_key").isNotNull()).withColumnRenamed("_key", "AccountKey")
    return kept.select(*before.columns).unionByName(new.select(*before.columns))


def _change_counts(before: DataFrame, after: DataFrame, key: list[str]) -> tuple[int, int, int, int]:
    """Rows before, rows with a new key, rows that differ in anything but AccountKey, rows after."""
    values = [c for c in after.columns if c not in (*key, "AccountKey")]
    old = before.select(*key, F.struct(*values).alias("_old"))
    joined = after.select(*key, F.struct(*values).alias("_new")).join(old, key, "left")
    is_new = F.col("_old").isNull()
    row = joined.agg(F.count(F.lit(1)), F.count_if(is_new),
                     F.count_if(~is_new & ~F.col("_new").eqNullSafe(F.col("_old")))).collect()[0]
    return before.count(), row[1], row[2], row[0]


def _rows_to_add(ledger: DataFrame, known: DataFrame, accounts: DataFrame, since: _dt.date) -> DataFrame:
    """Ledger rows recorded since a day, and all earlier rows of accounts that are not known yet."""
    # A copy of these few IDs has a known size, so that Spark need not shuffle the ledger to look them up.
    new = stage(accounts.join(known.select(F.col("AccountID").alias("ID")), "ID", "left_anti")
                .select(F.col("ID").alias("AccountId")))
    recorded = F.col("RecordedAt")
    earlier = ledger.where(recorded < _start_of(since)).join(new, "AccountId", "left_semi").select(*ledger.columns)
    return ledger.where(recorded >= _start_of(since)).unionByName(earlier)


def refresh_history(store: TableStore, source: Source, state_date: _dt.date, next_date: _dt.date | None = None) -> None:
    """Bring both tables up to the source state of ``state_date``.

    The run sees the ledger rows recorded before ``next_date``, all if it is None.
    Runs go in date order: one whose state is already in changes nothing. If a
    check fails, both tables stay as they were.
    """
    spark = store.spark
    last = store.property(LAST_STATE)
    if last is not None and state_date <= _dt.date.fromisoformat(last):
        return
    with release_copies(spark), store.transaction() as tx:
        history_before, snapshot_before = tx.read(ACCOUNT_HISTORY), tx.read(SNAPSHOT)
        states = stage(account_states(source.account, source.extract).where(F.col("state_date") <= F.lit(state_date)))
        tx.replace(ACCOUNT_HISTORY, _with_stable_keys(account_history(states), history_before))
        history = tx.read(ACCOUNT_HISTORY)

        ledger = source.ledger if next_date is None else source.ledger.where(F.col("RecordedAt") < _start_of(next_date))
        accounts = states.select("ID").distinct()
        if last is None:
            old_rows, new_rows = ledger.limit(0), ledger
        else:
            known = history_before.select("AccountID").distinct()
            old_rows = ledger.where((F.col("RecordedAt") < _start_of(state_date)) & (F.col("TransactionDate") < F.lit(CALENDAR_START)))
            old_rows = old_rows.join(known.withColumnRenamed("AccountID", "AccountId"), "AccountId", "left_semi")
            new_rows = _rows_to_add(ledger, known, accounts, state_date)
        snapshot = restated(snapshot_before.select(*SNAPSHOT_COLUMNS), old_rows, new_rows, accounts,
                            source.location_table, source.location_type)

        def check(written: DataFrame) -> tuple[int, int, int, int]:
            calendar = date_spine(spark, CALENDAR_START, CALENDAR_END + _dt.timedelta(days=1))
            require_parents(written, SNAPSHOT, {"AccountKey": (history, "AccountKey"), "DateKey": (calendar, "DateKey")})
            return tuple(written.agg(F.count_if("was_there"), F.count_if(~F.col("was_there")), F.count_if("has_changed"),
                                     F.count(F.lit(1))).collect()[0])

        # The files tell which rows are new or changed, so that counting them needs no comparison; readers don't see it.
        segment = tx.replace(SNAPSHOT, version_key(snapshot, history).select(*snapshot_before.columns, "was_there", "has_changed"),
                             sort_within=["AccountID", "DateKey"], check=check)
        tx.set(SNAPSHOT, [segment], snapshot_before.schema)
        report = [(state_date, ACCOUNT_HISTORY, *_change_counts(history_before, history, ["AccountID", "valid_from"])),
                  (state_date, SNAPSHOT, *tx.checked[SNAPSHOT])]
        tx.append(RUNS, spark.createDataFrame(report, RUNS_SCHEMA))
        tx.set_property(LAST_STATE, state_date.isoformat())


def warehouse_history_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start from empty tables, run the refresh once per source state, and report what each run changed."""
    source = Source(spark, source_dir)
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/scheduled")
    create_history(store)
    extracts = source.extract.select("ExtractDate").distinct().orderBy("ExtractDate").collect()
    dates = [FIRST_STATE_DATE, *[row.ExtractDate for row in extracts]]
    for state_date, next_date in zip(dates, [*dates[1:], None]):
        refresh_history(store, source, state_date, next_date)
    return store.read(RUNS)
