"""Daily account snapshot, its incremental restatement for late rows, the
month-by-month backfill of the monthly snapshot, and the daily replay of the
incremental fact load.

The daily snapshot corrects the incremental fact: it has its own table, one
row per account and active day, counts each transaction ID once, keeps rows
without a location, and carries the whole history into the balance.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.dates import CALENDAR_END, CALENDAR_START, utc_date
from kontora.functions.flows import FACT_MEASURE_COLUMNS, fact_measures
from kontora.operators.keys import assign_keys
from kontora.operators.ledger import dealt, distinct_transactions, flag_channel
from kontora.plans.changes import account_history, account_states
from kontora.plans.dimensions import build_dimensions
from kontora.plans.facts import conform_fact, incremental_fact_rows, period_flows, period_measures, with_group_balance
from kontora.runtime import default_warehouse, release_copies, stage
from kontora.sources.reader import Source
from kontora.sources.schemas import FACT_ACCOUNT_DETAILS, MONEY
from kontora.sources.store import TableStore, bucket, dealt_to_buckets

DAILY_SNAPSHOT = "fact.DailyAccountSnapshot"
FIRST_SNAPSHOT = "fact.FirstDailyAccountSnapshot"
RECORDED_BEFORE = "snapshot.recorded_before"
MONTHLY_SNAPSHOT = "fact.MonthlyAccountSnapshot"
SNAPSHOT_COLUMNS = ["AccountID", "DateKey", "CurrentBalance", *FACT_MEASURE_COLUMNS]


# ---- daily snapshot -------------------------------------------------------------------------

def daily_measures(ledger: DataFrame, account: DataFrame, location: DataFrame,
                   location_type: DataFrame, to_buckets: bool = False) -> DataFrame:
    """Per source account and active calendar day: balance and the six flow measures.

    Each transaction ID counts once; rows without a known location still
    count as ordinary flows.
    """
    ids = account.select(F.col("ID").alias("AccountID"))
    return period_measures(ledger, ids, location, location_type, F.col("TransactionDate"), once=True, to_buckets=to_buckets)


def version_key(rows: DataFrame, history: DataFrame, date_col: str = "DateKey") -> DataFrame:
    """Attach the AccountKey of the version valid on ``date_col``, else the earliest version.

    An account's versions (one per change across the source states, a short
    list) are gathered into one array and joined once, so picking the version
    needs neither a range join nor a second shuffle.
    """
    versions = history.groupBy("AccountID").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "valid_to", "AccountKey"))).alias("_v"))
    d = F.col(date_col)
    valid = F.filter("_v", lambda v: (v["valid_from"] <= d) & (v["valid_to"].isNull() | (d < v["valid_to"])))
    key = F.coalesce(F.try_element_at(valid, F.lit(1))["AccountKey"],
                     F.try_element_at(F.col("_v"), F.lit(1))["AccountKey"])
    return rows.join(versions, "AccountID", "left").withColumn("AccountKey", key).drop("_v")


def build_monthly_snapshot_versioned(src: Source) -> DataFrame:
    ids = src.account.select(F.col("ID").alias("AccountID"))
    measures = period_measures(src.ledger, ids, src.location_table, src.location_type,
                               F.last_day("TransactionDate"), once=True)
    history = account_history(account_states(src.account, src.extract))
    return version_key(measures, history).select("AccountKey", *SNAPSHOT_COLUMNS)


def monthly_snapshot_versioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected monthly account fact in its own table: each transaction ID counted once,
    rows without a location kept, and the account key of the version valid at month end
    (else the earliest version)."""
    src = Source(spark, source_dir)
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/daily")
    with store.transaction() as tx:
        tx.replace(MONTHLY_SNAPSHOT, build_monthly_snapshot_versioned(src), sort_within=["AccountID", "DateKey"])
    return store.read(MONTHLY_SNAPSHOT)


def build_daily_snapshot(src: Source) -> DataFrame:
    measures = daily_measures(src.ledger, src.account, src.location_table, src.location_type)
    history = account_history(account_states(src.account, src.extract))
    return version_key(measures, history).select("AccountKey", *SNAPSHOT_COLUMNS)


def daily_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected daily account fact, written to its own table and read back."""
    src = Source(spark, source_dir)
    snapshot = stage(build_daily_snapshot(src))
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/daily")
    with store.transaction() as tx:
        tx.replace(DAILY_SNAPSHOT, snapshot, sort_within=["AccountID", "DateKey"])
    return store.read(DAILY_SNAPSHOT)


# ---- restatement for late rows ----------------------------------------------------------

def _add_balances(opening: Column, partial: Column) -> Column:
    """NULL only when both are NULL (no non-NULL amount anywhere)."""
    return F.when(opening.isNull() & partial.isNull(), F.lit(None)).otherwise(
        F.coalesce(opening, F.lit(0)) + F.coalesce(partial, F.lit(0))).cast(MONEY)


def restate(snapshot: DataFrame, old_rows: DataFrame, new_rows: DataFrame, account: DataFrame,
            location: DataFrame, location_type: DataFrame) -> DataFrame:
    """Bring a daily snapshot (by AccountID) up to date with newly recorded rows.

    See ``restated``; no ID may be in both row sets.
    """
    return restated(snapshot, old_rows, new_rows, account, location, location_type).select(*SNAPSHOT_COLUMNS)


def restated(snapshot: DataFrame, old_rows: DataFrame, new_rows: DataFrame, account: DataFrame,
             location: DataFrame, location_type: DataFrame) -> DataFrame:
    """The snapshot with new rows added, and for each row whether it was there before (``was_there``)
    and whether any of its measures has changed (``has_changed``).

    The stored days already hold the sums of the older rows, so only the new rows are added up
    per day. A day's balance is the stored balance up to that day plus the new amounts up to it.
    Of the older rows only those dated before the calendar are read, since no stored day may
    follow them yet.
    """
    none = F.lit(None).cast(MONEY)
    stored = snapshot.select("AccountID", "DateKey", F.col("CurrentBalance").alias("_stored"), none.alias("_net"),
                             *FACT_MEASURE_COLUMNS, F.lit(True).alias("_was"))
    new = period_flows(new_rows, location, location_type, F.col("TransactionDate"), once=True).select(
        "AccountID", "DateKey", none.alias("_stored"), "_net", *FACT_MEASURE_COLUMNS, F.lit(False).alias("_was"))
    # One balance per account for the day before the calendar begins.
    opening = (distinct_transactions(old_rows.where(F.col("TransactionDate") < F.lit(CALENDAR_START)))
               .groupBy(F.col("AccountId").alias("AccountID")).agg(F.sum("Amount").cast(MONEY).alias("_stored"))
               .select("AccountID", F.lit(CALENDAR_START - _dt.timedelta(days=1)).alias("DateKey"), "_stored",
                       none.alias("_net"), *[F.lit(0).cast(new.schema[c].dataType).alias(c) for c in FACT_MEASURE_COLUMNS],
                       F.lit(False).alias("_was")))
    moved = F.col("InflowTransactionsQuantity") + F.col("OutflowTransactionsQuantity") > 0
    known = account.select(F.col("ID").alias("AccountID"), F.lit(True).alias("_known")).distinct()
    # An account has at most a few rows for each day, so one shuffle by account serves all that follows.
    rows = (dealt_to_buckets(stored.unionByName(new).unionByName(opening), "AccountID")
            .join(known, "AccountID", "left").where(F.col("_was") | F.col("_known")))
    days = rows.groupBy("AccountID", "DateKey").agg(
        F.max("_stored").alias("_stored"), F.sum("_net").alias("_net"), F.max("_was").alias("was_there"),
        F.max(~F.col("_was") & moved).alias("_moved"),
        *[F.sum(c).cast(new.schema[c].dataType).alias(c) for c in FACT_MEASURE_COLUMNS])
    so_far = Window.partitionBy("AccountID").orderBy("DateKey").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = _add_balances(F.last("_stored", ignorenulls=True).over(so_far), F.sum("_net").over(so_far))
    changed = F.col("was_there") & (F.col("_moved") | ~F.col("CurrentBalance").eqNullSafe(F.col("_stored")))
    return (days.withColumn("CurrentBalance", balance)
            .where(F.col("DateKey").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
            .select(*SNAPSHOT_COLUMNS, "was_there", changed.alias("has_changed")))


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that are new or differ in any measure from ``before``."""
    b = before.select("AccountID", "DateKey", *[F.col(c).alias(f"_b_{c}") for c in SNAPSHOT_COLUMNS[2:]],
                      F.lit(True).alias("_was"))
    joined = after.join(b, ["AccountID", "DateKey"], "left")
    differs = None
    for c in SNAPSHOT_COLUMNS[2:]:
        d = ~F.col(c).eqNullSafe(F.col(f"_b_{c}"))
        differs = d if differs is None else differs | d
    kind = F.when(F.col("_was").isNull(), F.lit("added")).when(differs, F.lit("changed"))
    return (joined.withColumn("change_kind", kind).where(F.col("change_kind").isNotNull())
            .select("AccountID", "DateKey", "change_kind", *SNAPSHOT_COLUMNS[2:]))


def restate_stored(tx, table: str, old_rows: DataFrame, new_rows: DataFrame, account: DataFrame, source: Source) -> None:
    """Restate a stored snapshot that is split by account; folders without new rows stay as they are."""
    accounts = new_rows.select(F.col("AccountId").alias("AccountID")).distinct()
    known = accounts.join(account.select(F.col("ID").alias("AccountID")), "AccountID", "left_semi")

    def merge(snapshot: DataFrame) -> DataFrame:
        return restate(snapshot, old_rows, new_rows, account, source.location_table, source.location_type)

    tx.replace_touched(table, known, merge, sort_within=["AccountID", "DateKey"], gathered=True)


def _instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def take_late_rows(source: Source, store: TableStore, first_before: int) -> None:
    """Bring the stored daily snapshot up to date with the ledger.

    The first run builds the snapshot from rows recorded before ``first_before`` (microseconds
    since 1970, UTC) and keeps that state under a name of its own. Every run then adds the rows
    recorded since the last one. The snapshot and the time up to which it holds all rows are
    published together, so a stopped run starts again without counting a row twice, and
    a run without new rows writes nothing.
    """
    rows = source.ledger
    if store.property(RECORDED_BEFORE) is None:
        first = daily_measures(rows.where(F.col("RecordedAt") < _instant(first_before)), source.account,
                               source.location_table, source.location_type, to_buckets=True)
        with store.transaction() as tx:
            tx.replace(DAILY_SNAPSHOT, first, sort_within=["AccountID", "DateKey"], split_by=bucket("AccountID"), gathered=True)
            tx.tables[FIRST_SNAPSHOT] = tx.tables[DAILY_SNAPSHOT]  # the same files; later changes write new ones
            tx.set_property(RECORDED_BEFORE, str(first_before))
    since = int(store.property(RECORDED_BEFORE))
    latest = source.ledger.where(F.col("RecordedAt") >= _instant(since)).agg(F.max(F.unix_micros("RecordedAt"))).collect()[0][0]
    if latest is None:
        return
    recorded = F.col("RecordedAt")
    new_rows = rows.where((recorded >= _instant(since)) & (recorded <= _instant(latest)))
    with release_copies(store.spark), store.transaction() as tx:
        restate_stored(tx, DAILY_SNAPSHOT, rows.where(recorded < _instant(since)), new_rows, source.account, source)
        tx.set_property(RECORDED_BEFORE, str(latest + 1))


def daily_snapshot_late_restatement(spark: SparkSession, source_dir: str,
                                    recorded_before: str = "2024-07-01T00:00:00") -> DataFrame:
    """Account-days that rows recorded from a cut-off on have added to the daily snapshot, or changed in it.

    The cut-off is a UTC time, whatever the session time zone. The snapshot is stored and
    goes on from where the last run with the same cut-off ended.
    """
    cutoff = int(_dt.datetime.fromisoformat(recorded_before).replace(tzinfo=_dt.timezone.utc).timestamp()) * 1_000_000
    store = TableStore(spark, f"{default_warehouse(spark, source_dir)}/restatement/{cutoff}")
    take_late_rows(Source(spark, source_dir), store, cutoff)
    return snapshot_changes(store.read(FIRST_SNAPSHOT), store.read(DAILY_SNAPSHOT))


# ---- monthly snapshot, one month at a time -----------------------------------------------------

BACKFILL_FACT = "backfill.MonthlySnapshot"
BACKFILL_BALANCES = "backfill.ClosingBalances"
BACKFILL_LEDGER = "backfill.LedgerByMonth"
DONE_THROUGH = "backfill.done_through"


class StopRequested(RuntimeError):
    """Raised to stop a backfill after a given month (used to test restarts)."""


def _month_end(month: _dt.date) -> _dt.date:
    following = (month.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return following - _dt.timedelta(days=1)


def _prepare_backfill(src: Source, store: TableStore) -> None:
    """Stage the source accounts' ledger rows once, partitioned by month, with the ATM
    flag already attached, and the opening balances of rows dated before the calendar."""
    rows = (src.ledger.join(src.account.select(F.col("ID").alias("AccountId")), "AccountId", "left_semi")
            .select("AccountId", "TransactionDate", "Amount", "LocationId"))
    flagged = flag_channel(rows, src.location_table, src.location_type, "is_atm").select(
        "AccountId", "Amount", "is_atm", F.trunc("TransactionDate", "month").alias("month"))
    in_calendar = flagged.where(F.col("month").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))
    opening = (flagged.where(F.col("month") < F.lit(CALENDAR_START))
               .groupBy(F.col("AccountId").alias("AccountID"))
               .agg(F.sum("Amount").cast(MONEY).alias("balance")))
    with store.transaction() as tx:
        # Rebalancing groups rows by month for few files, and splits large months over tasks.
        tx.replace(BACKFILL_LEDGER, in_calendar.hint("rebalance", "month"), partition_by=["month"])
        tx.replace(BACKFILL_BALANCES, opening)
        tx.set(BACKFILL_FACT, [], src.spark.createDataFrame([], _snapshot_schema()).schema)
        tx.set_property(DONE_THROUGH, (CALENDAR_START - _dt.timedelta(days=1)).isoformat())


def backfill_monthly_snapshot(spark: SparkSession, source_dir: str, store: TableStore,
                              stop_after: _dt.date | None = None) -> None:
    """Load the monthly snapshot month by month, resumable after a stop.

    The ledger is staged once, partitioned by month, so each step reads only
    its own month's rows (partition pruning) and the closing balances stored
    by the previous step. A step publishes that month's fact rows, the new
    closing balances and the month as completed in one commit; a restart
    reads the last completed month and continues with the next month that
    has rows. Rows dated before the calendar enter once, as opening balances.
    """
    src = Source(spark, source_dir)
    if store.property(DONE_THROUGH) is None:
        _prepare_backfill(src, store)
    done = _dt.date.fromisoformat(store.property(DONE_THROUGH))
    staged = store.read(BACKFILL_LEDGER)
    months = [r[0] for r in staged.where(F.col("month") > F.lit(done)).select("month").distinct()
              .orderBy("month").collect()]
    for month in months:
        last = _month_end(month)
        flows = (store.read(BACKFILL_LEDGER).where(F.col("month") == F.lit(month))
                 .groupBy(F.col("AccountId").alias("AccountID"))
                 .agg(F.sum("Amount").alias("_net"), F.lit(True).alias("_active"),
                      *fact_measures(F.col("Amount"), F.col("is_atm"))))
        with store.transaction() as tx:
            prev = tx.read(BACKFILL_BALANCES).select("AccountID", "balance")
            step = flows.join(prev, "AccountID", "full_outer").select(
                "AccountID", _add_balances(F.col("balance"), F.col("_net")).alias("balance"),
                F.coalesce(F.col("_active"), F.lit(False)).alias("_active"), *FACT_MEASURE_COLUMNS)
            seg = tx.replace(BACKFILL_BALANCES, step)
            written = spark.read.schema(step.schema).parquet(f"{store.root}/{seg}")
            tx.append(BACKFILL_FACT, written.where("_active").select(
                "AccountID", F.lit(last).alias("DateKey"), F.col("balance").alias("CurrentBalance"),
                *FACT_MEASURE_COLUMNS))
            tx.set_property(DONE_THROUGH, last.isoformat())
        if stop_after is not None and month >= stop_after:
            raise StopRequested(f"stopped after {month}")
    with store.transaction() as tx:  # finished: the next run starts afresh, with rows that arrived since
        tx.set_property(DONE_THROUGH, None)


def _snapshot_schema() -> str:
    return ("AccountID bigint, DateKey date, CurrentBalance decimal(18,2), InflowTransactionsQuantity int, "
            "InflowAmount decimal(18,2), OutflowTransactionsQuantity int, OutflowAmount decimal(18,2), "
            "OutflowTransactionsQuantityATM int, OutflowAmountATM decimal(18,2)")


def monthly_snapshot_backfill_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run (or resume) the month-by-month backfill and return the monthly snapshot rows."""
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/backfill")
    backfill_monthly_snapshot(spark, source_dir, store)
    return store.read(BACKFILL_FACT)


# ---- daily replay of the incremental fact load --------------------------------------------

def replayed_fact(ledger: DataFrame, src: Source, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact table that running the incremental load once per arrival day would leave.

    A run on day t sees every row recorded up to t and adds the (account key,
    date) pairs not yet loaded. A pair is therefore loaded by the run of the
    first day any of its rows arrived, from the rows that arrived that day;
    later rows of the pair are never loaded, and each run's balance starts
    from zero. All runs are computed at once: rows are tagged with their
    arrival day, kept when it is their pair's first, and the balance is a
    running sum per account within each run. Keys follow run order.
    """
    arrival = ledger.withColumn("_run", utc_date(F.col("RecordedAt")))
    rows = incremental_fact_rows_by_run(arrival, src, dims)
    keyed = assign_keys(rows, "AccountDetailsKey",
                        ["_run", "AccountKey", "DateKey", "EmployeeKey", "TransactionType", "Amount"],
                        key_type="bigint")
    return conform_fact(keyed)


def incremental_fact_rows_by_run(ledger: DataFrame, src: Source, dims: dict[str, DataFrame]) -> DataFrame:
    """Incremental fact groups per run (arrival day ``_run``) with in-run balances."""
    nothing_loaded = src.spark.createDataFrame([], "AccountKey int, DateKey date")
    groups = incremental_fact_rows(ledger, src.account, src.customer, src.currency, src.employee,
                                   src.location_table, src.location_type, dims, nothing_loaded,
                                   extra_keys=["_run"])
    first_run = F.min("_run").over(Window.partitionBy("AccountKey", "DateKey"))
    kept = groups.withColumn("_first", first_run).where(F.col("_run") == F.col("_first")).drop("_first")
    return with_group_balance(kept, ["_run"])


def incremental_fact_daily_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact table after running the incremental fact load once per ledger arrival day."""
    src = Source(spark, source_dir)
    dims = build_dimensions(src, check=False)
    fact = dealt(replayed_fact(src.ledger, src, dims), "AccountKey", "DateKey")
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/replay")
    with store.transaction() as tx:
        tx.replace(FACT_ACCOUNT_DETAILS.name, fact, sort_within=["AccountKey", "DateKey"])
    return store.read(FACT_ACCOUNT_DETAILS.name)


# ---- reference SQL (DuckDB dialect) ---------------------------------------------------------

def daily_measures_sql(rows: str, p: str = "", period: str = "TransactionDate") -> str:
    """CTE text ending in ``{p}dmc``: snapshot measures per account and ``period`` (an
    expression of TransactionDate) over the ledger rows ``rows`` selects."""
    return f"""
{p}atm AS (SELECT loc.ID FROM bank_location loc JOIN location_type lt ON lt.ID = loc.LocationTypeId
        WHERE upper(rtrim(lt.Name)) = 'ATM'),
{p}x AS (SELECT r.*, coalesce(r.LocationId IN (SELECT ID FROM {p}atm), false) AS is_atm FROM ({rows}) r
      WHERE r.AccountId IN (SELECT ID FROM bank_account)),
{p}dd AS (SELECT AccountId, {period} AS DateKey, sum(Amount) AS net,
         count(*) FILTER (WHERE Amount > 0) AS ic, coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS ia,
         count(*) FILTER (WHERE Amount < 0) AS oc, coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS oa,
         count(*) FILTER (WHERE Amount < 0 AND is_atm) AS ac,
         coalesce(sum(Amount) FILTER (WHERE Amount < 0 AND is_atm), 0) AS aa
       FROM {p}x GROUP BY 1, 2),
{p}dm AS (SELECT AccountId AS AccountID, DateKey,
         CAST(sum(net) OVER (PARTITION BY AccountId ORDER BY DateKey) AS DECIMAL(18,2)) AS CurrentBalance,
         CAST(ic AS INTEGER) AS InflowTransactionsQuantity, CAST(ia AS DECIMAL(18,2)) AS InflowAmount,
         CAST(oc AS INTEGER) AS OutflowTransactionsQuantity, CAST(oa AS DECIMAL(18,2)) AS OutflowAmount,
         CAST(ac AS INTEGER) AS OutflowTransactionsQuantityATM, CAST(aa AS DECIMAL(18,2)) AS OutflowAmountATM
       FROM {p}dd),
{p}dmc AS (SELECT * FROM {p}dm WHERE DateKey BETWEEN DATE '2000-01-01' AND DATE '2029-12-31')"""


def _daily_snapshot_sql(period: str = "TransactionDate") -> str:
    from kontora.plans.changes import ACCOUNT_HISTORY_CTES

    return ACCOUNT_HISTORY_CTES + ",\n" + daily_measures_sql(
        "SELECT DISTINCT * FROM account_details", period=period) + """
SELECT coalesce(
         (SELECT min_by(h.AccountKey, h.valid_from) FROM h WHERE h.AccountID = dmc.AccountID
            AND h.valid_from <= dmc.DateKey AND (h.valid_to IS NULL OR dmc.DateKey < h.valid_to)),
         (SELECT min_by(h.AccountKey, h.valid_from) FROM h WHERE h.AccountID = dmc.AccountID)) AS AccountKey,
  dmc.*
FROM dmc
"""


DAILY_SNAPSHOT_SQL = _daily_snapshot_sql()

MONTHLY_SNAPSHOT_VERSIONED_SQL = _daily_snapshot_sql("last_day(TransactionDate)")

MONTHLY_SNAPSHOT_BACKFILL_BY_MONTH_SQL = """
WITH atm AS (SELECT loc.ID FROM bank_location loc JOIN location_type lt ON lt.ID = loc.LocationTypeId
             WHERE upper(rtrim(lt.Name)) = 'ATM'),
x AS (SELECT r.*, coalesce(r.LocationId IN (SELECT ID FROM atm), false) AS is_atm FROM account_details r
      WHERE r.AccountId IN (SELECT ID FROM bank_account)),
mm AS (SELECT AccountId, last_day(TransactionDate) AS DateKey, sum(Amount) AS net,
         count(*) FILTER (WHERE Amount > 0) AS ic, coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS ia,
         count(*) FILTER (WHERE Amount < 0) AS oc, coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS oa,
         count(*) FILTER (WHERE Amount < 0 AND is_atm) AS ac,
         coalesce(sum(Amount) FILTER (WHERE Amount < 0 AND is_atm), 0) AS aa
       FROM x WHERE TransactionDate <= DATE '2029-12-31' GROUP BY 1, 2),
b AS (SELECT *, sum(net) OVER (PARTITION BY AccountId ORDER BY DateKey) AS bal FROM mm)
SELECT AccountId AS AccountID, DateKey, CAST(bal AS DECIMAL(18,2)) AS CurrentBalance,
  CAST(ic AS INTEGER) AS InflowTransactionsQuantity, CAST(ia AS DECIMAL(18,2)) AS InflowAmount,
  CAST(oc AS INTEGER) AS OutflowTransactionsQuantity, CAST(oa AS DECIMAL(18,2)) AS OutflowAmount,
  CAST(ac AS INTEGER) AS OutflowTransactionsQuantityATM, CAST(aa AS DECIMAL(18,2)) AS OutflowAmountATM
FROM b WHERE DateKey >= DATE '2000-01-01'
"""

_LATE_CUT = "TIMESTAMPTZ '2024-07-01 00:00:00+00'"

DAILY_SNAPSHOT_LATE_RESTATEMENT_SQL = "WITH " + daily_measures_sql(
    "SELECT DISTINCT * FROM account_details") + ",\n" + daily_measures_sql(
    "SELECT DISTINCT * FROM account_details WHERE RecordedAt < " + _LATE_CUT, "first_") + """
SELECT f.AccountID, f.DateKey, CASE WHEN p.AccountID IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
  f.CurrentBalance, f.InflowTransactionsQuantity, f.InflowAmount, f.OutflowTransactionsQuantity, f.OutflowAmount,
  f.OutflowTransactionsQuantityATM, f.OutflowAmountATM
FROM dmc f LEFT JOIN first_dmc p USING (AccountID, DateKey)
WHERE p.AccountID IS NULL
   OR f.CurrentBalance IS DISTINCT FROM p.CurrentBalance
   OR f.InflowTransactionsQuantity IS DISTINCT FROM p.InflowTransactionsQuantity
   OR f.InflowAmount IS DISTINCT FROM p.InflowAmount
   OR f.OutflowTransactionsQuantity IS DISTINCT FROM p.OutflowTransactionsQuantity
   OR f.OutflowAmount IS DISTINCT FROM p.OutflowAmount
   OR f.OutflowTransactionsQuantityATM IS DISTINCT FROM p.OutflowTransactionsQuantityATM
   OR f.OutflowAmountATM IS DISTINCT FROM p.OutflowAmountATM
"""
