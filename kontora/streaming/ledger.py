"""Structured Streaming jobs over the arriving ledger.

The ledger stream is a file stream over a landing folder: every Parquet file
whose name matches ``account_details*.parquet`` is an arrival. Each job runs
its micro-batches through ``foreachBatch`` into the warehouse table store,
with exactly-once effects:

* Repeated deliveries are dropped against the job's table of rows already
  taken. Copies of an ID carry the same ``RecordedAt``, so the lookup only
  reads stored rows inside the batch's ``RecordedAt`` range: segments whose
  recorded range does not overlap are skipped, and the filter is pushed into
  the Parquet scan of the rest, whatever the batch order.
* A batch's new rows, its result rows and the batch id are published in one
  catalog commit. A batch replayed after a stop finds its id already
  committed and is skipped; Spark's checkpoint then moves past it. Hence a
  restart neither loses nor double counts rows.

Monthly flows and arrivals are kept as appended partial aggregates and rolled up on
read. Daily flows, balances and the daily snapshot are current tables, split by month or
by the hash of the account; a batch rewrites only the folders that it touches. Either
way a batch costs work in proportion to what it brings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.dates import month_start, utc_date
from kontora.functions.flows import count_where, is_inflow, is_outflow
from kontora.operators.ledger import distinct_transactions, ordered_running_sum, time_slices
from kontora.plans.daily import daily_measures_sql, restate_stored
from kontora.runtime import default_warehouse, release_copies, stage
from kontora.sources.reader import Source, read_source
from kontora.sources.schemas import MONEY, OVERDRAFT, SOURCE_SCHEMAS
from kontora.sources.store import TableStore, bucket

LEDGER_FILES = "account_details*.parquet"
TAKEN = "stream.Taken"
PROGRESS = "stream.last_batch"


def ledger_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger as a stream of arriving files, read with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["account_details"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing.rstrip('/')}/{LEDGER_FILES}")


class LedgerJob:
    """A stream job: what to do with each batch's raw rows and its new rows."""

    tables: dict[str, str] = {}
    #: Columns of taken rows that later batches need.
    taken_columns = ["ID", "RecordedAt"]
    #: Whether ``apply`` needs no other columns of new rows; the table of taken rows then serves as their frozen copy.
    reads_taken = False

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store

    def setup(self, tx) -> None:
        for name, schema in self.tables.items():
            tx.set(name, [], self.spark.createDataFrame([], schema).schema)

    def apply(self, tx, raw: DataFrame, fresh: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def result(self) -> DataFrame:
        raise NotImplementedError

    # ---- exactly-once batch handling -------------------------------------------------------
    def prepare(self) -> None:
        if self.store.property(PROGRESS) is None:
            with self.store.transaction() as tx:
                ledger = self.spark.createDataFrame([], SOURCE_SCHEMAS["account_details"])
                tx.set(TAKEN, [], ledger.select(*self.taken_columns).schema)
                self.setup(tx)
                tx.set_property(PROGRESS, "-1")

    def last_batch(self) -> int:
        """The id of the last batch whose effects are published."""
        return int(self.store.property(PROGRESS, "-1"))

    def on_batch(self, raw: DataFrame, batch_id: int) -> None:
        if batch_id <= self.last_batch():
            return
        bounds = raw.agg(F.min(F.unix_micros("RecordedAt")), F.max(F.unix_micros("RecordedAt"))).collect()[0]
        if bounds[0] is None:
            with self.store.transaction() as tx:
                tx.set_property(PROGRESS, str(batch_id))
            return
        span = (int(bounds[0]), int(bounds[1]))
        with release_copies(self.spark), self.store.transaction(drop_replaced=True) as tx:
            taken = (tx.read(TAKEN, within=span)
                     .where(F.col("RecordedAt").between(F.timestamp_micros(F.lit(span[0])),
                                                        F.timestamp_micros(F.lit(span[1])))))
            fresh = distinct_transactions(raw).join(taken.select("ID"), "ID", "left_anti")
            if self.reads_taken:
                fresh = fresh.select(*self.taken_columns)
                segment = tx.append(TAKEN, fresh, sort_within=["RecordedAt"], bounds=span)
                self.apply(tx, raw, self.spark.read.schema(fresh.schema).parquet(f"{self.store.root}/{segment}"), batch_id)
            else:
                fresh = stage(fresh.select(*raw.columns))
                self.apply(tx, raw, fresh, batch_id)
                tx.append(TAKEN, fresh.select(*self.taken_columns), sort_within=["RecordedAt"], bounds=span)
            tx.set_property(PROGRESS, str(batch_id))

    def run(self, landing: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file that has arrived, then stop (resumes from the checkpoint)."""
        self.prepare()
        query = (ledger_stream(self.spark, landing, max_files_per_trigger).writeStream
                 .foreachBatch(self.on_batch)
                 .option("checkpointLocation", f"{self.store.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


# ---- ingest ---------------------------------------------------------------------------------

class LedgerIngest(LedgerJob):
    """Clean ledger table: each transaction ID once, seven columns unchanged."""

    taken_columns = SOURCE_SCHEMAS["account_details"].names
    reads_taken = True

    def apply(self, tx, raw, fresh, batch_id):
        return None

    def result(self) -> DataFrame:
        return self.store.read(TAKEN)


# ---- per-account daily flows ---------------------------------------------------------------

class DailyFlows(LedgerJob):
    """One table of totals, split by month: a batch rewrites the months that its rows fall into."""

    TOTALS = "stream.DailyFlows"
    SCHEMA = ("AccountId bigint, TransactionDate date, inflow_count bigint, inflow_amount decimal(18,2), "
              "outflow_count bigint, outflow_amount decimal(18,2), rows bigint")
    MONTH = "coalesce(12 * year(TransactionDate) + month(TransactionDate), 0)"

    def setup(self, tx) -> None:
        tx.set(self.TOTALS, [], self.spark.createDataFrame([], self.SCHEMA).schema, split_by=self.MONTH)

    def apply(self, tx, raw, fresh, batch_id):
        a = F.col("Amount")
        batch = fresh.select(
            "AccountId", "TransactionDate", is_inflow(a).cast("int").alias("inflow_count"),
            F.when(is_inflow(a), a).alias("inflow_amount"), is_outflow(a).cast("int").alias("outflow_count"),
            F.when(is_outflow(a), a).alias("outflow_amount"), F.lit(1).alias("rows"))
        measures = batch.columns[2:]
        types = {field.name: field.dataType for field in tx.read(self.TOTALS).schema}
        sums = [F.coalesce(F.sum(name), F.lit(0)).cast(types[name]).alias(name) for name in measures]
        tx.replace_touched(self.TOTALS, fresh, lambda totals: totals.unionByName(batch).groupBy(
            "AccountId", "TransactionDate").agg(*sums))

    def result(self) -> DataFrame:
        return self.store.read(self.TOTALS)


# ---- arrival monitor -------------------------------------------------------------------------

class ArrivalMonitor(LedgerJob):
    DELTAS = "stream.ArrivalParts"
    tables = {DELTAS: "arrival_day date, deliveries bigint, new_ids bigint, late_ids bigint, "
                      "max_delay_days int"}

    def apply(self, tx, raw, fresh, batch_id):
        day = utc_date(F.col("RecordedAt"))
        deliveries = raw.groupBy(day.alias("arrival_day")).agg(F.count(F.lit(1)).alias("deliveries"))
        delay = F.datediff(day, F.col("TransactionDate"))
        new = fresh.groupBy(day.alias("arrival_day")).agg(
            F.count(F.lit(1)).alias("new_ids"), count_where(delay > 2).alias("late_ids"),
            F.max(delay).cast("int").alias("max_delay_days"))
        tx.append(self.DELTAS, deliveries.join(new, "arrival_day", "left").select(
            "arrival_day", "deliveries", F.coalesce(F.col("new_ids"), F.lit(0)).alias("new_ids"),
            F.coalesce(F.col("late_ids"), F.lit(0)).alias("late_ids"), "max_delay_days"))

    def result(self) -> DataFrame:
        return self.store.read(self.DELTAS).groupBy("arrival_day").agg(
            F.sum("deliveries").cast("bigint").alias("deliveries"),
            F.sum("new_ids").cast("bigint").alias("new_ids"),
            (F.sum("deliveries") - F.sum("new_ids")).cast("bigint").alias("repeated"),
            F.sum("late_ids").cast("bigint").alias("late_ids"),
            F.max("max_delay_days").alias("max_delay_days"))


# ---- monthly flows that close 35 days after month end ---------------------------------------

class MonthlyFlowsWithLateness(LedgerJob):
    DELTAS = "stream.MonthlyFlowParts"
    CLOSED = "stream.ClosedMonths"
    CLOSED_BEFORE = "stream.closed_before"
    CLOSE_AFTER_DAYS = 35
    tables = {CLOSED: "AccountId bigint, month_start date, inflow_amount decimal(18,2), "
                      "outflow_amount decimal(18,2), on_time_rows bigint",
              DELTAS: "AccountId bigint, month_start date, inflow_amount decimal(28,2), "
                      "outflow_amount decimal(28,2), on_time_rows bigint, dropped_rows bigint"}

    def apply(self, tx, raw, fresh, batch_id):
        a = F.col("Amount")
        on_time = utc_date(F.col("RecordedAt")) <= F.date_add(F.last_day("TransactionDate"), self.CLOSE_AFTER_DAYS)
        part = fresh.withColumn("_ok", on_time).groupBy(
            "AccountId", month_start(F.col("TransactionDate")).alias("month_start")).agg(
            F.coalesce(F.sum(F.when(F.col("_ok") & is_inflow(a), a)), F.lit(0)).cast("decimal(28,2)")
            .alias("inflow_amount"),
            F.coalesce(F.sum(F.when(F.col("_ok") & is_outflow(a), a)), F.lit(0)).cast("decimal(28,2)")
            .alias("outflow_amount"),
            count_where(F.col("_ok")).alias("on_time_rows"), count_where(~F.col("_ok")).alias("dropped_rows"))
        tx.append(self.DELTAS, part)
        self._close_months(tx, raw)

    def _close_months(self, tx, raw: DataFrame) -> None:
        """Write the final flows of months that the latest arrival closes, each month once."""
        seen = raw.agg(F.max(utc_date(F.col("RecordedAt")))).collect()[0][0]
        # The month of this day is the first that is still open.
        open_from = (seen - _dt.timedelta(days=self.CLOSE_AFTER_DAYS)).replace(day=1)
        before = tx.properties.get(self.CLOSED_BEFORE)
        if before and open_from.isoformat() <= before:
            return
        closing = F.col("month_start") < F.lit(open_from)
        if before:
            closing &= F.col("month_start") >= F.lit(before).cast("date")
        final = self._rolled_up(tx.read(self.DELTAS).where(closing))
        tx.append(self.CLOSED, final.where("on_time_rows > 0").drop("dropped_rows"))
        tx.set_property(self.CLOSED_BEFORE, open_from.isoformat())

    def result(self) -> DataFrame:
        return self._rolled_up(self.store.read(self.DELTAS))

    @staticmethod
    def _rolled_up(parts: DataFrame) -> DataFrame:
        return parts.groupBy("AccountId", "month_start").agg(
            F.sum("inflow_amount").cast(MONEY).alias("inflow_amount"),
            F.sum("outflow_amount").cast(MONEY).alias("outflow_amount"),
            F.sum("on_time_rows").cast("bigint").alias("on_time_rows"),
            F.sum("dropped_rows").cast("bigint").alias("dropped_rows"))

    def closed_months(self) -> DataFrame:
        """Months written when they closed: their flows are final."""
        return self.store.read(self.CLOSED)


# ---- overdraft alerts in arrival order ----------------------------------------------------------

def split_balances(tx, name: str) -> None:
    """Let an empty table of balances be split by account."""
    tx.set(name, [], tx.read(name).schema, split_by=bucket("AccountId"))


def add_to_balances(tx, name: str, moves: DataFrame) -> None:
    """Add amounts (``AccountId``, ``balance``) to the stored balances of their accounts."""
    tx.replace_touched(name, moves, lambda balances: balances.unionByName(moves).groupBy("AccountId").agg(
        F.sum("balance").cast(MONEY).alias("balance")))


class OverdraftAlerts(LedgerJob):
    ALERTS = "stream.OverdraftAlerts"
    BALANCES = "stream.RunningBalances"
    tables = {ALERTS: "AccountID bigint, ID bigint, RecordedAt timestamp, balance_after decimal(18,2), "
                      "limit decimal(10,3)",
              BALANCES: "AccountId bigint, balance decimal(18,2)"}

    def __init__(self, spark, store, accounts: DataFrame):
        super().__init__(spark, store)
        self.limits = accounts.select(F.col("ID").alias("AccountId"),
                                      F.coalesce(F.col("AllowedOverdraft"), F.lit(0)).cast(OVERDRAFT).alias("limit"))

    def setup(self, tx) -> None:
        super().setup(tx)
        split_balances(tx, self.BALANCES)

    def apply(self, tx, raw, fresh, batch_id):
        rows = fresh.join(self.limits, "AccountId").withColumn("_at", F.unix_micros("RecordedAt"))
        prior = tx.read(self.BALANCES)
        amount = F.coalesce(F.col("Amount"), F.lit(0).cast(MONEY))
        slices, _ = time_slices(fresh.select(F.unix_micros("RecordedAt").alias("_at")), "_at")
        ran = ordered_running_sum(rows, "AccountId", ["RecordedAt", "ID"], amount, slices, "_run",
                                  lambda buckets: buckets.join(prior, "AccountId", "left")).withColumn(
            "_after", F.coalesce(F.col("balance"), F.lit(0)) + F.col("_run")).withColumn(
            "_before", F.col("_after") - amount)
        floor = -F.col("limit")
        alerts = ran.where((F.col("_after") < floor) & (F.col("_before") >= floor)).select(
            F.col("AccountId").alias("AccountID"), "ID", "RecordedAt",
            F.col("_after").cast(MONEY).alias("balance_after"), "limit")
        tx.append(self.ALERTS, alerts)
        add_to_balances(tx, self.BALANCES, rows.select("AccountId", amount.alias("balance")))

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)


# ---- large transaction alerts ------------------------------------------------------------------

class LargeTransactionAlerts(LedgerJob):
    ALERTS = "stream.LargeTransactionAlerts"
    THRESHOLD = "100000.00"
    WINDOW_SECONDS = 7 * 24 * 3600
    tables = {ALERTS: "ID bigint, AccountId bigint, Amount decimal(18,2), RecordedAt timestamp, "
                      "large_in_7_days bigint"}

    def apply(self, tx, raw, fresh, batch_id):
        large = fresh.where(F.abs(F.col("Amount")) >= F.lit(self.THRESHOLD).cast(MONEY)).select(
            "ID", "AccountId", "Amount", "RecordedAt", F.lit(True).alias("_new"))
        lo, hi = raw.agg(F.min(F.unix_micros("RecordedAt")), F.max(F.unix_micros("RecordedAt"))).collect()[0]
        since = F.timestamp_micros(F.lit(int(lo) - self.WINDOW_SECONDS * 1_000_000))
        earlier = (tx.read(self.ALERTS)
                   .where(F.col("RecordedAt").between(since, F.timestamp_micros(F.lit(int(hi)))))
                   .select("ID", "AccountId", "Amount", "RecordedAt", F.lit(False).alias("_new")))
        both = large.unionByName(earlier).withColumn("_t", F.unix_micros("RecordedAt"))
        # A row's count is the account's running count at its time, less the one just before the seven days.
        marks = F.array(F.struct(F.col("_t").alias("at"), F.lit(0).alias("mark"), F.lit(1).alias("adds")),
                        *[F.struct(at.alias("at"), F.lit(1).alias("mark"), F.lit(0).alias("adds")) for at in
                          (F.when(F.col("_new"), F.col("_t")),
                           F.when(F.col("_new"), F.col("_t") - self.WINDOW_SECONDS * 1_000_000 - 1))])
        events = both.select("ID", "AccountId", "_t", F.explode(marks).alias("_e")).select(
            "ID", "AccountId", "_t", "_e.*").where(F.col("at").isNotNull())
        day = F.floor(F.col("at") / 86_400_000_000)
        ran = ordered_running_sum(events, "AccountId", ["at", "mark"], F.col("adds"), day, "_count").where("mark = 1")
        counts = ran.groupBy("ID").agg((F.max("_count") - F.min("_count")).cast("bigint").alias("large_in_7_days"))
        counted = large.join(counts, "ID")
        tx.append(self.ALERTS, counted.select("ID", "AccountId", "Amount", "RecordedAt", "large_in_7_days"))

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)


# ---- daily snapshot kept current by merging batches ------------------------------------------

class DailySnapshotUpsert(LedgerJob):
    SNAPSHOT = "stream.DailySnapshot"
    # Restating an account needs its rows from before the calendar.
    taken_columns = ["ID", "AccountId", "TransactionDate", "Amount", "LocationId", "RecordedAt"]
    reads_taken = True
    tables = {SNAPSHOT: "AccountID bigint, DateKey date, CurrentBalance decimal(18,2), "
                        "InflowTransactionsQuantity int, InflowAmount decimal(18,2), "
                        "OutflowTransactionsQuantity int, OutflowAmount decimal(18,2), "
                        "OutflowTransactionsQuantityATM int, OutflowAmountATM decimal(18,2)"}

    def __init__(self, spark, store, source: Source):
        super().__init__(spark, store)
        self.source = source

    def setup(self, tx) -> None:
        super().setup(tx)
        tx.set(self.SNAPSHOT, [], tx.read(self.SNAPSHOT).schema, split_by=bucket("AccountID"))

    def apply(self, tx, raw, fresh, batch_id):
        restate_stored(tx, self.SNAPSHOT, self.store.read(TAKEN), fresh, self.source.account, self.source)

    def result(self) -> DataFrame:
        return self.store.read(self.SNAPSHOT)


# ---- entry points ----------------------------------------------------------------------------

def _run(spark: SparkSession, source_dir: str, name: str, make) -> LedgerJob:
    store = TableStore(spark, f"{default_warehouse(spark, source_dir)}/streams/{name}")
    job = make(store)
    job.run(source_dir)
    return job


def stream_ledger_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest arriving ledger files into a clean table, each transaction ID once."""
    return _run(spark, source_dir, "ingest", lambda s: LedgerIngest(spark, s)).result()


def stream_daily_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-account daily inflow and outflow totals kept current as rows arrive."""
    return _run(spark, source_dir, "daily_flows", lambda s: DailyFlows(spark, s)).result()


def stream_arrival_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger arrivals per UTC day: volume, repeated deliveries and lateness."""
    return _run(spark, source_dir, "arrivals", lambda s: ArrivalMonitor(spark, s)).result()


def stream_monthly_flows_with_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-account monthly flows closing 35 days after month end; later rows counted as dropped."""
    return _run(spark, source_dir, "monthly_lateness", lambda s: MonthlyFlowsWithLateness(spark, s)).result()


def stream_overdraft_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts when an account's running balance, in arrival order, falls below its overdraft."""
    accounts = read_source(spark, source_dir, "bank_account")
    return _run(spark, source_dir, "overdraft", lambda s: OverdraftAlerts(spark, s, accounts)).result()


def stream_large_transaction_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts on large transactions with the account's count of large ones in the last 7 days."""
    return _run(spark, source_dir, "large", lambda s: LargeTransactionAlerts(spark, s)).result()


def stream_daily_snapshot_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily account snapshot kept current by merging each batch's changed account-days."""
    src = Source(spark, source_dir)
    return _run(spark, source_dir, "daily_snapshot", lambda s: DailySnapshotUpsert(spark, s, src)).result()


# ---- reference SQL for the final tables (DuckDB dialect) --------------------------------------

_DEDUP = "WITH l AS (SELECT DISTINCT * FROM account_details)"
_UTC_DAY = "CAST(DATE '1970-01-01' + CAST(floor(epoch(RecordedAt) / 86400) AS INTEGER) AS DATE)"

STREAM_LEDGER_INGEST_SQL = "SELECT DISTINCT * FROM account_details"

STREAM_DAILY_FLOWS_SQL = _DEDUP + """
SELECT AccountId, TransactionDate,
  count(*) FILTER (WHERE Amount > 0) AS inflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0) AS DECIMAL(18,2)) AS inflow_amount,
  count(*) FILTER (WHERE Amount < 0) AS outflow_count,
  CAST(coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0) AS DECIMAL(18,2)) AS outflow_amount,
  count(*) AS rows
FROM l GROUP BY 1, 2
"""

STREAM_ARRIVAL_MONITOR_SQL = """
WITH a AS (SELECT *, """ + _UTC_DAY + """ AS arrival_day FROM account_details),
n AS (SELECT DISTINCT ID, arrival_day, TransactionDate FROM a)
SELECT d.arrival_day, d.deliveries, coalesce(n.new_ids, 0) AS new_ids,
  d.deliveries - coalesce(n.new_ids, 0) AS repeated, coalesce(n.late_ids, 0) AS late_ids, n.max_delay_days
FROM (SELECT arrival_day, count(*) AS deliveries FROM a GROUP BY 1) d
LEFT JOIN (SELECT arrival_day, count(*) AS new_ids,
             count(*) FILTER (WHERE datediff('day', TransactionDate, arrival_day) > 2) AS late_ids,
             CAST(max(datediff('day', TransactionDate, arrival_day)) AS INTEGER) AS max_delay_days
           FROM n GROUP BY 1) n USING (arrival_day)
"""

STREAM_MONTHLY_FLOWS_WITH_LATENESS_SQL = _DEDUP + """,
x AS (SELECT *, """ + _UTC_DAY + """ <= last_day(TransactionDate) + INTERVAL 35 DAY AS ok FROM l)
SELECT AccountId, CAST(date_trunc('month', TransactionDate) AS DATE) AS month_start,
  CAST(coalesce(sum(Amount) FILTER (WHERE ok AND Amount > 0), 0) AS DECIMAL(18,2)) AS inflow_amount,
  CAST(coalesce(sum(Amount) FILTER (WHERE ok AND Amount < 0), 0) AS DECIMAL(18,2)) AS outflow_amount,
  count(*) FILTER (WHERE ok) AS on_time_rows, count(*) FILTER (WHERE NOT ok) AS dropped_rows
FROM x GROUP BY 1, 2
"""

STREAM_OVERDRAFT_ALERTS_SQL = _DEDUP + """,
x AS (SELECT l.*, coalesce(a.AllowedOverdraft, 0) AS lim,
        sum(coalesce(l.Amount, 0)) OVER (PARTITION BY l.AccountId ORDER BY l.RecordedAt, l.ID
                                         ROWS UNBOUNDED PRECEDING) AS after
      FROM l JOIN bank_account a ON a.ID = l.AccountId)
SELECT AccountId AS AccountID, ID, RecordedAt, CAST(after AS DECIMAL(18,2)) AS balance_after,
  CAST(lim AS DECIMAL(10,3)) AS "limit"
FROM x WHERE after < -lim AND after - coalesce(Amount, 0) >= -lim
"""

STREAM_LARGE_TRANSACTION_ALERTS_SQL = _DEDUP + """,
g AS (SELECT ID, AccountId, Amount, RecordedAt FROM l WHERE abs(Amount) >= 100000)
SELECT ID, AccountId, Amount, RecordedAt,
  count(*) OVER (PARTITION BY AccountId ORDER BY epoch(RecordedAt)
                 RANGE BETWEEN 604800 PRECEDING AND CURRENT ROW) AS large_in_7_days
FROM g
"""

STREAM_DAILY_SNAPSHOT_UPSERT_SQL = "WITH " + daily_measures_sql(
    "SELECT DISTINCT * FROM account_details") + "\nSELECT * FROM dmc\n"
