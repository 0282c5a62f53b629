"""Overdraft alerts that follow limit changes: a transaction or a lowered limit can raise one."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.operators.ledger import ordered_running_sum, time_slices
from kontora.plans.changes import FIRST_STATE_DATE
from kontora.runtime import default_warehouse, release_copies, stage
from kontora.sources.reader import Source
from kontora.sources.schemas import MONEY, OVERDRAFT, SOURCE_SCHEMAS
from kontora.sources.store import TableStore
from kontora.streaming.ledger import LedgerJob, add_to_balances, split_balances

DAY_MICROS = 86_400_000_000


def limit_states(source: Source) -> DataFrame:
    """``AccountId``, ``since`` (microseconds, 00:00 UTC of the state's date) and ``limit``, a missing limit being 0."""
    states = [source.account.select("ID", "AllowedOverdraft", F.lit(FIRST_STATE_DATE).alias("day")),
              source.limit_archive.select("ID", "AllowedOverdraft", F.col("ExtractDate").alias("day")),
              source.extract.select("ID", "AllowedOverdraft", F.col("ExtractDate").alias("day"))]
    return states[0].unionByName(states[1]).unionByName(states[2]).dropDuplicates(["ID", "day"]).select(
        F.col("ID").alias("AccountId"), (F.unix_date("day").cast("long") * DAY_MICROS).alias("since"),
        F.coalesce("AllowedOverdraft", F.lit(0)).cast(OVERDRAFT).alias("limit"))


class LimitAwareOverdraftAlerts(LedgerJob):
    """Alerts whenever an account falls below the limit in force at that moment.

    ``read_states`` is called for every batch, so an account extract that arrives
    while the stream runs takes effect with the next batch. States are events of
    their own: each takes effect once, when the ledger has reached its date.
    Ledger files must arrive in order of ``RecordedAt``.
    """

    ALERTS = "stream.LimitAlerts"
    BALANCES = "stream.LimitBalances"
    APPLIED = "stream.applied_states"
    tables = {ALERTS: "AccountID bigint, alerted_at timestamp, ID bigint, balance_after decimal(18,2), "
                      "limit decimal(10,3)",
              BALANCES: "AccountId bigint, balance decimal(18,2)"}
    taken_columns = ["ID", "AccountId", "Amount", "RecordedAt"]
    reads_taken = True

    def __init__(self, spark: SparkSession, store: TableStore, read_states: Callable[[], DataFrame]):
        super().__init__(spark, store)
        self.read_states = read_states

    def setup(self, tx) -> None:
        super().setup(tx)
        split_balances(tx, self.BALANCES)

    def apply(self, tx, raw, fresh, batch_id):
        self._advance(tx, fresh, raw.agg(F.max(F.unix_micros("RecordedAt"))).collect()[0][0])

    def apply_remaining_states(self) -> None:
        """Let states later than the last ledger row take effect, once no earlier row can arrive."""
        with release_copies(self.spark), self.store.transaction(drop_replaced=True) as tx:
            self._advance(tx, self.spark.createDataFrame([], SOURCE_SCHEMAS["account_details"]), None)

    def _advance(self, tx, rows: DataFrame, through: int | None) -> None:
        states = stage(self.read_states())
        applied = json.loads(tx.properties.get(self.APPLIED) or "[]")
        due = [row.since for row in states.select("since").distinct().collect()  # one value per extract
               if row.since not in applied and (through is None or row.since <= through)]
        if through is None and not due:
            return
        # A state comes ahead of ledger rows recorded at the same instant.
        events = (
            rows.select("AccountId", F.unix_micros("RecordedAt").alias("at"), F.lit(1).alias("order"), "ID",
                        F.coalesce("Amount", F.lit(0)).cast(MONEY).alias("amount"))
            .unionByName(states.where(F.col("since").isin(due)).select(
                "AccountId", F.col("since").alias("at"), F.lit(0).alias("order"), F.lit(None).cast("bigint").alias("ID"),
                F.lit(0).cast(MONEY).alias("amount"))))
        balances = tx.read(self.BALANCES)
        limits = states.groupBy("AccountId").agg(F.array_sort(F.collect_list(F.struct("since", "limit"))).alias("limits"))
        slices, width = time_slices(events, "at")

        def with_limits(buckets: DataFrame) -> DataFrame:
            """Each account's balance, and its limits in force during the slice."""
            begun = F.filter("limits", lambda state: state["since"] < F.col("_b") + width)
            earlier = F.size(F.filter("limits", lambda state: state["since"] < F.col("_b")))
            return (buckets.join(limits, "AccountId").join(balances, "AccountId", "left")
                    .withColumn("limits", F.slice(begun, F.greatest(earlier, F.lit(1)), F.size("limits"))))

        ran = ordered_running_sum(events, "AccountId", ["at", "order", "ID"], F.col("amount"), slices, "moved", with_limits)

        def limit_when(holds) -> Column:
            return F.try_element_at(F.filter("limits", holds), F.lit(-1))["limit"]

        at, after = F.col("at"), F.coalesce("balance", F.lit(0)) + F.col("moved")
        ran = ran.select(
            "AccountId", "at", "ID", after.alias("after"), (after - F.col("amount")).alias("before"),
            limit_when(lambda state: state["since"] <= at).alias("limit"),
            limit_when(lambda state: (state["since"] < at) | ((state["since"] == at) & (F.col("order") == 1))).alias("old_limit"))
        was_below = F.coalesce(F.col("before") < -F.col("old_limit"), F.lit(False))
        tx.append(self.ALERTS, ran.where((F.col("after") < -F.col("limit")) & ~was_below).select(
            F.col("AccountId").alias("AccountID"), F.timestamp_micros("at").alias("alerted_at"), "ID",
            F.col("after").cast(MONEY).alias("balance_after"), "limit"))
        add_to_balances(tx, self.BALANCES, events.where("order = 1").select("AccountId", F.col("amount").alias("balance")))
        tx.set_property(self.APPLIED, json.dumps(sorted(applied + due)))

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)


def stream_overdraft_alerts_limit_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts for breaches by transactions and by changed limits, from a folder that holds the whole ledger."""
    source = Source(spark, source_dir)
    store = TableStore(spark, f"{default_warehouse(spark, source_dir)}/streams/overdraft_limits")
    job = LimitAwareOverdraftAlerts(spark, store, lambda: limit_states(source))
    job.run(source_dir)
    job.apply_remaining_states()
    return job.result()


STREAM_OVERDRAFT_ALERTS_LIMIT_CHANGES_SQL = """
WITH l AS (SELECT DISTINCT * FROM account_details),
s AS (SELECT ID, AllowedOverdraft, DATE '2024-12-31' AS d FROM bank_account
      UNION SELECT ID, AllowedOverdraft, ExtractDate FROM account_limit_archive
      UNION SELECT ID, AllowedOverdraft, ExtractDate FROM account_extract),
e AS (SELECT AccountId, CAST(RecordedAt AS TIMESTAMPTZ) AS moment, 1 AS kind, ID, coalesce(Amount, 0) AS amount, NULL AS lim FROM l
      UNION ALL SELECT ID, CAST(d AS TIMESTAMPTZ), 0, NULL, 0, coalesce(AllowedOverdraft, 0) FROM s),
r AS (SELECT *, sum(amount) OVER w AS after, last_value(lim IGNORE NULLS) OVER w AS cur
      FROM e WINDOW w AS (PARTITION BY AccountId ORDER BY moment, kind, ID ROWS UNBOUNDED PRECEDING)),
b AS (SELECT *, coalesce(after < -cur, false) AS below FROM r),
c AS (SELECT *, coalesce(lag(below) OVER (PARTITION BY AccountId ORDER BY moment, kind, ID), false) AS was_below FROM b)
SELECT AccountId AS AccountID, moment AS alerted_at, ID, CAST(after AS DECIMAL(18,2)) AS balance_after,
  CAST(cur AS DECIMAL(10,3)) AS "limit"
FROM c WHERE below AND NOT was_below
"""
