"""Account changes between source states: slowly changing account dimensions,
the current-state mirror, change reports and keys for new members.

A "state" is one full copy of the source account table: the first state is
``bank_account`` (as of 2024-12-31), later states are the extracts by
``ExtractDate``. Per-account windows over the states hold one row per state,
so even a long extract history stays a small partition per account.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.functions.text import changed, changed_null_safe, text_key
from kontora.operators.keys import assign_keys
from kontora.plans.dimensions import SPLIT, account_dimension, by_rules, conform, key_check
from kontora.runtime import default_warehouse, release_copies, stage
from kontora.sources.reader import Source
from kontora.sources.schemas import ACCOUNT_COLUMNS, DIM_ACCOUNT, OVERDRAFT
from kontora.sources.store import TableStore

FIRST_STATE_DATE = _dt.date(2024, 12, 31)
DEFAULT_EXTRACT_DATE = "2025-01-06"
ACCOUNT_HISTORY = "dimension.AccountHistory"
ACCOUNT_MIRROR = "mirror.Account"
APPLIED_STATES = "mirror.applied_states"


# ---- incremental account dimension -----------------------------------------------------

def merge_account_dimension(old_dim: DataFrame, source: DataFrame, last_key: int | None = None) -> DataFrame:
    """Merge a source account table into the account dimension.

    1. Every old row takes the source number when both numbers are non-NULL
       and differ, ignoring case and trailing blanks (all versions change).
    2. One new row per source row whose account is not in the dimension.
    3. One new row per (source row, old row) pair of an account whose
       overdrafts are both non-NULL and differ.
    Changes to or from NULL are ignored. Old rows keep their keys; new rows
    get keys above ``last_key``, by default the old maximum. Repeated source rows count each time.
    """
    s = source.select(F.col("ID").alias("AccountID"), F.col("AccountNumber").alias("s_number"),
                      F.col("AllowedOverdraft").alias("s_overdraft"))
    s_one = s.dropDuplicates(["AccountID"])
    d = old_dim.select("AccountKey", "AccountID", "AccountNumber", "AllowedOverdraft")
    updated = (d.join(s_one, "AccountID", "left")
               .withColumn("AccountNumber",
                           F.when(changed(text_key(F.col("AccountNumber")), text_key(F.col("s_number"))),
                                  F.col("s_number")).otherwise(F.col("AccountNumber")))
               .select("AccountKey", "AccountID", "AccountNumber", "AllowedOverdraft"))
    inserted = (s.join(d.select("AccountID"), "AccountID", "left_anti")
                .select(F.lit(1).alias("_step"), "AccountID", F.lit(None).cast("int").alias("_old"),
                        F.col("s_number").alias("AccountNumber"),
                        F.col("s_overdraft").alias("AllowedOverdraft")))
    versions = (s.join(d, "AccountID")
                .where(changed(F.col("AllowedOverdraft"), F.col("s_overdraft")))
                .select(F.lit(2).alias("_step"), "AccountID", F.col("AccountKey").alias("_old"),
                        F.col("s_number").alias("AccountNumber"),
                        F.col("s_overdraft").alias("AllowedOverdraft")))
    after = _max_key(d) if last_key is None else last_key
    new_rows = assign_keys(inserted.unionByName(versions), "AccountKey",
                           ["_step", "AccountID", "_old", "AccountNumber", "AllowedOverdraft"],
                           start=after).drop("_step", "_old")
    return updated.unionByName(new_rows.select(*updated.columns))


def merge_into_stored_dimension(tx, source: DataFrame) -> None:
    """Merge a source account table into the stored account dimension.

    Only accounts that are new or differ take part, and only the folders that hold them are rewritten.
    """
    dim = tx.read(DIM_ACCOUNT.name)
    stored = dim.select(F.col("AccountID").alias("ID"), F.col("AccountNumber").alias("d_number"),
                        F.col("AllowedOverdraft").alias("d_overdraft"), F.lit(True).alias("known"))
    differing = source.join(stored, "ID", "left").where(
        F.col("known").isNull() | changed(text_key(F.col("d_number")), text_key(F.col("AccountNumber")))
        | changed(F.col("d_overdraft"), F.col("AllowedOverdraft")))
    changes = stage(source.join(differing.select("ID").distinct(), "ID", "left_semi"))
    last_key = _max_key(dim)
    tx.replace_touched(DIM_ACCOUNT.name, changes.select(F.col("ID").alias("AccountID")), lambda rows: by_rules(
        conform(merge_account_dimension(rows, changes, last_key), DIM_ACCOUNT), DIM_ACCOUNT))
    key_check(DIM_ACCOUNT)(tx.read(DIM_ACCOUNT.name))


def _max_key(dim: DataFrame) -> int:
    v = dim.agg(F.max("AccountKey")).collect()[0][0]
    return int(v) if v is not None else 0


def dim_account_incremental(spark: SparkSession, source_dir: str,
                            extract_date: str = DEFAULT_EXTRACT_DATE) -> DataFrame:
    """Build the initial account dimension, merge one extract into it and publish it.

    The extract is staged once so all three merge steps see the same rows; the
    new dimension is written beside the old one and published only after
    every step and check succeeded.
    """
    src = Source(spark, source_dir)
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/scd")
    store.create_tables([DIM_ACCOUNT])
    with store.transaction() as tx:
        tx.replace(DIM_ACCOUNT.name, by_rules(conform(account_dimension(src.account), DIM_ACCOUNT), DIM_ACCOUNT),
                   check=key_check(DIM_ACCOUNT), split_by=SPLIT[DIM_ACCOUNT.name])
    with release_copies(spark), store.transaction() as tx:
        extract = stage(src.extract.where(F.col("ExtractDate") == F.lit(extract_date)))
        merge_into_stored_dimension(tx, extract)
    return store.read(DIM_ACCOUNT.name)


# ---- source states ------------------------------------------------------------------------

def account_states(account: DataFrame, extract: DataFrame,
                   first_state_date: _dt.date = FIRST_STATE_DATE) -> DataFrame:
    """All states as rows (state_date, six account columns); copies within a state collapse."""
    first = account.select(*ACCOUNT_COLUMNS, F.lit(first_state_date).alias("state_date"))
    later = extract.select(*ACCOUNT_COLUMNS, F.col("ExtractDate").alias("state_date"))
    return first.unionByName(later).dropDuplicates(["ID", "state_date"])


def account_history(states: DataFrame) -> DataFrame:
    """Versioned account dimension with validity dates and a current flag.

    Per account, in state order: the first appearance opens a version; an
    overdraft that differs (NULL-safe) from the previous present state's opens
    a new version and closes the previous one; a number that differs (NULL-safe,
    case and trailing blanks ignored) from the previous present state's
    overwrites the number of every version. Reapplying a state repeats the
    previous present state, so it changes nothing.
    """
    w = Window.partitionBy("ID").orderBy("state_date")
    prev_od = F.lag("AllowedOverdraft").over(w)
    prev_num = F.lag(text_key(F.col("AccountNumber"))).over(w)
    is_first = F.row_number().over(w) == 1
    marked = (states.withColumn("_first", is_first)
              .withColumn("_new_version", F.col("_first") | changed_null_safe(prev_od, F.col("AllowedOverdraft")))
              .withColumn("_renumber", F.col("_first") | changed_null_safe(prev_num, text_key(F.col("AccountNumber")))))
    number = (marked.groupBy("ID").agg(
        F.max_by("AccountNumber", F.when(F.col("_renumber"), F.col("state_date"))).alias("AccountNumber")))
    versions = marked.where("_new_version").select(
        F.col("ID").alias("AccountID"), "AllowedOverdraft", F.col("state_date").alias("valid_from"))
    vw = Window.partitionBy("AccountID").orderBy("valid_from")
    versions = (versions.withColumn("valid_to", F.lead("valid_from").over(vw))
                .withColumn("is_current", F.col("valid_to").isNull())
                .join(number.withColumnRenamed("ID", "AccountID"), "AccountID"))
    keyed = assign_keys(versions, "AccountKey", ["AccountID", "valid_from"], bucket_by="AccountID")
    return keyed.select(F.col("AccountKey").cast("int"), "AccountID", "AccountNumber",
                        F.col("AllowedOverdraft").cast(OVERDRAFT), "valid_from", "valid_to",
                        "is_current")


def dim_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned account dimension from the first state and every extract, published."""
    src = Source(spark, source_dir)
    history = stage(account_history(account_states(src.account, src.extract)))
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/history")
    with store.transaction() as tx:
        tx.replace(ACCOUNT_HISTORY, history)
    return store.read(ACCOUNT_HISTORY)


def account_mirror(states: DataFrame, last_state: _dt.date) -> DataFrame:
    """Current-state mirror: latest values per ID, closed when absent from the last state."""
    latest = states.groupBy("ID").agg(
        F.max_by(F.struct(*[c for c in ACCOUNT_COLUMNS if c != "ID"]), F.col("state_date")).alias("v"),
        F.max("state_date").alias("last_seen"))
    return latest.select("ID", "v.*", (F.col("last_seen") < F.lit(last_state)).alias("closed"),
                         "last_seen")


def upsert_states(store: TableStore, states: DataFrame) -> None:
    """Take the states that the stored mirror has not seen yet; without any, nothing is written.

    A row's ``last_seen`` says how new its values are, so the mirror itself serves as a state
    to which the new ones are added. The outcome is that of applying all states in date order.
    """
    applied = json.loads(store.property(APPLIED_STATES) or "[]")
    found = [row.state_date for row in states.select("state_date").distinct().collect()]  # one date per extract
    due = [day for day in found if day is not None and day.isoformat() not in applied]
    if not due:
        return
    applied = sorted([*applied, *[day.isoformat() for day in due]])
    rows = states.where(F.col("state_date").isin(due))
    if store.exists(ACCOUNT_MIRROR):
        rows = rows.unionByName(store.read(ACCOUNT_MIRROR).select(*ACCOUNT_COLUMNS, F.col("last_seen").alias("state_date")))
    with store.transaction(drop_replaced=True) as tx:
        tx.replace(ACCOUNT_MIRROR, account_mirror(rows, _dt.date.fromisoformat(applied[-1])))
        tx.set_property(APPLIED_STATES, json.dumps(applied))


def account_mirror_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror of the source account table, brought up to date with the extracts that arrived since the last run."""
    src = Source(spark, source_dir)
    store = TableStore(spark, default_warehouse(spark, source_dir) + "/mirror")
    upsert_states(store, account_states(src.account, src.extract))
    return store.read(ACCOUNT_MIRROR)


# ---- change report and new-member keys ----------------------------------------------------

def account_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per account and kind of change between two states (NULL-safe)."""
    o = old.select(F.col("ID").alias("AccountID"), *[F.col(c).alias(f"o_{c}") for c in
                                                     ("AccountNumber", "AllowedOverdraft", "EmployeeId")],
                   F.lit(True).alias("_in_old"))
    n = new.select(F.col("ID").alias("AccountID"), *[F.col(c).alias(f"n_{c}") for c in
                                                     ("AccountNumber", "AllowedOverdraft", "EmployeeId")],
                   F.lit(True).alias("_in_new"))
    j = o.join(n, "AccountID", "full_outer")
    both = F.col("_in_old") & F.col("_in_new")

    def change(kind, cond, old_v, new_v):
        return F.when(cond, F.struct(F.lit(kind).alias("change_kind"),
                                     old_v.cast("string").alias("old_value"),
                                     new_v.cast("string").alias("new_value")))

    none = F.lit(None).cast("string")
    kinds = F.array(
        change("new", F.col("_in_old").isNull(), none, none),
        change("missing", F.col("_in_new").isNull(), none, none),
        change("number", both & changed_null_safe(F.col("o_AccountNumber"), F.col("n_AccountNumber")),
               F.col("o_AccountNumber"), F.col("n_AccountNumber")),
        change("overdraft", both & changed_null_safe(F.col("o_AllowedOverdraft"), F.col("n_AllowedOverdraft")),
               F.col("o_AllowedOverdraft"), F.col("n_AllowedOverdraft")),
        change("manager", both & changed_null_safe(F.col("o_EmployeeId"), F.col("n_EmployeeId")),
               F.col("o_EmployeeId"), F.col("n_EmployeeId")),
    )
    return (j.select("AccountID", F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("c"))
            .select("AccountID", "c.change_kind", "c.old_value", "c.new_value"))


def account_changes_between_states(spark: SparkSession, source_dir: str,
                                   extract_date: str = DEFAULT_EXTRACT_DATE) -> DataFrame:
    """How accounts changed between the first source state and one extract."""
    src = Source(spark, source_dir)
    new = src.extract.where(F.col("ExtractDate") == F.lit(extract_date)).dropDuplicates(["ID"])
    return account_changes(src.account, new)


def new_member_keys(existing_ids: DataFrame, candidates: DataFrame, after: int) -> DataFrame:
    """Keys ``after + rank`` for distinct candidate IDs absent from ``existing_ids``."""
    members = (candidates.select(F.col("ID").alias("AccountID")).dropDuplicates(["AccountID"])
               .join(existing_ids.select(F.col("ID").alias("AccountID")), "AccountID", "left_anti"))
    return assign_keys(members, "AccountKey", ["AccountID"], start=after, bucket_by="AccountID").select(
        "AccountID", "AccountKey")


def assign_surrogate_keys(spark: SparkSession, source_dir: str,
                          extract_date: str = DEFAULT_EXTRACT_DATE) -> DataFrame:
    """Keys for accounts new in an extract, continuing after the account dimension's maximum."""
    src = Source(spark, source_dir)
    m = src.account.count()
    extract = src.extract.where(F.col("ExtractDate") == F.lit(extract_date))
    return new_member_keys(src.account, extract, m)


# ---- reference SQL (DuckDB dialect); keys follow the same order as the jobs -------------------

_STATES = """
WITH s AS (SELECT DISTINCT ID, AccountNumber, AllowedOverdraft, CustomerId, CurrencyId, EmployeeId,
             DATE '2024-12-31' AS d FROM bank_account
           UNION
           SELECT DISTINCT ID, AccountNumber, AllowedOverdraft, CustomerId, CurrencyId, EmployeeId,
             ExtractDate AS d FROM account_extract)"""

ACCOUNT_CHANGES_BETWEEN_STATES_SQL = """
WITH n AS (SELECT DISTINCT ID, AccountNumber, AllowedOverdraft, EmployeeId FROM account_extract
           WHERE ExtractDate = DATE '2025-01-06'),
o AS (SELECT ID, AccountNumber, AllowedOverdraft, EmployeeId FROM bank_account)
SELECT ID AS AccountID, 'new' AS change_kind, CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM n WHERE ID NOT IN (SELECT ID FROM o)
UNION ALL SELECT ID, 'missing', NULL, NULL FROM o WHERE ID NOT IN (SELECT ID FROM n)
UNION ALL SELECT ID, 'number', o.AccountNumber, n.AccountNumber FROM o JOIN n USING (ID)
  WHERE o.AccountNumber IS DISTINCT FROM n.AccountNumber
UNION ALL SELECT ID, 'overdraft', CAST(o.AllowedOverdraft AS VARCHAR), CAST(n.AllowedOverdraft AS VARCHAR)
  FROM o JOIN n USING (ID) WHERE o.AllowedOverdraft IS DISTINCT FROM n.AllowedOverdraft
UNION ALL SELECT ID, 'manager', CAST(o.EmployeeId AS VARCHAR), CAST(n.EmployeeId AS VARCHAR)
  FROM o JOIN n USING (ID) WHERE o.EmployeeId IS DISTINCT FROM n.EmployeeId
"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT ID AS AccountID,
  CAST((SELECT count(*) FROM bank_account) + row_number() OVER (ORDER BY ID) AS INTEGER) AS AccountKey
FROM (SELECT DISTINCT ID FROM account_extract
      WHERE ExtractDate = DATE '2025-01-06' AND ID NOT IN (SELECT ID FROM bank_account))
"""

ACCOUNT_MIRROR_UPSERT_SQL = _STATES + """,
r AS (SELECT *, row_number() OVER (PARTITION BY ID ORDER BY d DESC) AS rn FROM s)
SELECT ID, AccountNumber, AllowedOverdraft, CustomerId, CurrencyId, EmployeeId,
  d < (SELECT max(d) FROM s) AS closed, d AS last_seen
FROM r WHERE rn = 1
"""

ACCOUNT_HISTORY_CTES = _STATES + """,
w AS (SELECT *, lag(AllowedOverdraft) OVER p AS po, lag(upper(rtrim(AccountNumber))) OVER p AS pn,
        row_number() OVER p AS rn FROM s WINDOW p AS (PARTITION BY ID ORDER BY d)),
v AS (SELECT ID, AllowedOverdraft, d AS valid_from FROM w
      WHERE rn = 1 OR po IS DISTINCT FROM AllowedOverdraft),
num AS (SELECT ID, AccountNumber FROM (
          SELECT ID, AccountNumber, row_number() OVER (PARTITION BY ID ORDER BY d DESC) AS r FROM w
          WHERE rn = 1 OR pn IS DISTINCT FROM upper(rtrim(AccountNumber))) WHERE r = 1),
h AS (SELECT CAST(row_number() OVER (ORDER BY v.ID, v.valid_from) AS INTEGER) AS AccountKey, v.ID AS AccountID,
        num.AccountNumber, v.AllowedOverdraft, v.valid_from,
        lead(v.valid_from) OVER (PARTITION BY v.ID ORDER BY v.valid_from) AS valid_to
      FROM v JOIN num USING (ID))"""

DIM_ACCOUNT_HISTORY_SQL = ACCOUNT_HISTORY_CTES + """
SELECT AccountKey, AccountID, AccountNumber, AllowedOverdraft, valid_from, valid_to, valid_to IS NULL AS is_current
FROM h
"""

DIM_ACCOUNT_INCREMENTAL_SQL = """
WITH d AS (SELECT CAST(row_number() OVER (ORDER BY ID, AccountNumber NULLS FIRST) AS INTEGER) AS AccountKey,
             ID AS AccountID, AccountNumber, AllowedOverdraft FROM bank_account),
s AS (SELECT ID AS AccountID, AccountNumber AS sn, AllowedOverdraft AS so FROM account_extract
      WHERE ExtractDate = DATE '2025-01-06'),
s1 AS (SELECT DISTINCT * FROM s),
upd AS (SELECT d.AccountKey, d.AccountID,
          CASE WHEN s1.sn IS NOT NULL AND d.AccountNumber IS NOT NULL
                    AND upper(rtrim(d.AccountNumber)) <> upper(rtrim(s1.sn)) THEN s1.sn
               ELSE d.AccountNumber END AS AccountNumber, d.AllowedOverdraft
        FROM d LEFT JOIN s1 USING (AccountID)),
ins AS (SELECT 1 AS step, AccountID, CAST(NULL AS INTEGER) AS old, sn, so FROM s
        WHERE AccountID NOT IN (SELECT AccountID FROM d)),
ver AS (SELECT 2 AS step, s.AccountID, d.AccountKey AS old, s.sn, s.so FROM s JOIN d USING (AccountID)
        WHERE s.so IS NOT NULL AND d.AllowedOverdraft IS NOT NULL AND s.so <> d.AllowedOverdraft),
n AS (SELECT * FROM ins UNION ALL SELECT * FROM ver)
SELECT * FROM upd
UNION ALL
SELECT CAST((SELECT max(AccountKey) FROM d)
            + row_number() OVER (ORDER BY step, AccountID, old NULLS FIRST, sn NULLS FIRST, so NULLS FIRST)
            AS INTEGER), AccountID, sn, so
FROM n
"""
