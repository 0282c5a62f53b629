"""Operators over the transaction ledger.

The recurring shape is: collapse repeated deliveries, aggregate to the
account-and-period grain (partial aggregation happens map-side, so a hot
account costs no more than any other), and only then run windows or joins.
A window partitioned by account therefore sees at most one row per active
day or month, a bound set by the calendar and not by the ledger's size.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontora.functions.text import text_equals


def dealt(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows dealt by columns to ``spark.sql.shuffle.partitions`` tasks.

    Spark merges the partitions of its own shuffles by their compressed size. A step that holds
    an entry for nearly every row in memory needs many times that, so its share is kept small.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def distinct_transactions(ledger: DataFrame) -> DataFrame:
    """One row per transaction ID; repeated deliveries of an ID are identical copies.

    Rows are dealt by ID before copies are looked for. Few IDs repeat, so a search within each
    input split would drop next to nothing and hold the whole split in memory.
    """
    return dealt(ledger, "ID").dropDuplicates(["ID"])


def atm_location_ids(location: DataFrame, location_type: DataFrame, channel: str = "ATM") -> DataFrame:
    """IDs of locations whose type name means ``channel`` (case and trailing blanks ignored).

    The location-type table is a fixed list of a few rows, so it is broadcast. As a semi-join
    never makes more rows than there are locations, Spark can tell whether the result is small
    enough to join without shuffling the ledger.
    """
    types = location_type.where(text_equals(F.col("Name"), channel)).select(
        F.col("ID").alias("LocationTypeId"))
    return (location.join(F.broadcast(types), "LocationTypeId", "left_semi")
            .select(F.col("ID").alias("LocationId"))
            .dropDuplicates(["LocationId"]))


def flag_channel(ledger: DataFrame, location: DataFrame, location_type: DataFrame,
                 flag: str = "is_atm", channel: str = "ATM") -> DataFrame:
    """Add a boolean column telling whether the row's location is of the channel's type.

    Rows with no or an unknown location keep their other measures.
    """
    return flag_known(ledger, "LocationId", atm_location_ids(location, location_type, channel), flag)


def flag_known(rows: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column telling whether ``column`` is one of ``ids`` (distinct, same column name).

    Many ledger rows have no location or no employee, and a shuffled left join
    would send all NULL keys to one task; the join therefore also matches on a
    salt that is 0 for rows with a key and a hash of the whole row for the others
    (which never match), so these spread over all tasks.
    """
    known = ids.withColumn("_salt", F.lit(0).cast("long")).withColumn(flag, F.lit(True))
    spread = F.xxhash64(*[F.col(c) for c in rows.columns])
    salted = rows.withColumn("_salt", F.when(F.col(column).isNull(), spread).otherwise(F.lit(0)))
    return (salted.join(known, [column, "_salt"], "left").drop("_salt")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def running_sum(df: DataFrame, partition_cols: list[str], order_col: str, value: str | Column,
                out: str, out_type: str = "decimal(18,2)") -> DataFrame:
    """Cumulative sum per partition; rows sharing an order value share one result.

    NULL values are skipped, so the result is NULL until the first non-NULL one.
    """
    w = (Window.partitionBy(*partition_cols).orderBy(order_col)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(out, F.sum(v).over(w).cast(out_type))


#: A key's rows are spread over so many slices of time, while most keys have several rows in a slice.
TIME_SLICES = 100


def time_slices(rows: DataFrame, at: str) -> tuple[Column, int]:
    """Equal slices of the time that ``rows`` span, as buckets for ``ordered_running_sum``.

    ``at`` is a whole number, such as microseconds. Returns the start of a row's slice and the width of all slices.
    """
    first, last = (value or 0 for value in rows.agg(F.min(at), F.max(at)).collect()[0])
    width = (last - first) // TIME_SLICES + 1
    return F.col(at) - (F.col(at) - F.lit(first)) % F.lit(width), width


def ordered_running_sum(df: DataFrame, key: str, order_cols: list[str], value: Column, bucket: Column,
                        out: str, with_known: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Running sum per key in ``order_cols`` order, without one task per key.

    Rows are grouped into ordered buckets (e.g. the day of arrival): bucket
    totals give each bucket an offset within its key, and a window inside
    each (key, bucket) adds the rows before. A key with a third of all rows
    is thus spread over its buckets.

    ``with_known`` may join what is known of each key to the buckets (``key``, ``_b``); their
    rows get its columns. Joined to the rows themselves, it would send all rows of a key to one task.
    """
    b = df.withColumn("_b", bucket).withColumn("_v", value)
    totals = b.groupBy(key, "_b").agg(F.sum("_v").alias("_bt"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_b", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    if with_known:
        offsets = with_known(offsets)
    inside = Window.partitionBy(key, "_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (b.withColumn("_in", F.sum("_v").over(inside)).join(offsets, [key, "_b"])
            .withColumn(out, F.col("_off") + F.col("_in")).drop("_b", "_v", "_in", "_off"))


def spread_over_grid(points: DataFrame, key_cols: list[str], at: str, grid_start: _dt.date,
                     grid_end: _dt.date, out: str, step: str = "day") -> DataFrame:
    """Repeat each point's row on every grid step until the key's next point.

    ``points`` holds one row per key and point ``at`` (a day, or the first day
    of a month for ``step='month'``). A point's values hold from ``at`` until
    the next point of the key, clipped to [grid_start, grid_end]. The explode
    runs where the points are; no shuffle follows it.
    """
    interval = F.expr("INTERVAL 1 DAY") if step == "day" else F.expr("INTERVAL 1 MONTH")
    w = Window.partitionBy(*key_cols).orderBy(at)
    nxt = F.lead(F.col(at)).over(w)
    if step == "day":
        until = F.date_sub(nxt, 1)
    else:
        until = F.add_months(nxt, -1)
    lo = F.greatest(F.col(at), F.lit(grid_start))
    hi = F.least(F.coalesce(until, F.lit(grid_end)), F.lit(grid_end))
    return (points.withColumn("_lo", lo).withColumn("_hi", hi)
            .withColumn(out, F.explode(F.when(F.col("_lo") <= F.col("_hi"),
                                              F.sequence(F.col("_lo"), F.col("_hi"), interval))))
            .drop("_lo", "_hi"))
