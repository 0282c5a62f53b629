"""Repeatable surrogate keys without a single-partition window.

``row_number()`` over a global order moves every row into one task. Two
distributed methods give the same result as that global rank:

* **Buckets of an integer id** (``bucket_by``): rows are grouped by
  ``id div bucket_size``; a row's key is the number of rows in earlier buckets
  plus its rank inside its bucket. Bucketing is a pure function of the data,
  so nothing needs freezing, and a bucket holds at most ``bucket_size`` ids
  (times the rows per id, e.g. months per account).
* **Range partitions** (any order): the input is frozen, range-partitioned on
  the order and sorted within partitions; each partition's row count gives
  its offset, and a row's key is that offset plus its position. Partitions
  are contiguous slices of the order, so the keys do not depend on where the
  boundaries fall, and a hot key is split across partitions.

Either way the same input gives the same keys however it is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontora.runtime import stage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits
BUCKET_SIZE = 4096


def assign_keys(df: DataFrame, key: str, order_by: list[str | Column], start: int = 0,
                key_type: str = "int", partitions: int | None = None, bucket_by: str | None = None,
                bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order, key column first.

    ``bucket_by`` names a non-NULL integer column that leads ``order_by``; it
    selects the bucketed method. Ties in ``order_by`` get distinct keys in an
    unspecified order; give a total order where the assignment must be repeatable.
    """
    if bucket_by is not None:
        return _bucketed(df, key, order_by, start, key_type, bucket_by, bucket_size)
    return _ranged(df, key, order_by, start, key_type, partitions)


def _bucketed(df: DataFrame, key: str, order_by, start: int, key_type: str, bucket_by: str,
              bucket_size: int) -> DataFrame:
    cols = list(df.columns)
    tagged = df.withColumn("_kb", F.floor(F.col(bucket_by) / F.lit(bucket_size)))
    ranked = tagged.withColumn("_kr", F.row_number().over(Window.partitionBy("_kb").orderBy(*order_by)))
    sizes = ranked.groupBy("_kb").agg(F.max("_kr").alias("_kn"))
    before = Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kb", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_ko"))
    keyed = ranked.join(offsets, "_kb").withColumn(
        key, (F.lit(start) + F.col("_ko") + F.col("_kr")).cast(key_type))
    return keyed.select(key, *[c for c in cols if c != key])


def _ranged(df: DataFrame, key: str, order_by, start: int, key_type: str,
            partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(df.columns)
    # Freeze the input first, so that sampling for the range bounds and the
    # partitioning itself read stored rows instead of recomputing the upstream.
    rows = stage(df)
    tagged = (rows.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_kp", F.spark_partition_id())
              .withColumn("_kr", F.monotonically_increasing_id()))
    frozen = stage(tagged)
    sizes = frozen.groupBy("_kp").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kp", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_ko"))
    position = F.col("_kr") - F.shiftleft(F.col("_kp").cast("long"), _POSITION_BITS)
    keyed = frozen.join(F.broadcast(offsets), "_kp").withColumn(
        key, (F.lit(start) + F.col("_ko") + position + 1).cast(key_type))
    return keyed.select(key, *[c for c in cols if c != key])
