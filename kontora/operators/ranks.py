"""Exact order statistics per group without gathering a large group into one task.

Values are first counted per (group, value), a partial aggregation. Groups
are then split by size:

* groups up to ``window_rows`` distinct values are ranked with a window
  partitioned by group -- one task per group, of bounded size;
* larger groups (a key holding a third of the data, say) are range-
  partitioned on (group, value), so each is spread over many partitions.
  Each partition's count per group gives the group's offset in it, and the
  k-th smallest value is found inside the one block that contains rank k.

Both paths are exact and give the same answer; the second runs only when
some group is that large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontora.runtime import stage

WINDOW_ROWS = 200_000


def kth_smallest(values: DataFrame, group_cols: list[str], value_col: str, targets: DataFrame,
                 partitions: int | None = None, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """The k-th smallest value per group, for every requested k.

    ``values`` holds ``group_cols`` and ``value_col`` (one row per value, repeats
    allowed). ``targets`` holds ``group_cols``, ``_target`` (a label) and ``_k``
    (1-based rank). Returns ``group_cols``, ``_target`` and ``value_col`` for
    targets whose rank exists. Group columns must not be NULL.
    """
    g = list(group_cols)
    counted = stage(values.groupBy(*g, value_col).agg(F.count(F.lit(1)).alias("_c")))
    widths = counted.groupBy(*g).agg(F.count(F.lit(1)).alias("_w"))
    small = widths.where(F.col("_w") <= window_rows).select(*g)
    result = _by_window(counted.join(small, g, "left_semi"), g, value_col,
                        targets.join(small, g, "left_semi"))
    large = widths.where(F.col("_w") > window_rows).select(*g)
    if large.limit(1).count():
        result = result.unionByName(_by_ranges(counted.join(large, g, "left_semi"), g, value_col,
                                               targets.join(large, g, "left_semi"), partitions))
    return result


def _pick(ranked: DataFrame, g: list[str], value_col: str, targets: DataFrame, rank: str) -> DataFrame:
    return (ranked.join(targets, g)
            .where((F.col("_cum") - F.col("_c") < F.col(rank)) & (F.col(rank) <= F.col("_cum")))
            .select(*g, "_target", value_col))


def _by_window(counted: DataFrame, g: list[str], value_col: str, targets: DataFrame) -> DataFrame:
    running = Window.partitionBy(*g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    return _pick(counted.withColumn("_cum", F.sum("_c").over(running)), g, value_col, targets, "_k")


def _by_ranges(counted: DataFrame, g: list[str], value_col: str, targets: DataFrame,
               partitions: int | None) -> DataFrame:
    spark = counted.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Freeze the range partitioning: partition ids must be the same in every later use.
    ranged = stage(counted.repartitionByRange(n, *g, value_col).withColumn("_p", F.spark_partition_id()))
    within = Window.partitionBy("_p", *g).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_cum", F.sum("_c").over(within))
    blocks = ranged.groupBy("_p", *g).agg(F.sum("_c").alias("_bc"))
    before = Window.partitionBy(*g).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    located = (targets.join(blocks, g)
               .where((F.col("_k") > F.col("_off")) & (F.col("_k") <= F.col("_off") + F.col("_bc")))
               .select(*g, "_target", "_p", (F.col("_k") - F.col("_off")).alias("_lk")))
    return _pick(local, g + ["_p"], value_col, located, "_lk").drop("_p")
