"""Running totals over a global order, without one task that sees every row.

Rows are range-partitioned on the order and written once, so that every later
use sees the same slices. Work inside a slice is an ordinary window; what
crosses slices is one summary row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontora.runtime import stage

SLICE = "_slice"


def sliced(rows: DataFrame, *order: str) -> DataFrame:
    """``rows``, written in slices of the order and tagged with the slice number."""
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stage(rows)  # sampling for the bounds reads this copy, not the source again
    return stage(rows.repartitionByRange(count, *order).withColumn(SLICE, F.spark_partition_id()))


def add_total_before(rows: DataFrame, value: str, name: str, order: list[str],
                     group: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in ``order``.

    With ``group``, a column without NULLs, the sum starts again for each of its values.
    """
    groups = [group] if group else []
    frozen = sliced(rows, *groups, *order)
    keys = [*groups, SLICE]
    slices = frozen.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (frozen.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(slices, keys)
            .withColumn(name, F.col("_offset") + F.col("_within"))
            .drop(SLICE, "_offset", "_within"))
