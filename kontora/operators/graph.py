"""Connected components of records linked through shared attribute values.

Records and attribute values form a bipartite graph. Labels start as each
record's own id and alternate: a value takes the smallest label of its
records, then a record takes the smallest label of its values. Both steps
are aggregations with map-side partial minimums, so a value shared by a huge
number of records costs no more than a small one, and no pairs of records
are ever formed. After each exchange a record also takes the label of its
label (pointer jumping), so long chains collapse in a logarithmic number of
rounds. Each round's labels are checkpointed to keep the lineage short; the
loop ends when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontora.runtime import stage


def connected_components(memberships: DataFrame, node: str, value: str) -> DataFrame:
    """Map each node of ``memberships(node, value)`` to the smallest node id of its component."""
    links = stage(memberships.select(node, value).dropDuplicates())
    labels = stage(links.groupBy(node).agg(F.col(node).alias("label")))
    while True:  # labels only ever shrink, so this ends
        by_value = links.join(labels, node).groupBy(value).agg(F.min("label").alias("_vl"))
        by_node = links.join(by_value, value).groupBy(node).agg(F.min("_vl").alias("_nl"))
        hooked = labels.join(by_node, node, "left").select(
            node, F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("_nl"), F.col("label"))).alias("label"))
        # Pointer jumping: a node also takes its label's label, which halves
        # chains each round instead of shortening them by one link.
        parents = hooked.select(F.col(node).alias("_of"), F.col("label").alias("_pl"))
        updated = stage(hooked.join(parents, F.col("label") == F.col("_of"), "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label"), "_old"))
        moved = updated.where(F.col("label") < F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if not moved:
            return labels
