"""Customer-level analytics: identity groups and behavioural segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.functions.text import digits_only
from kontora.operators.graph import connected_components
from kontora.sources.reader import Source

CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE m AS (
  SELECT ID AS c, 'n' || regexp_replace(NationalIDNumber, '[^0-9]', '', 'g') AS k FROM bank_customer
  WHERE regexp_replace(NationalIDNumber, '[^0-9]', '', 'g') <> ''
  UNION ALL
  SELECT ID, 'p' || regexp_replace(PhoneNumber, '[^0-9]', '', 'g') FROM bank_customer
  WHERE regexp_replace(PhoneNumber, '[^0-9]', '', 'g') <> ''),
e AS (SELECT DISTINCT a.c AS x, b.c AS y FROM m a JOIN m b ON a.k = b.k),
r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x)
SELECT x AS CustomerId, min(y) AS group_id, count(DISTINCT y) AS group_size
FROM r GROUP BY x HAVING count(DISTINCT y) >= 2
"""


def identity_links(customer: DataFrame) -> DataFrame:
    """(CustomerId, value) for each normalised national id and phone number."""
    ids = customer.select(F.col("ID").alias("CustomerId"),
                          F.concat(F.lit("n:"), digits_only(F.col("NationalIDNumber"))).alias("value"))
    phones = customer.select(F.col("ID").alias("CustomerId"),
                             F.concat(F.lit("p:"), digits_only(F.col("PhoneNumber"))).alias("value"))
    return ids.unionByName(phones).where(F.col("value").isNotNull())


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that probably are one person: linked by a shared national id or phone
    number (digits only), transitively; groups of two or more."""
    src = Source(spark, source_dir)
    labels = connected_components(identity_links(src.customer), "CustomerId", "value")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label").where(F.col("group_size") >= 2)
            .select("CustomerId", F.col("label").alias("group_id"), "group_size"))
