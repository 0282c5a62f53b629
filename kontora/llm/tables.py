"""Reading the text tables, and the word rule that the jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_columns(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Select ``{new name: column}`` only, so that other columns cannot clash with working names."""
    return df.select(*[df[column].alias(name) for name, column in names.items()])
