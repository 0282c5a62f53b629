"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept and returns a DataFrame, which
is written as Parquet and read again as the next stage's input, so a stage can be
rerun by itself. All stages but the last return the columns of ``documents``.

Both stages that drop duplicates number the rows of their input and decide by that number,
so exactly one row of each group stays, also where ids repeat or are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.exact_duplicates import group_duplicates
from kontora.llm.mixing import WEIGHTS, cyclic_weights, mix_sources
from kontora.llm.near_duplicates import link_similar
from kontora.llm.packing import pack_documents
from kontora.llm.quality import THRESHOLD, quality_labels, score_documents, train
from kontora.llm.tables import read_table, word_count
from kontora.runtime import stage


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects; it learns from the ``labels`` of the folder."""
    model = train(docs, quality_labels(read_table(spark, folder, "labels")))
    return score_documents(docs, model, score_column="_score").where(F.col("_score") >= THRESHOLD).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """A written copy of the rows with a number for each, so that every later read finds the same numbers."""
    return stage(docs.withColumn("_row", F.monotonically_increasing_id()))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    rows = _numbered(docs)
    # Rows that share the owner's id and length are all marked; the first of them stays.
    marked = stage(group_duplicates(rows, row_column="_row").where("kept").select("text_sha256", "row"))
    kept = marked.groupBy("text_sha256").agg(F.min("row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = _numbered(docs)
    dropped = stage(link_similar(rows, row_column="_row").where("not kept").select(F.col("row").alias("_row")))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share of words."""
    sizes = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("_size")))
    weights = cyclic_weights(sizes, "source", WEIGHTS)
    # Whole rows travel as one column, so that their names can't clash with the mix's own.
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("_size"), F.struct(*docs.columns).alias("_document"))
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))
    return mix_sources(rows, weights, size_column="_size").where("copies > 0").select("_document", copies).select("_document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: which piece of which document stands where, with its text."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("quality classifier", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, folder))
    return docs
