"""Mixing sources to target weights by Pareto order sampling.

Sources share a budget of words by weight; a source that would need more than
``max_repeats`` times its own words gets that limit, and the rest is shared
again. Within a source every document has an expected number of copies. Its
whole part is certain. The fraction is the document's inclusion probability p
in a Pareto sample: with a random number u fixed by the document's id, rank
documents by the odds of u over the odds of p and take them in that order
until the source's remaining words are met.

The sample is decided on ids and sizes only. What each source ends up with is
one row -- its level and the last rank that it takes -- so documents learn their
copies from a join with the table of sources and their texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.ordering import add_total_before
from kontora.llm.tables import read_table, word_count
from kontora.runtime import stage

SEED = 17
MAX_REPEATS = 3
#: Weights of the sources in order of their names, repeated as needed.
WEIGHTS = (5, 2, 1)


def cyclic_weights(sources: DataFrame, source: str, weights: tuple[int, ...]) -> DataFrame:
    """Give each source the next of ``weights`` in code point order of names, NULL last."""
    rows = sources.select(source).distinct().select(source, F.col(source).isNull().alias("_last"), F.lit(1).alias("_one"))
    placed = add_total_before(rows, "_one", "_rank", ["_last", source])
    values = F.array(*[F.lit(float(weight)) for weight in weights])
    return placed.select(source, F.element_at(values, (F.col("_rank") % len(weights) + 1).cast("int")).alias("weight"))


def _shared_level(sources: DataFrame, max_repeats: float) -> float:
    """The number of words per unit of weight at which capped targets add up to all words."""
    cap = F.col("source_size") * F.lit(float(max_repeats))
    level, capped = 0.0, -1
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.sum("source_size").alias("total"), F.count_if(above).alias("capped"),
            F.sum(F.when(above, cap)).alias("fixed"), F.sum(F.when(~above, F.col("weight"))).alias("free")).first()
        if row["capped"] == capped or not row["free"]:
            return level
        capped = row["capped"]
        level = (row["total"] - (row["fixed"] or 0.0)) / row["free"]


def _odds(documents_id: str, chance: Column, seed: int) -> Column:
    """Odds of a document's random number over the odds of its inclusion."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col(documents_id), F.lit(seed)), 12)
    uniform = (bits.cast("double") + 0.5) / float(1 << 52)
    return (uniform / (1 - uniform)) / (chance / (1 - chance))


def plan_mix(documents: DataFrame, weights: DataFrame, id_column: str = "doc_id", source_column: str = "source",
             size_column: str = "size", preference_column: str | None = None, max_repeats: int = MAX_REPEATS,
             seed: int = SEED) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``level`` and ``last_odds``.

    ``weights`` has ``source_column`` (NULL is a source too) and ``weight``. A
    document's expected copies are ``level`` times its preference (1 without
    ``preference_column``; NULL or negative counts as 0), ``max_repeats`` at most.
    """
    preference = F.lit(1.0) if preference_column is None else F.greatest(
        F.coalesce(F.col(preference_column).cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = stage(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.col(size_column), F.lit(0)).cast("long").alias("size"), preference.alias("preference")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = weights.select(F.col(source_column).alias("_source"), F.col("weight").cast("double"))
    sources = stage(sizes.join(sources, F.col("source").eqNullSafe(F.col("_source")), "left")
                    .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    level = _shared_level(sources, max_repeats)
    sources = sources.select("source", "source_size", F.least(
        F.col("weight") * F.lit(level), F.col("source_size") * F.lit(float(max_repeats))).alias("target"))
    sources = stage(sources.withColumns({
        "key": F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()),
        "level": F.lit(0.0), "capped": F.lit(-1).cast("long")}))
    while True:  # raise levels until no further document of a source reaches the limit
        found = _with_source(rows, sources)
        full = F.col("level") * F.col("preference") >= F.lit(float(max_repeats))
        sums = found.groupBy("key").agg(
            F.count_if(full).alias("now"), F.sum(F.when(full, F.col("size") * max_repeats)).alias("fixed"),
            F.sum(F.when(~full, F.col("size") * F.col("preference"))).alias("free"))
        changed = F.col("now") != F.col("capped")
        updated = stage(sources.join(sums, "key").select(
            "source", "source_size", "target", "key",
            F.when(changed & (F.col("free") > 0), F.greatest(F.lit(0.0), F.col("target") - F.coalesce("fixed", F.lit(0)))
                   / F.col("free")).otherwise(F.col("level")).alias("level"),
            F.col("now").alias("capped"), changed.alias("changed")))
        sources = updated.drop("changed")
        if preference_column is None or not updated.where("changed").limit(1).count():
            break

    expected = F.least(F.col("level") * F.col("preference"), F.lit(float(max_repeats)))
    chance = expected - F.floor(expected)
    found = _with_source(rows, sources).withColumns({"whole": F.floor(expected), "chance": chance})
    certain = found.groupBy("key").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    drawn = found.where((F.col("chance") > 0) & (F.col("size") > 0)).select(
        "key", "id", "size", _odds("id", F.col("chance"), seed).alias("odds"))
    ordered = add_total_before(drawn, "size", "before", ["odds", "id", "size"], "key")
    # Written, its size is known: a short list of sources is broadcast, and no source's documents meet in one task.
    rest = stage(sources.join(certain, "key").select("key", (F.col("target") - F.col("certain")).alias("rest")))
    # A document is taken if that brings the words taken closer to the target.
    last = (ordered.join(rest, "key").where(F.col("before") + F.col("size") / 2 <= F.col("rest"))
            .groupBy("key").agg(F.max("odds").alias("last_odds")))
    return stage(sources.join(last, "key", "left").select("source", "source_size", "target", "level", "last_odds"))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    known = sources.select(F.col("source").alias("_source"), "key", "level")
    return rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mix_sources(documents: DataFrame, weights: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                size_column: str = "size", preference_column: str | None = None, max_repeats: int = MAX_REPEATS,
                seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes the document) to each row.

    Rows with the same id share their random number, so repeated rows are taken
    alike and reruns agree. Empty documents cost nothing and get their certain
    copies. Sources without a weight, and all documents of an empty table or of
    sources without words, get 0 copies.
    """
    plan = plan_mix(documents, weights, id_column, source_column, size_column, preference_column, max_repeats, seed)
    plan = plan.select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"),
                       F.col("target").alias("_target"), F.col("level").alias("_level"), F.col("last_odds").alias("_last"))
    preference = F.lit(1.0) if preference_column is None else F.greatest(
        F.coalesce(F.col(preference_column).cast("double"), F.lit(0.0)), F.lit(0.0))
    expected = F.least(F.col("_level") * preference, F.lit(float(max_repeats)))
    chance = expected - F.floor(expected)
    drawn = (chance > 0) & (_odds(id_column, F.when(chance > 0, chance), seed) <= F.col("_last"))
    return documents.join(plan, documents[source_column].eqNullSafe(F.col("_source"))).select(
        *[documents[name] for name in documents.columns if name not in ("source_size", "target", "copies")],
        F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.floor(expected) + F.coalesce(drawn, F.lit(False)).cast("long")).alias("copies"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the whole ``documents`` table by words: which document is taken how often."""
    documents = stage(read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mix_sources(documents, cyclic_weights(documents, "source", WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
