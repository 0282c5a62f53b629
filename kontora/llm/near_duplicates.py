"""Near-duplicate documents by one-permutation MinHash.

A document's set holds the hashes of its distinct word shingles. One hash function
deals the set into bins; a bin's smallest hash is one value of the sketch, and an
empty bin borrows from a bin that a fixed random order picks (optimal
densification), so small sets have full sketches too. Groups of bins are bands, and
documents with equal values in a band share a bucket.

Documents with equal sets are one class, whatever their number. Only classes go on:
in each bucket, every class is compared with the bucket's centre, a star instead of
all pairs, and the links are confirmed on the full sets.

A star can miss a link between two of its leaves, if neither is like the centre. So the
classes in buckets that are not joined up yet are dealt again, into many finer buckets: each
combines more values of the sketch, picked at random, and has three centres of its own. Documents that
merely share a passage part there, and similar ones still meet many times. The number of
comparisons stays in proportion to the number of classes, whatever the size of a group.

With ``exact``, those classes are searched for every link instead: two sets as similar as asked have a
shingle in common among the few that come first in each, in any order that all sets share.
Shingles of a single component come first in that order, as they can't lead to another
one, then the rarest. Classes of different components that meet there are compared, unless
their counts already rule a link out. That takes time with the square of a group of half-similar
documents. A link is then only missed if its two ends share no band at all.

No bucket has a size limit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from kontora.llm.tables import read_table, source_columns
from kontora.llm.words import hash_words, mix, shingle_words
from kontora.operators.graph import connected_components
from kontora.runtime import stage

#: A pair of similarity 0.8 meets in some band with a probability of 1 - 6e-6; at 0.85 it is 1 - 4e-7.
BANDS = 30
BAND_ROWS = 5
BINS = BANDS * BAND_ROWS
#: Classes with a common shingle are paired in blocks of about this many, so that tasks share the work.
BLOCK = 256
ROWS_AT_ONCE = 512
#: Values of the sketch that each finer bucket combines. Half of the buckets are finer still, for very large groups.
FINER = [np.random.default_rng(table).permutation(BINS)[:10 if table < 100 else 20] for table in range(200)]

_EDGES = np.array([(bin_ << 64) // BINS for bin_ in range(BINS)], dtype=np.uint64)
#: For each bin, the order in which it tries the others while it is empty.
_PROBES = np.stack([np.random.default_rng(bin_).permutation(BINS) for bin_ in range(BINS)])

SKETCH = "doc_id long, content long, n_shingles long, digest binary, bands array<long>"


def combine(columns: np.ndarray) -> np.ndarray:
    """One key for each row of values."""
    keys = np.zeros(len(columns), dtype=np.uint64)
    for column in columns.T:
        keys = mix(keys * np.uint64(31) + column)
    return keys


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One value for each bin of a sorted array of distinct 64-bit hashes, not empty."""
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    values = shingles[np.minimum(first, len(shingles) - 1)]
    if not filled.all():
        empty = np.flatnonzero(~filled)
        lent = _PROBES[empty]
        values[empty] = values[lent[np.arange(len(empty)), filled[lent].argmax(axis=1)]]
    return values


def bands(shingles: np.ndarray) -> np.ndarray:
    return combine(sketch(shingles).reshape(BANDS, BAND_ROWS))


def finer_keys(shingles: np.ndarray) -> np.ndarray:
    values = sketch(shingles)
    return np.concatenate([combine(values[np.stack(FINER[:100])]), combine(values[np.stack(FINER[100:])])])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    shingles, offsets = shingle_words(*hash_words(texts), width)
    return [np.unique(shingles[offsets[i]:offsets[i + 1]]) for i in range(len(offsets) - 1)][:len(texts)]


def _sketcher(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sets = shingle_sets(part.column("text"), width)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "content": part.column("content"),
                    "n_shingles": pa.array([len(one) for one in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(one.tobytes(), digest_size=16).digest() for one in sets]),
                    "bands": pa.array([bands(one).view(np.int64) if len(one) else None for one in sets],
                                      pa.list_(pa.int64()))})
    return run


def _confirmer(width: int, similarity_percent: int):
    """Keep pairs of texts with 100 * common shingles >= percent * all shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                lefts = shingle_sets(part.column("text"), width)
                rights = shingle_sets(part.column("centre_text"), width)
                for at, (left, right) in enumerate(zip(lefts, rights), start):
                    common = len(left) + len(right) - len(np.union1d(left, right))
                    if 100 * common >= similarity_percent * (len(left) + len(right) - common):
                        kept.append(at)
            yield batch.select(["member", "centre"]).take(pa.array(kept, pa.int64()))
    return run


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, similarity_percent: int) -> DataFrame:
    """The pairs (``member``, ``centre``) that are similar enough on their full sets."""
    pairs = (pairs.join(texts.select(F.col("node").alias("member"), "text"), "member")
             .join(texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text")), "centre"))
    return stage(pairs.select("member", "centre", "text", "centre_text").mapInArrow(
        _confirmer(width, similarity_percent), pairs.select("member", "centre").schema))


def _components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it reaches, ``label``, for every node that has a link."""
    ends = links.select(F.col("member").alias("node"), "centre").unionByName(
        links.select(F.col("centre").alias("node"), "centre"))
    return connected_components(ends, "node", "centre")


def _shingler(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sets = [one.view(np.int64) for one in shingle_sets(part.column("text"), width)]
                yield pa.record_batch({"node": part.column("node"), "label": part.column("label"),
                                       "shingles": pa.array(sets, pa.list_(pa.int64()))})
    return run


def _open_classes(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``node`` and ``label`` of the classes in buckets that hold several components."""
    known = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    open_ = (known.groupBy("band", "key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where(F.col("low") != F.col("high")).select("band", "key"))
    return known.join(open_, ["band", "key"]).select("node", "label").distinct()


def _finer_keyer(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                sets = shingle_sets(part.column("text"), width)
                yield pa.record_batch({"node": part.column("node"), "label": part.column("label"),
                                       "n": pa.array([len(one) for one in sets], pa.int64()),
                                       "keys": pa.array([finer_keys(one).view(np.int64) for one in sets], pa.list_(pa.int64()))})
    return run


def _finer_stars(classes: DataFrame, texts: DataFrame, width: int, similarity_percent: int) -> DataFrame:
    """Pairs (``member``, ``centre``) of ``classes`` of different components that share a finer bucket."""
    chosen = texts.join(classes, "node").select("node", "label", "text")
    schema = chosen.select("node", "label").schema.add("n", LongType()).add("keys", ArrayType(LongType()))
    keyed = stage(chosen.mapInArrow(_finer_keyer(width), schema)).select(
        F.struct("node", "label", "n").alias("one"), F.posexplode("keys").alias("table", "key"))
    # Each bucket picks its centres anew, so that two leaves of one are less likely to be leaves of the next.
    draw = F.xxhash64("one.node", "table")
    centres = keyed.groupBy("table", "key").agg(
        F.array(F.min_by("one", draw), F.max_by("one", draw), F.min_by("one", F.xxhash64(draw))).alias("centres"),
        F.min("one.label").alias("low"), F.max("one.label").alias("high")).where(F.col("low") != F.col("high"))
    return (keyed.join(centres.select("table", "key", F.explode("centres").alias("centre")), ["table", "key"])
            .where((F.col("one.label") != F.col("centre.label"))
                   & (100 * F.least("one.n", "centre.n") >= similarity_percent * F.greatest("one.n", "centre.n")))
            .select(F.col("one.node").alias("member"), F.col("centre.node").alias("centre")).distinct())


def _possible_links(classes: DataFrame, texts: DataFrame, width: int, similarity_percent: int) -> DataFrame:
    """Pairs (``member``, ``centre``) of ``classes`` that include every link between different components."""
    chosen = texts.join(classes, "node").select("node", "label", "text")
    schema = chosen.select("node", "label").schema.add("shingles", ArrayType(LongType()))
    sets = stage(chosen.mapInArrow(_shingler(width), schema))
    each = sets.select("node", "label", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle"))
    between = each.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("uses"), F.min("label").alias("low"), F.max("label").alias("high")
    ).where(F.col("low") != F.col("high")).select("shingle", "uses")
    # "left" counts a set's shingles from this one to the last. A link has at least the given share of
    # either set in common, so its first common shingle has that many left on both sides.
    order = Window.partitionBy("node").orderBy(F.desc("uses"), F.desc("shingle"))
    first = stage(each.join(between, "shingle").withColumn("left", F.row_number().over(order).cast("long"))
                  .where(100 * F.col("left") >= similarity_percent * F.col("n")))
    blocks = F.ceil(F.col("uses") / BLOCK)
    one = first.select("shingle", F.pmod(F.xxhash64("node"), blocks).alias("block"), F.struct("node", "label", "n", "left").alias("one"))
    other = first.select("shingle", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
                         F.struct("node", "label", "n", "left").alias("other"))
    return (one.join(other, ["shingle", "block"])
            .where((F.col("one.node") > F.col("other.node")) & (F.col("one.label") != F.col("other.label"))
                   & (100 * F.least("one.n", "other.n") >= similarity_percent * F.greatest("one.n", "other.n")))
            .groupBy(F.col("one.node").alias("member"), F.col("other.node").alias("centre"))
            .agg(F.first(F.col("one.n") + F.col("other.n")).alias("both"),
                 (F.count(F.lit(1)) - 1 + F.least(F.min("one.left"), F.min("other.left"))).alias("most"))
            .where((100 + similarity_percent) * F.col("most") >= similarity_percent * F.col("both"))
            .select("member", "centre"))


def link_similar(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                 similarity_percent: int = 80, row_column: str | None = None, exact: bool = False) -> DataFrame:
    """Group documents that are linked by similarity, directly or through others.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``similarity_percent`` / 100. A-Z count as a-z. A text with
    fewer words has one shingle, its whole sequence; NULL, empty and blank texts have
    none and no links. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable, itself included) and ``kept`` (whether
    that is its own id). A NULL id comes first in that order. Repeated rows are copies of
    each other, and an empty table gives an empty result.

    Very large groups of texts that are half alike may hide a link between two of them; ``exact`` finds it, at a
    cost that grows with the square of such a group.

    Ids may repeat. If ``row_column`` names a column with a different whole number in each
    row, the result has it as ``row``, and exactly one row of each group is ``kept``.
    """
    names = {"doc_id": id_column, "text": text_column} | ({"row": row_column} if row_column else {})
    rows = source_columns(documents, names).select(
        F.col("doc_id").cast("long"), (F.col("row").cast("long") if row_column else F.xxhash64("text")).alias("content"), "text")
    sketches = stage(rows.mapInArrow(_sketcher(width), SKETCH))
    node = F.struct("doc_id", "content")
    classes = stage(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min(node).alias("node"), F.first("bands").alias("bands")))
    keyed = classes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("first")).where("size > 1")
    members = stage(keyed.join(shared, ["band", "key"]))
    texts = stage(rows.select(node.alias("node"), "text")
                  .join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]))

    pairs = stage(members.where(F.col("node") != F.col("first"))
                  .select(F.col("node").alias("member"), F.col("first").alias("centre")).distinct())
    links = _confirm(pairs, texts, width, similarity_percent)
    labels = _components(links)
    search = _possible_links if exact else _finer_stars
    possible = search(_open_classes(members, labels), texts, width, similarity_percent)
    missed = _confirm(stage(possible.join(pairs, ["member", "centre"], "left_anti")), texts, width, similarity_percent)
    labels = _components(links.unionByName(missed))

    groups = classes.join(labels, "node", "left").select(
        "digest", F.coalesce("label", "node").alias("first"))
    found = sketches.join(groups, "digest", "left").withColumn("first", F.coalesce("first", node))
    component = F.col("first.doc_id")
    if row_column:
        return found.select("doc_id", "n_shingles", component.alias("component_id"), (node == F.col("first")).alias("kept"),
                            F.col("content").alias("row"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the whole ``documents`` table, linked at 0.85 on three-word shingles."""
    return link_similar(read_table(spark, folder, "documents"), width=3, similarity_percent=85)
