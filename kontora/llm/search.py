"""Ranked lexical search: the best documents of a whole corpus for each of a set of queries.

The corpus is read once. Each task turns its documents into index blocks of bounded size,
which hold the postings of the terms that the queries ask for, and Spark adds up the
document frequencies. Then every block is searched for every query, in two ways that meet:

* Term at a time: the query's short lists in the block are added up into accumulators.
* Document at a time: the accumulators now count as one more list with a known highest
  value. It and the long lists are walked together in the order of documents. Windows of
  documents whose highest possible score is below the best scores so far are skipped.

A task keeps the best documents of each query over its blocks, and Spark ranks what the
tasks found. Scores are exact whole numbers, so the ranking doesn't depend on the partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontora.llm.tables import read_table, source_columns
from kontora.llm.words import text_bytes
from kontora.runtime import stage

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PIECE_BYTES = 1 << 22
#: An index block ends with the batch that brings it to this many occurrences or documents.
BLOCK_OCCURRENCES = 2_000_000
BLOCK_DOCUMENTS = 1 << 15
#: Queries are worked off in groups with about this many bytes of terms, which every task holds.
QUERY_BYTES = 1 << 25
#: Documents that are skipped or scored together.
WINDOW = 64
#: A list is short if it names less than one document in so many of the block.
SHORT = 16
#: First-level groups in which the tasks' findings for one query are ranked.
SPREAD = 64

BLOCKS = ("n_documents long, n_terms long, doc_ids binary, sizes binary, terms array<int>, lengths array<int>, "
          "places binary, counts binary")
_NO_ID = np.iinfo(np.int64).min

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[[code for code in range(128) if not chr(code).isalnum()]] = 0
_FOLD[65:91] += 32


def split_terms(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The lower-cased terms of a batch of texts and the text that each stands in, a few megabytes at a time."""
    data, offsets = text_bytes(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        while stop < end:  # a piece ends before a separator
            ahead = np.flatnonzero(_FOLD[data[stop:stop + PIECE_BYTES]] == 0)
            if len(ahead):
                stop += int(ahead[0])
                break
            stop = min(stop + PIECE_BYTES, end)
        letters = _FOLD[data[at:stop]]
        inside = letters != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        first[cuts] = inside[cuts]
        starts = np.flatnonzero(first)
        if len(starts):
            bounds = np.concatenate([[0], np.cumsum(np.add.reduceat(inside, starts, dtype=np.int64))])
            terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(bounds), pa.py_buffer(letters[inside])])
            yield terms, np.searchsorted(offsets, starts + at, side="right") - 1
        at = stop


def _indexer(terms):
    """Index blocks of the documents, with postings of the given terms only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms.value, pa.large_binary())
        ids, sizes, found = [], [], []
        documents = occurrences = 0

        def block() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            term, place = np.divmod(keys, documents_limit)
            listed, lengths = np.unique(term, return_counts=True)
            size = np.concatenate(sizes)
            return pa.record_batch({
                "n_documents": pa.array([np.count_nonzero(size)], pa.int64()), "n_terms": pa.array([size.sum()], pa.int64()),
                "doc_ids": [np.concatenate(ids).tobytes()], "sizes": [size.tobytes()],
                "terms": pa.array([listed], pa.list_(pa.int32())), "lengths": pa.array([lengths], pa.list_(pa.int32())),
                "places": [place.astype(np.int32).tobytes()], "counts": [counts.astype(np.int32).tobytes()]})

        documents_limit = 1 << 32  # places in a block are smaller
        for batch in batches:
            size = np.zeros(batch.num_rows, dtype=np.int64)
            for words, texts in split_terms(batch.column("text")):
                size += np.bincount(texts, minlength=batch.num_rows)
                match = pc.fill_null(pc.index_in(words, value_set=wanted), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                asked = match >= 0
                found.append(match[asked] * documents_limit + texts[asked] + documents)
                occurrences += len(found[-1])
            ids.append(batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False))
            sizes.append(size)
            documents += batch.num_rows
            if found and (occurrences >= BLOCK_OCCURRENCES or documents >= BLOCK_DOCUMENTS):
                yield block()
                ids, sizes, found = [], [], []
                documents = occurrences = 0
        if found:
            yield block()
    return run


class IndexBlock:
    """Postings of one block with the score that each adds, for ``best``."""

    def __init__(self, row: dict, weights: np.ndarray, n_documents: int, n_terms: int):
        self.ids = np.frombuffer(row["doc_ids"], dtype=np.int64)
        size = 10 + 90 * np.frombuffer(row["sizes"], dtype=np.int64) * n_documents // n_terms
        self.places = np.frombuffer(row["places"], dtype=np.int32)
        count = np.frombuffer(row["counts"], dtype=np.int32).astype(np.int64)
        terms, lengths = np.array(row["terms"], dtype=np.int64), np.array(row["lengths"], dtype=np.int64)
        self.values = np.repeat(weights[terms], lengths) * (10**9 * count // (1000 * count + 8 * size[self.places]))
        ends = np.cumsum(lengths)
        self.lists = dict(zip(terms.tolist(), zip((ends - lengths).tolist(), ends.tolist())))
        self.windows = -(-len(self.ids) // WINDOW)
        self.peaks: dict[int, np.ndarray] = {}

    def _peaks(self, term: int) -> np.ndarray:
        """The highest value of a long list in each window."""
        if term not in self.peaks:
            start, end = self.lists[term]
            values = np.zeros(self.windows * WINDOW, dtype=np.int64)
            values[self.places[start:end]] = self.values[start:end]
            self.peaks[term] = values.reshape(-1, WINDOW).max(axis=1)
        return self.peaks[term]

    def best(self, query: list[int], top: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``top`` (scores and ids of the best ``k`` so far) brought up to date with this block."""
        lists = [(*self.lists[term], term) for term in query if term in self.lists]
        if not lists:
            return top
        sums = np.zeros(self.windows * WINDOW, dtype=np.int64)
        long = []
        for start, end, term in lists:
            if (end - start) * SHORT < len(self.ids):
                sums[self.places[start:end]] += self.values[start:end]
            else:
                long.append((start, end, term))
        rest = np.zeros(self.windows, dtype=np.int64)  # what the long lists can add in a window
        for _, _, term in long:
            rest += self._peaks(term)
        peaks = rest + sums.reshape(-1, WINDOW).max(axis=1)
        # k documents reach this score, so a lower one can't be among the best. Equal ones can, by their id.
        least = max(1, int(top[0][-1]) if len(top[0]) == k else 1, int(np.partition(sums, -k)[-k]) if len(sums) >= k else 1)
        open_ = np.flatnonzero(peaks >= least)
        for at in range(0, len(open_), WINDOW):
            windows = open_[at:at + WINDOW]
            windows = windows[peaks[windows] >= least]
            places = (windows[:, None] * WINDOW + np.arange(WINDOW)).ravel()
            places = places[sums[places] + np.repeat(rest[windows], WINDOW) >= least]
            scores = sums[places]
            for start, end, _ in long:
                there = np.minimum(start + np.searchsorted(self.places[start:end], places), end - 1)
                scores += np.where(self.places[there] == places, self.values[there], 0)
            good = scores >= least
            scores = np.concatenate([top[0], scores[good]])
            ids = np.concatenate([top[1], self.ids[places[good]]])
            order = np.lexsort((ids, -scores))[:k]
            top = scores[order], ids[order]
            if len(order) == k:
                least = max(least, int(top[0][-1]))
        return top


def _searcher(queries, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_documents, n_terms, items = queries.value
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(items)
        for batch in batches:
            for at in range(batch.num_rows):
                block = IndexBlock(batch.slice(at, 1).to_pylist()[0], weights, n_documents, n_terms)
                best = [block.best(terms, top, k) for (_, terms), top in zip(items, best)]
        for (item, _), (scores, ids) in zip(items, best):
            if len(ids):
                yield pa.record_batch({"item_id": pa.array([item] * len(ids), pa.int64()),
                                       "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": pa.array(scores)})
    return run


def _best(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_group(documents: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    spark = documents.sparkSession
    items = [(row["item_id"], row["terms"]) for row in queries.collect()]
    terms = sorted({term for _, found in items for term in found})
    index = stage(documents.mapInArrow(_indexer(spark.sparkContext.broadcast([term.encode() for term in terms])), BLOCKS))
    n_documents, n_terms = index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    uses = index.select(F.explode(F.arrays_zip("terms", "lengths")).alias("list")).groupBy("list.terms").agg(F.sum("list.lengths"))
    weights = np.zeros(len(terms), dtype=np.int64)
    for term, count in uses.collect():
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * count + 1)))
    numbers = {term: number for number, term in enumerate(terms)}
    plan = weights, n_documents, n_terms, [(item, [numbers[term] for term in found]) for item, found in items]
    return index.mapInArrow(_searcher(spark.sparkContext.broadcast(plan), k), "item_id long, doc_id long, score long")


def search(documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
           query_id_column: str = "item_id", query_column: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Each term of the query, counted once, adds ``w * (10**9 * tf div (1000 * tf + 8 * m))``. Its weight ``w`` is
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, and ``m`` is ``10 + 90 * n * N div L``, where the document holds
    the term ``tf`` times among ``n`` terms, ``df`` of ``N`` documents hold it, and all documents have ``L`` terms.
    Documents without a term don't count. A-Z count as a-z.

    Only scores above 0 are ranked; equal ones in the order of ids, NULL first. A query without terms, or whose terms
    stand in no document, has no rows. NULL texts have no terms. Query rows with the same id are one query. Repeated
    documents are ranked one by one. If either table is empty, so is the result.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0))
    asked = (source_columns(queries, {"item_id": query_id_column, "text": query_column})
             .select(F.col("item_id").cast("long"), F.explode(words).alias("term"))
             .groupBy("item_id").agg(F.collect_set("term").alias("terms")))
    asked = stage(asked.withColumn("bytes", F.octet_length(F.array_join("terms", " "))))
    groups = -(-(asked.agg(F.sum("bytes")).first()[0] or 1) // QUERY_BYTES)
    texts = source_columns(documents, {"doc_id": id_column, "text": text_column}).select(F.col("doc_id").cast("long"), "text")
    found = reduce(DataFrame.unionByName, [
        _search_group(texts, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group), k) for group in range(groups)])
    # Many tasks report on each query, so their findings are ranked in two steps.
    part = _best(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))), k, "item_id", "part")
    return _best(part.drop("rank", "part"), k, "item_id").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents of the whole ``documents`` table that are closest to each ``benchmark`` item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes),
postings AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN postings USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10
"""
