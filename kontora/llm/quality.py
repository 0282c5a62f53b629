"""Quality scores from a factorisation machine.

A document is a sparse vector x: hashed words (square root of their counts, scaled
to length one), and statistics of its structure and size, each as one of a few
levels. Its score is the logistic function of

    bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

with a short factor v_i per feature. The pairwise sum takes linear time, because it
equals half of (sum_i v_i x_i)^2 - sum_i (v_i x_i)^2, added over the factors.

The model is fitted on a bounded sample of labelled rows; scoring reads whole texts
in one pass, vectorised over each Arrow batch. The model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.tables import read_table, source_columns
from kontora.llm.words import PIECE_BYTES, hash_words, text_bytes

WORD_BITS = 15
LEVELS = 12
FACTORS = 8
#: Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 12_000
#: Share of rows that no model sees: those whose id hashes to 0 modulo this.
FOLDS = 5
THRESHOLD = 0.3

#: Structure statistics, each a share of a text's bytes, words or lines, or a logarithm.
STATISTICS = ("upper", "digit", "mark", "other", "space", "word_length", "marked_words", "distinct_words",
              "top_word", "repeated_pairs", "words", "line_words", "distinct_lines")
FEATURES = (1 << WORD_BITS) + len(STATISTICS) * (LEVELS + 1)

_CLASS = np.zeros(256, dtype=np.uint8)  # 0: lower-case letter
_CLASS[33:48] = _CLASS[58:65] = _CLASS[91:97] = _CLASS[123:127] = 3
_CLASS[48:58] = 2
_CLASS[65:91] = 1
_CLASS[128:] = 4
_CLASS[:33] = 5
_CLASS[127] = 5


@dataclass
class Features:
    """Sparse rows: ``columns[offsets[i]:offsets[i + 1]]`` and ``values`` of the same places are row i."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _runs(keys: np.ndarray, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, key) pairs in order of rows, with how often each occurs."""
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    starts = np.flatnonzero(new)
    return rows[starts], keys[starts], np.diff(starts, append=len(keys))


def extract_features(texts: pa.Array) -> Features:
    """Features of each text; an empty or NULL text has those of its statistics only."""
    count = len(texts)
    words, offsets = hash_words(texts)
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(count), sizes)
    found_rows, found, times = _runs(words, rows, count)

    data, at = text_bytes(texts)
    length = np.maximum(np.diff(at), 1)
    shares = np.zeros((6, count))
    lines = np.zeros(count)
    low, high = int(at[0]), int(at[-1])
    for start in range(low, high, PIECE_BYTES):
        piece = data[start:min(start + PIECE_BYTES, high)]
        cuts = np.clip(at - start, 0, len(piece))
        kinds = _CLASS[piece]
        for kind in range(1, 6):
            shares[kind] += _per_text(kinds == kind, cuts)
        lines += _per_text(piece == 10, cuts)
    lines += 1
    some = np.maximum(sizes, 1)
    distinct = np.bincount(found_rows, minlength=count)
    top = np.zeros(count)
    np.maximum.at(top, found_rows, times)
    pairs = words[:-1] * np.uint64(31) + words[1:] if len(words) else words
    inside = rows[:-1] == rows[1:] if len(words) else np.zeros(0, dtype=bool)
    pair_rows, _, _ = _runs(pairs[inside], rows[:-1][inside] if len(words) else rows, count)
    distinct_pairs = np.bincount(pair_rows, minlength=count)
    statistics = np.stack([
        shares[1] / length * 4, shares[2] / length * 8, shares[3] / length * 4, shares[4] / length * 4,
        shares[5] / length * 3, (length - shares[5]) / some / 12, np.minimum(shares[3] / some, 2) / 2,
        distinct / some, top / some * 3, distinct_pairs / np.maximum(sizes - 1, 1),
        np.log10(1 + sizes) / 5, np.log10(1 + sizes / lines) / 4, np.log10(lines) / 3])
    levels = np.clip(statistics * LEVELS, 0, LEVELS).astype(np.int64)
    base = (1 << WORD_BITS) + np.arange(len(STATISTICS))[:, None] * (LEVELS + 1)

    buckets = (found >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    weights = np.sqrt(times)
    norms = np.sqrt(np.maximum(np.bincount(found_rows, weights=times, minlength=count), 1))
    columns = np.concatenate([buckets, (base + levels).T.ravel()])
    values = np.concatenate([weights / norms[found_rows], np.full(count * len(STATISTICS), 0.5)])
    owners = np.concatenate([found_rows, np.repeat(np.arange(count), len(STATISTICS))])
    order = np.argsort(owners, kind="stable")
    return Features(columns[order].astype(np.int32), values[order].astype(np.float32),
                    np.concatenate([[0], np.cumsum(distinct + len(STATISTICS))]))


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, weights = x.offsets[:-1], x.values[:, None]
        terms = self.factors[x.columns] * weights
        totals = np.add.reduceat(terms, starts, axis=0)
        pairs = 0.5 * (totals ** 2 - np.add.reduceat(terms ** 2, starts, axis=0)).sum(axis=1)
        return self.bias + np.add.reduceat(self.linear[x.columns] * x.values, starts) + pairs, totals, terms

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each row."""
        if len(x.offsets) < 2:
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0], -30, 30)))


def fit(x: Features, labels: np.ndarray, factors: int = FACTORS, passes: int = 12, rate: float = 0.1,
        penalty: float = 1e-5, batch: int = 64, seed: int = 3) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss, over shuffled small batches."""
    random = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(FEATURES), random.normal(0, 0.02, (FEATURES, factors)))
    if not len(labels):
        return model
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen, seen_factors = np.full(FEATURES, 1e-2), np.full((FEATURES, factors), 1e-2)
    sizes = np.diff(x.offsets)
    for _ in range(passes):
        order = random.permutation(len(labels))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            lengths = sizes[chosen]
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            places = np.arange(offsets[-1]) + np.repeat(x.offsets[chosen] - offsets[:-1], lengths)
            part = Features(x.columns[places], x.values[places], offsets)
            raw, totals, terms = model._sums(part)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]
            model.bias -= 0.1 * rate * float(error.mean())
            each = np.repeat(error, lengths) * part.values
            columns, inverse = np.unique(part.columns, return_inverse=True)
            slope = np.bincount(inverse, weights=each) + penalty * model.linear[columns]
            pulls = each[:, None] * (np.repeat(totals, lengths, axis=0) - terms)
            slopes = np.stack([np.bincount(inverse, weights=pulls[:, k]) for k in range(factors)], axis=1)
            slopes += penalty * model.factors[columns]
            seen[columns] += slope ** 2
            seen_factors[columns] += slopes ** 2
            model.linear[columns] -= rate * slope / np.sqrt(seen[columns])
            model.factors[columns] -= 0.5 * rate * slopes / np.sqrt(seen_factors[columns])
    return FactorisationMachine(model.bias, model.linear.astype(np.float32), model.factors.astype(np.float32))


def is_held_out(document_id: Column) -> Column:
    """Rows that are kept for testing: crc32 of the id as text, modulo the number of folds, is 0."""
    return F.coalesce(F.crc32(document_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            x = extract_features(part.column("text"))
            rows = range(part.num_rows)
            cut = lambda array: [array[x.offsets[i]:x.offsets[i + 1]].tobytes() for i in rows]
            yield pa.record_batch({"label": part.column("label"), "columns": pa.array(cut(x.columns), pa.binary()),
                                   "values": pa.array(cut(x.values), pa.binary())})


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled documents (``doc_id``, ``text``; ``doc_id``, ``label``).

    Rows that ``is_held_out`` picks, and NULL labels, are never used. The
    sample is the rows with the smallest hashes of their ids, so reruns agree.
    """
    known = (labels.where(F.col("label").isNotNull() & ~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = source_columns(documents, {"doc_id": "doc_id", "text": "text"})
    rows = (texts.join(F.broadcast(known), "doc_id").select("label", "text")
            .mapInArrow(_sample_features, "label int, columns binary, values binary")
            .limit(sample_rows).toArrow())  # ids may repeat
    if not rows.num_rows:
        return fit(Features(*[np.zeros(0, dtype=np.int64)] * 2, np.zeros(1, dtype=np.int64)), np.zeros(0))
    columns = [np.frombuffer(row, dtype=np.int32) for row in rows["columns"].to_pylist()]
    values = [np.frombuffer(row, dtype=np.float32) for row in rows["values"].to_pylist()]
    # Tasks finish in any order: sort the rows, so that reruns fit the same model.
    order = sorted(range(len(columns)), key=lambda i: (len(columns[i]), columns[i].tobytes()))
    lengths = [len(columns[i]) for i in order]
    x = Features(np.concatenate([columns[i] for i in order]), np.concatenate([values[i] for i in order]),
                 np.concatenate([[0], np.cumsum(lengths)]))
    return fit(x, np.array(rows["label"].to_pylist(), dtype=np.float64)[order])


def score_documents(documents: DataFrame, model: FactorisationMachine, text_column: str = "text",
                    score_column: str = "score") -> DataFrame:
    """Add ``score_column`` to every row; NULL and empty texts get a score too."""
    spark = documents.sparkSession
    held = spark.sparkContext.broadcast(model)  # FEATURES x (FACTORS + 1) numbers, whatever the input

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [held.value.score(extract_features(texts.slice(start, 256))) for start in range(0, len(texts), 256)]
        return pa.array(np.concatenate(parts).astype(np.float64) if parts else np.zeros(0))

    return documents.withColumn(score_column, score(documents[text_column]))


def quality_labels(labels: DataFrame) -> DataFrame:
    return source_columns(labels, {"doc_id": "doc_id", "label": "quality"})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, by a model of ``labels.quality``."""
    documents = source_columns(read_table(spark, folder, "documents"), {"doc_id": "doc_id", "text": "text"})
    model = train(documents, quality_labels(read_table(spark, folder, "labels")))
    return score_documents(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
