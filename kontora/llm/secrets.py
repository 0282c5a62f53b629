"""Find passwords, keys and tokens in texts.

Some secrets have a form of their own: an assignment to a telling name, an access key, a long
hexadecimal number. Others are only recognised by being random. Every other long run of key characters is
put to a battery of tests, after the smallest encoding that holds its characters has been inferred:

* chi-squared: are the encoding's characters used evenly?
* runs: how often does the kind of character (word, capitals, digits) change?
* serial correlation: does a character's place in the alphabet depend on the one before?

Each test states how far the run is from ordinary writing of the same length, in standard deviations. Their
mean is a valid score however much the tests depend on each other, if a cautious one. Short runs can hardly
stand out, and of all runs in a text those are reported that keep the expected share of false ones
below a limit (Benjamini-Hochberg, with weights by length).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.tables import read_table, source_columns

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Each match of ASSIGNMENT holds one of these, so other texts needn't be searched.
NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{16,}")
ASSIGNED_LENGTH, ACCESS_LENGTH = 12, 18
KINDS = ("assign", "access", "hex", "random")

#: Runs long enough to be tested; the hexadecimal ones and access keys are among them.
RUN = re.compile("[A-Za-z0-9+/_-]{16,}")
#: The order of characters in which an encoding counts, and the encodings, smallest first.
CODES = {letter: code for code, letter in enumerate("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_")}
ENCODINGS = [(16, re.compile("[0-9A-F]+|[0-9a-f]+")), (32, re.compile("[A-Z2-7]+|[a-z2-7]+")),
             (36, re.compile("[0-9A-Z]+|[0-9a-z]+")), (64, re.compile(".+"))]
#: A word with or without a capital, capitals or digits, each with a sign before it, or a lone sign.
PIECE = re.compile("[+/_-]?(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)|.")

# Ordinary writing: chance that two characters are equal, that a new piece begins, and the correlation of neighbours.
SAME, NEW_PIECE, CORRELATION = 0.065, 0.2, 0.6
#: Expected share of ordinary runs among the random ones that are reported.
FALSE_SHARE = 0.01

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def chi_squared(pairs: float, n: int, size: int) -> float:
    """The statistic for even use of ``size`` characters, if ``pairs`` of a run's ``n`` characters are equal."""
    return size / n * (2 * pairs + n) - n


def randomness(run: str) -> float:
    """How many standard deviations a run is from ordinary writing, towards random characters."""
    n = len(run)
    size = next(size for size, letters in ENCODINGS if letters.fullmatch(run))
    pairs = sum(count * (count - 1) // 2 for count in Counter(run).values())
    expected = n * (n - 1) / 2 * max(SAME, 2 / size)  # varies by its square root
    deviation = chi_squared(expected + math.sqrt(expected), n, size) - chi_squared(expected, n, size)
    even = (chi_squared(expected, n, size) - chi_squared(pairs, n, size)) / deviation
    changes = sum(1 for _ in PIECE.finditer(run)) - 1
    runs = (changes - NEW_PIECE * (n - 1)) / math.sqrt(NEW_PIECE * (1 - NEW_PIECE) * (n - 1))
    codes = [CODES[letter] for letter in run]
    mean = sum(codes) / n
    spread = sum((code - mean) ** 2 for code in codes)
    if not spread:
        return -math.inf
    related = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / spread
    serial = (math.atanh(CORRELATION) - math.atanh(max(-0.99, min(0.99, related)))) * math.sqrt(n - 3)
    return (even + runs + serial) / 3


def random_runs(runs: list[str]) -> list[int]:
    """Places of the runs that are random, so that few of them are expected to be ordinary writing."""
    if not runs:
        return []
    mean = sum(map(len, runs)) / len(runs)
    # The chance that ordinary writing scores as high, over the run's share of the permitted errors.
    chances = sorted((math.erfc(randomness(run) / math.sqrt(2)) / 2 * mean / len(run), at) for at, run in enumerate(runs))
    last = max((rank for rank, (chance, _) in enumerate(chances, 1) if chance <= FALSE_SHARE * rank / len(runs)), default=0)
    return [at for _, at in chances[:last]]


def find_spans(text: str) -> list[Span]:
    """All secrets of a text in order, as (start, place of the kind in ``KINDS``, end)."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= ASSIGNED_LENGTH]
    others = []
    for run in RUN.finditer(text):
        known = [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text, *run.span()) if len(m[0]) >= ACCESS_LENGTH]
        known += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *run.span())]
        found += known
        if not known and not run[0].isdigit():
            others.append(run)
    assigned = sorted((start, end) for start, kind, end in found if kind == 0)
    others = [run for run in others if not any(start < run.end() and run.start() < end for start, end in assigned)]
    found += [(others[at].start(), 3, others[at].end()) for at in random_runs([run[0] for run in others])]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text.as_py() or "")]
                 for text in batch.column("text")]
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(found, pa.list_(span))})


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of each document: ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Positions count code points, the end is exclusive. Kinds are ``assign`` (a value given to a name such as
    password, with the name), ``access``, ``hex`` and ``random``. Spans stand in the order of their start, then of
    the kinds; one kind's don't overlap, and random ones overlap none. NULL and empty texts have none. Repeated rows each have
    a result of their own, and an empty table gives an empty one.
    """
    rows = source_columns(documents, {"doc_id": id_column, "text": text_column})
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(_scan, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``: counts of those with a form of their own and their hash, and all spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    formed = F.filter("spans", lambda span: span["kind"] != "random")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(formed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
