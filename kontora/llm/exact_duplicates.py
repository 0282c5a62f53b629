"""Exact duplicates, decided on full texts in compressed radix tries.

Every text is compared after its ASCII white space is deleted. Tries do the
comparison twice, with the same code:

1. Each scan task inserts its texts and passes on one row per different text,
   so a text with millions of copies leaves a task once.
2. Those rows are partitioned by length and content hash. A second trie per
   partition merges them; its terminal nodes hold each text's owner.

A trie that outgrows its memory budget writes its largest subtree to a local
spill file and sends later texts of that subtree there; spilled subtrees are
worked off one by one at the end. Documents find their owner by joining on
the text's length and SHA-256, which Spark can split for a text with many copies.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.tables import read_table, source_columns

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Bytes of text and nodes that one trie keeps in memory.
TRIE_BYTES = 192 << 20
NODE_BYTES = 400

OWNERS = "size long, digest binary, content binary, longest long, owner long, copies long"


class Node:
    """The end of one edge: its label, the edges below, and what is known of a text that ends here."""

    __slots__ = ("label", "below", "entry", "spill")

    def __init__(self, label: bytes, entry: tuple | None = None):
        self.label, self.below, self.entry, self.spill = label, {}, entry, None


def merge(one: tuple | None, other: tuple) -> tuple:
    """Of two (longest, owner, copies, digest), the owner with most characters, then the smallest id.

    A NULL id comes after all others.
    """
    if one is None:
        return other
    rank = lambda entry: (-entry[0], entry[1] is None, entry[1] or 0)
    best = min(one, other, key=rank)
    return best[0], best[1], one[2] + other[2], one[3]


class Trie:
    """A Patricia trie of byte strings that holds at most ``budget`` bytes in memory."""

    def __init__(self, budget: int = TRIE_BYTES):
        self.root, self.used, self.budget = Node(b""), 0, budget

    def insert(self, text: bytes, entry: tuple) -> None:
        node, at = self.root, 0
        while True:
            if node.spill is not None:
                pickle.dump((text[at:], entry), node.spill)
                return
            if at == len(text):
                node.entry = merge(node.entry, entry)
                return
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = Node(text[at:], entry)
                self.used += len(text) - at + NODE_BYTES
                break
            label = child.label
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            same = _common(label, text, at)
            upper = Node(label[:same])
            child.label = label[same:]
            upper.below[child.label[0]] = child
            node.below[text[at]] = upper
            self.used += NODE_BYTES
            node, at = upper, at + same
        if self.used > self.budget:
            self._spill()

    def _spill(self) -> None:
        """Move the largest subtree below the first fork to a file."""
        top = self.root
        while len(top.below) == 1 and not next(iter(top.below.values())).spill:
            top = next(iter(top.below.values()))
        kept = [child for child in top.below.values() if child.spill is None and child.below]
        if not kept:  # only single texts are left, which need their place anyway
            self.budget = max(self.budget, 2 * self.used)
            return
        largest = max(kept, key=_weight)
        self.used -= _weight(largest) - len(largest.label) - NODE_BYTES
        spill = tempfile.TemporaryFile()
        for rest, entry in _walk(largest, b""):
            pickle.dump((rest, entry), spill)
        largest.below, largest.entry, largest.spill = {}, None, spill

    def entries(self) -> Iterator[tuple[bytes, tuple]]:
        """Every text once, with its merged entry."""
        pending = [(b"", self.root)]
        while pending:
            prefix, node = pending.pop()
            if node.spill is not None:
                part = Trie(self.budget)
                with node.spill as spill:
                    spill.seek(0)
                    while True:
                        try:
                            part.insert(*pickle.load(spill))
                        except EOFError:
                            break
                for rest, entry in part.entries():
                    yield prefix + rest, entry
                continue
            if node.entry is not None:
                yield prefix, node.entry
            pending += [(prefix + child.label, child) for child in node.below.values()]


def _common(label: bytes, text: bytes, at: int) -> int:
    """Length of the common start of ``label`` and ``text[at:]``, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def _walk(top: Node, prefix: bytes) -> Iterator[tuple[bytes, tuple]]:
    pending = [(prefix, top)]
    while pending:
        at, node = pending.pop()
        if node.spill is not None:
            with node.spill as spill:
                spill.seek(0)
                while True:
                    try:
                        rest, entry = pickle.load(spill)
                    except EOFError:
                        break
                    yield at + rest, entry
            continue
        if node.entry is not None:
            yield at, node.entry
        pending += [(at + child.label, child) for child in node.below.values()]


def _weight(top: Node) -> int:
    total, pending = 0, [top]
    while pending:
        node = pending.pop()
        total += len(node.label) + NODE_BYTES
        pending += node.below.values()
    return total


def _merge_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = Trie()
    for batch in batches:
        columns = [batch.column(name) for name in ("content", "longest", "owner", "copies", "digest")]
        for content, *entry in zip(*(column.to_pylist() for column in columns)):
            trie.insert(content, tuple(entry))
    rows, held = [], 0
    for content, entry in trie.entries():
        rows.append((content, *entry))
        held += len(content)
        if held > 8 << 20 or len(rows) >= 10_000:
            yield _batch(rows)
            rows, held = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    content, longest, owner, copies, digest = zip(*rows)
    return pa.record_batch({
        "size": pa.array([len(text) for text in content], pa.int64()), "digest": pa.array(digest, pa.binary()),
        "content": pa.array(content, pa.binary()), "longest": pa.array(longest, pa.int64()),
        "owner": pa.array(owner, pa.int64()), "copies": pa.array(copies, pa.int64())})


def group_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     row_column: str | None = None) -> DataFrame:
    """For each document, the one that stays of all documents with the same text.

    Texts are the same if they are identical after deleting ASCII white space;
    NULL counts as empty. Of a group, the row with the most characters stays,
    then the one with the smallest id; a NULL id comes last. Returns one row
    per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the compared text). Repeated rows each count; those
    with the owner's id and length are all ``kept``. Other columns are ignored,
    but for ``row_column``, which the result has as ``row``, to tell such rows
    apart. An empty table gives an empty result.
    """
    row = ["row"] if row_column else []
    rows = source_columns(documents, {"doc_id": id_column, "text": text_column} | dict.fromkeys(row, row_column))
    rows = rows.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *row)
    texts = rows.select(
        "doc_id", *row, F.length("text").cast("long").alias("characters"),
        F.regexp_replace("text", WHITE_SPACE, "").cast("binary").alias("content"))
    texts = texts.select("*", F.octet_length("content").cast("long").alias("size"),
                         F.unhex(F.sha2("content", 256)).alias("digest"))
    entries = texts.select("size", "digest", "content", F.col("characters").alias("longest"),
                           F.col("doc_id").alias("owner"), F.lit(1).cast("long").alias("copies"))
    owners = (entries.mapInArrow(_merge_texts, OWNERS)
              .repartition("size", "digest")
              .mapInArrow(_merge_texts, OWNERS)
              .select("size", "digest", "longest", "owner", "copies"))
    return (texts.select("doc_id", *row, "characters", "size", "digest")
            .join(owners, ["size", "digest"])
            .select("doc_id", F.col("owner").alias("keep_id"), F.col("copies").alias("group_size"),
                    (F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("characters") == F.col("longest")))
                    .alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), *row))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of the whole ``documents`` table."""
    return group_duplicates(read_table(spark, folder, "documents"))
