"""Packing documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut between words into pieces. Pieces
are placed longest first, each into the open sequence that it fills best. Where none
has room, a new one opens, of the length that costs least per word it can expect to
hold, given the pieces still to come. In the end each sequence shrinks to the shortest
permitted length that holds its contents.

Each task packs its documents in groups of bounded size, so memory stays bounded and
nothing is shuffled; a group is large enough to fill its sequences almost wholly.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontora.llm.tables import read_table, source_columns
from kontora.llm.words import hash_words, text_bytes

#: Permitted sequence lengths, in words.
CAPACITIES = (512, 1024, 2048, 4096)
#: Documents and bytes of text that are packed together.
GROUP_ROWS = 20_000
GROUP_BYTES = 48 << 20

PLACED = "sequence_id long, capacity int, position int, doc_id long, piece int, n_words int"


def sequence_cost(capacity: int) -> float:
    """Relative cost of one training sequence: its words, a fixed part, and attention's growth with length."""
    return 32 + capacity * (1 + capacity / 32_768)


def pack_sizes(sizes: np.ndarray, capacities: tuple[int, ...] = CAPACITIES,
               cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size, its sequence's number, the offset in it; and each sequence's final capacity.

    Sizes are at most the largest capacity. Size 0 takes no room.
    """
    capacities = tuple(sorted(capacities))
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    used: list[int] = []
    opened: list[int] = []
    room: list[tuple[int, int]] = []  # free words and number of each open sequence, in order
    order = np.argsort(-sizes, kind="stable")
    left = int(sizes.sum())
    for at in order:
        size = int(sizes[at])
        place = bisect_left(room, (size, -1))
        if place < len(room):
            free, number = room.pop(place)
        else:
            number = len(used)
            capacity = min((c for c in capacities if c >= size), key=lambda c: (cost(c) / max(min(c, left), 1), c))
            free = capacity
            used.append(0)
            opened.append(capacity)
        bins[at], offsets[at] = number, used[number]
        used[number] += size
        left -= size
        if free > size or not size:
            insort(room, (free - size, number))
    final = [capacities[bisect_left(capacities, words)] for words in used]
    return bins, offsets, np.array(final, dtype=np.int64)


def _packer(capacities: tuple[int, ...], with_text: bool):
    largest = max(capacities)

    def pack(group: list[tuple], first: int) -> tuple[pa.RecordBatch, int]:
        doc_ids, pieces, sizes, texts = zip(*group)
        bins, offsets, final = pack_sizes(np.array(sizes, dtype=np.int64), capacities)
        order = np.lexsort((offsets, bins))
        columns = {
            "sequence_id": pa.array(first + bins[order]), "capacity": pa.array(final[bins[order]], pa.int32()),
            "position": pa.array(offsets[order], pa.int32()), "doc_id": pa.array([doc_ids[i] for i in order], pa.int64()),
            "piece": pa.array([pieces[i] for i in order], pa.int32()), "n_words": pa.array([sizes[i] for i in order], pa.int32())}
        if with_text:
            columns["text"] = pa.array([texts[i] for i in order], pa.binary()).cast(pa.string())
        return pa.record_batch(columns), first + len(final)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        group, held = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                for row in _pieces(part, largest, with_text):
                    group.append(row)
                    held += len(row[3])
                    if len(group) >= GROUP_ROWS or held >= GROUP_BYTES:
                        packed, number = pack(group, number)
                        yield packed
                        group, held = [], 0
        if group:
            yield pack(group, number)[0]
    return run


def _pieces(batch: pa.RecordBatch, largest: int, with_text: bool) -> Iterator[tuple]:
    """Document id, piece number, words and text of each piece; the pieces of a text add up to it."""
    column = batch.column("text")
    _, offsets = hash_words(column)
    data, bounds = text_bytes(column)
    for at, doc_id in enumerate(batch.column("doc_id").to_pylist()):
        words = int(offsets[at + 1] - offsets[at])
        text = data[bounds[at]:bounds[at + 1]]
        cuts = [0, len(text)]
        if words > largest:
            blank = np.isin(text, (9, 10, 11, 12, 13, 32))
            starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
            cuts = [0, *starts[largest::largest].tolist(), len(text)]
        for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
            size = min(largest, words - piece * largest)
            yield doc_id, piece, size, text[start:end].tobytes() if with_text else b""


def pack_documents(documents: DataFrame, capacities: tuple[int, ...] = CAPACITIES, with_text: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: its sequence, the sequence's capacity, and its place there.

    ``piece`` counts a document's pieces from 0, and ``with_text`` adds their texts,
    which joined give the document's. NULL and blank texts take no room but keep
    their row; repeated rows are packed each by itself.
    """
    rows = source_columns(documents, {"doc_id": id_column, "text": text_column}).select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_packer(tuple(capacities), with_text), PLACED + (", text string" if with_text else ""))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table, packed."""
    return pack_documents(read_table(spark, folder, "documents"))
