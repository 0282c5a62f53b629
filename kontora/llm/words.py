"""Word and shingle hashes of whole batches of texts, vectorised with numpy.

Texts arrive as Arrow string columns. Their UTF-8 bytes are hashed in pieces of
a few megabytes, cut between words, so memory follows the piece and not the
batch; a very long text is merely spread over several pieces. Words are runs of
bytes other than ASCII white space, and A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letters() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[_SPACE] = 0
    return codes


_LETTERS = _letters()
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each text's offsets in them; NULL is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)), offsets


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of each text, and each text's offsets in the hashes."""
    data, offsets = text_bytes(column)
    if len(offsets) < 2 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint64), np.zeros(max(len(offsets), 1), dtype=np.int64)
    hashes, starts, at, end = [], [], int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + PIECE_BYTES, end)
        while stop < end:  # a piece ends before white space
            ahead = np.flatnonzero(_SPACE[data[stop:stop + PIECE_BYTES]])
            if len(ahead):
                stop += int(ahead[0])
                break
            stop = min(stop + PIECE_BYTES, end)
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        found, where = _hash_piece(data[at:stop], cuts)
        hashes.append(found)
        starts.append(where + at)
        at = stop
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, offsets)


def _hash_piece(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = cuts[cuts < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    spans = np.diff(starts, append=len(data))
    powers = np.full(int(spans.max()), _STEP, dtype=np.uint64).cumprod(dtype=np.uint64)
    places = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    terms = _LETTERS[data[starts[0]:]] * powers[places]
    return mix(np.add.reduceat(terms, starts - starts[0])), starts


def shingle_words(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and each text's offsets in them.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes) + np.repeat(offsets[:-1], sizes)
    ends = np.repeat(offsets[1:], sizes)
    total = np.zeros(len(at), dtype=np.uint64)
    for _ in range(width):
        there = at < ends
        total = mix(total * _STEP + np.where(there, words[np.minimum(at, len(words) - 1)], np.uint64(1))) if len(at) else total
        at = at + 1
    return total, bounds
