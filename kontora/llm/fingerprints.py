"""Document fingerprints by winnowing, in SQL functions only.

A text's words are hashed, every run of ``GRAM`` words gets one hash, and of each
``WINDOW`` runs in a row the smallest hash is chosen, the rightmost one on ties.
Chosen hashes keep their positions. Any passage of ``GRAM + WINDOW - 1`` words that
two texts share therefore puts at least one common hash into both fingerprints.

A hash and its position are packed into one number, hash first and the position
counted backwards, so that the smallest number is the right choice by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontora.llm.tables import source_columns

GRAM = 5
WINDOW = 16
_POSITION_BITS = 31
_LAST = (1 << _POSITION_BITS) - 1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, although lambdas inside refer to it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _grams(words: Column, gram: int) -> Column:
    """A packed hash and position for each run of words; runs over the end hold the last words only."""
    return F.transform(words, lambda word, at: F.shiftleft(
        F.hash(word, *[F.get(words, at + step) for step in range(1, gram)]).cast("long"), _POSITION_BITS) + (_LAST - at))


def _sliding_min(values: Column, width: int) -> Column:
    """The minimum of each ``width`` values in a row; stretches over the end hold the last values only."""
    done = 1
    while done < width:  # overlapping short stretches make up longer ones
        reach = min(4 * done, width)
        shifts = sorted({min(step * done, reach - done) for step in (1, 2, 3)} - {0})
        values = _min_with(values, shifts)
        done = reach
    return values


def _min_with(values: Column, shifts: list[int]) -> Column:
    """Each value's minimum with those at the given distances after it."""
    return _bound(values, lambda held: F.transform(
        held, lambda value, at: F.least(value, *[F.get(held, at + shift) for shift in shifts])))


def _whole(values: Column, width: int) -> Column:
    """Only the stretches of full width, or the first if there is none."""
    return _bound(values, lambda held: F.slice(held, F.lit(1), F.greatest(F.size(held) - (width - 1), F.lit(1))))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The chosen hashes of a text with their positions, packed, in order of position.

    A text with fewer than ``gram`` words has one run, all of its words. NULL and
    blank texts have none, and an empty fingerprint.
    """
    # Splitting leaves an empty string before leading and after trailing white space.
    parts = _bound(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda held: F.slice(
        held, F.when(F.get(held, F.lit(0)) == "", 2).otherwise(1),
        F.greatest(F.lit(0), F.size(held) - F.when(F.get(held, F.lit(0)) == "", 1).otherwise(0)
                   - F.when((F.size(held) > 1) & (F.element_at(held, -1) == ""), 1).otherwise(0))))
    words = F.transform(parts, lambda word: F.hash(word))
    grams = _whole(_bound(words, lambda held: _grams(held, gram)), gram)
    return F.array_distinct(_whole(_sliding_min(grams, window), window))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda chosen: F.shiftright(chosen, _POSITION_BITS)))


def as_text(fingerprint: Column) -> Column:
    """``hash@position`` of each chosen run, separated by blanks."""
    return F.array_join(F.transform(fingerprint, lambda chosen: F.concat(
        F.shiftright(chosen, _POSITION_BITS).cast("string"), F.lit("@"),
        (_LAST - chosen.bitwiseAND(_LAST)).cast("string"))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Common hashes of two sets as a share of all their hashes; 1 for two empty sets."""
    common = F.size(F.array_intersect(one, other))
    return F.coalesce(common / F.nullif(F.size(one) + F.size(other) - common, F.lit(0)), F.lit(1.0))


def fingerprint_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_chars`` and ``fingerprint`` (as text) of every row, repeated rows and NULL ids included.

    NULL texts count as empty. Equal texts have equal fingerprints.
    """
    text = F.coalesce("text", F.lit(""))
    return source_columns(documents, {"doc_id": id_column, "text": text_column}).select(
        "doc_id", F.length(text).cast("long").alias("n_chars"), as_text(winnow(text)).alias("fingerprint"))
