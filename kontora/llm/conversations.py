"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, given another role, deleted or inserted, each at a price.

The cheapest repair is found by parsing intervals of turns, bottom-up by length (weighted CYK).
The grammar is in Chomsky normal form. It has one symbol ``A[p, q]`` for each pair of states that an
interval can lead from and to, and the rules ``A[p, q] -> A[p, r] A[r, q]``. A cell holds the least
(cost, edits) for each symbol, with all useful insertions worked in (their closure). As the symbols cover
all pairs of states, every way to split an interval gives the same cell. So one split an interval
is enough, time grows with the number of turns, and the halves may come from different tasks.

Spark numbers the turns of each conversation, a long one in several tasks, and cells are first
built for spans of bounded length. Texts are read again for the repaired turns only.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from kontora.llm.ordering import add_total_before
from kontora.llm.tables import source_columns
from kontora.runtime import stage

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\x0b\f\r"
#: Turns whose cell is computed in one go; longer conversations are put together from such spans.
SPAN = 4096

#: States: 0 before the first turn, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
LEGAL = {"su", "ua", "au"}

Cell = dict[tuple[int, int], tuple[int, str]]


def join_cells(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring intervals together."""
    found: Cell = {}
    for (start, middle), (left_cost, left_edits) in left.items():
        for end in range(4):
            if (middle, end) in right:
                cost, edits = right[middle, end]
                made = left_cost + cost, left_edits + edits
                found[start, end] = min(found.get((start, end), made), made)
    return found


def _insertions() -> Cell:
    """The cheapest insertions that lead from one state to another, any number of them."""
    cell: Cell = {(state, state): (0, "") for state in range(4)}
    cell |= {(state, end): (INSERT, "I") for (state, role), end in NEXT.items() if role != "s"}
    while (longer := join_cells(cell, cell)) != cell:
        cell = longer
    return cell


INSERTIONS = _insertions()


def turn_cell(role: str, fault: str) -> Cell:
    """The cell of one turn; ``fault`` is ``t`` if it is truncated and ``d`` if it must go."""
    cell: Cell = {(state, state): (DELETE, "D") for state in range(4)}
    if fault != "d":
        price = TRUNCATED if fault == "t" else 0
        for (state, wanted), end in NEXT.items():
            if wanted == role:
                cell[state, end] = price, "K"
            elif wanted != "s":
                cell[state, end] = price + RELABEL, "R"
    return join_cells(join_cells(INSERTIONS, cell), INSERTIONS)


@lru_cache(maxsize=1 << 15)
def _few_turns(turns: str) -> Cell:
    return reduce(join_cells, [turn_cell(*turns[at:at + 2]) for at in range(0, len(turns), 2)], INSERTIONS)


def parse(turns: str) -> Cell:
    """The cell of an interval; each turn is two letters, its role's first one and its fault."""
    cells = [_few_turns(turns[at:at + 16]) for at in range(0, len(turns), 16)] or [INSERTIONS]
    while len(cells) > 1:
        cells = [reduce(join_cells, cells[at:at + 2]) for at in range(0, len(cells), 2)]
    return cells[0]


# A span travels between tasks as text: first and last role, illegal neighbours, and its cell.
def _pack(ends: str, illegal: int, cell: Cell) -> str:
    return json.dumps([ends, illegal, [[*states, *best] for states, best in cell.items()]])


def _unpack(span: str) -> tuple[str, int, Cell]:
    ends, illegal, cell = json.loads(span)
    return ends, illegal, {(start, end): (cost, edits) for start, end, cost, edits in cell}


@F.pandas_udf(StringType())
def _parse_spans(turns: pd.Series) -> pd.Series:
    def one(turns: str) -> str:
        roles = turns[::2]
        return _pack(roles[0] + roles[-1], sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])), parse(turns))
    return turns.map(one)


@F.pandas_udf(StringType())
def _join_spans(left: pd.Series, right: pd.Series) -> pd.Series:
    def one(left: str, right: str) -> str:
        (start, one_illegal, one_cell), (end, other_illegal, other_cell) = _unpack(left), _unpack(right)
        return _pack(start[0] + end[1], one_illegal + other_illegal + (start[1] + end[0] not in LEGAL),
                     join_cells(one_cell, other_cell))
    return pd.Series([one(*pair) for pair in zip(left, right)], dtype=object)


@F.pandas_udf(StructType().add("illegal", LongType()).add("cost", LongType()).add("audit", StringType()))
def _cheapest(spans: pd.Series) -> pd.DataFrame:
    def one(span: str) -> tuple[int, int, str]:
        _, illegal, cell = _unpack(span)
        return illegal, *min(cell[0, end] for end in COMPLETE if (0, end) in cell)
    return pd.DataFrame([one(span) for span in spans], columns=["illegal", "cost", "audit"])


def _repaired_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that a conversation's edits leave: ``place`` names the old turn, ``role`` a new role."""
    for batch in batches:
        at, lines, places, roles = [], [], [], []
        for row, audit in enumerate(batch.column("audit").to_pylist()):
            place = line = 0
            ahead = (len(audit) - audit.count("D")) % 2  # an odd number of turns begins with the system's
            for edit in audit:
                if edit != "D":
                    at.append(row)
                    lines.append(line)
                    places.append(None if edit == "I" else place)
                    roles.append(None if edit == "K" else ("user", "assistant")[(line - ahead) % 2])
                    line += 1
                place += edit != "I"
        yield pa.record_batch({"conversation": batch.column("conversation").take(pa.array(at, pa.int64())),
                               "line": pa.array(lines, pa.int64()), "place": pa.array(places, pa.int64()),
                               "new_role": pa.array(roles, pa.string())})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the sorted turns of each conversation as they pass, so that none is held as a whole."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, role, text in zip(*(batch.column(name).to_pylist() for name in ("conversation", "role", "text"))):
            if conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_rows(done, batch.schema)
    if digest:
        yield _digest_rows([(current, digest.hexdigest())], batch.schema)


def _digest_rows(done: list[tuple[dict, str]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({"conversation": pa.array([key for key, _ in done], schema.field("conversation").type),
                            "repaired_sha256": pa.array([digest for _, digest in done], pa.string())})


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def repair_conversations(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how to repair it, and the repaired turns.

    Turns count in the order of their numbers, NULL first; equal numbers in a fixed order of their own. A turn
    is ``blank`` if it has no text beyond white space (NULL and empty too), else ``duplicate`` if an earlier one
    has its role and text, else ``truncated`` if it doesn't end with ``.``, ``!`` or ``?``. Blank and
    duplicate turns must go. A NULL role is a role of its own that never fits. Repeated rows are duplicates.

    The first table has a row for each conversation: ``conv_id``, ``gaps`` (missing turn numbers), the three
    counts, ``illegal`` (neighbours whose roles don't follow each other), the least ``cost``, and ``audit``, the first
    letters of its edits in order (Keep, Relabel, Delete, Insert). Of equally cheap repairs, the one whose
    letters come first in the alphabet is taken. The second has the repaired turns, ``conv_id``, ``line``, ``role``
    and ``text``; an inserted turn's text is empty. Turns with a NULL id are one conversation. If the table is
    empty, so are both results.
    """
    names = {"conv_id": conversation_column, "turn": turn_column, "role": role_column, "text": text_column}
    rows = source_columns(turns, names).select(
        F.struct("conv_id").alias("conversation"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("same", F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    first_letter = F.left("role", F.lit(1))
    marks = rows.select("conversation", "turn", "same", F.when(first_letter.isin("s", "u", "a"), first_letter).otherwise("-").alias("role"),
                        (end == "").alias("blank"), (~end.isin("", ".", "!", "?")).alias("open"), F.lit(1).alias("one"))
    placed = stage(add_total_before(marks, "one", "place", ["turn", "same"], "conversation"))
    firsts = placed.groupBy("conversation", "same").agg(F.min("place").alias("place")).select("conversation", "place", F.lit(True).alias("first"))
    blank, duplicate = F.col("blank"), ~F.col("blank") & F.col("first").isNull()
    truncated = F.col("open") & F.col("first").isNotNull()
    judged = stage(placed.join(firsts, ["conversation", "place"], "left").select(
        "conversation", "turn", "place", blank.alias("blank"), duplicate.alias("duplicate"), truncated.alias("truncated"),
        F.concat("role", F.when(blank | duplicate, "d").when(truncated, "t").otherwise("-")).alias("letters")))
    counts = judged.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[_count(F.col(name)).alias(name) for name in ("blank", "duplicate", "truncated")])

    in_order = F.array_sort(F.collect_list(F.struct("place", "letters")))
    spans = stage(judged.groupBy("conversation", F.floor(F.col("place") / SPAN).alias("span"))
                  .agg(F.array_join(in_order["letters"], "").alias("turns"))
                  .select("conversation", "span", _parse_spans("turns").alias("cell")))
    while spans.where("span > 0").limit(1).count():  # join neighbours until each conversation is one span
        pairs = spans.groupBy("conversation", F.floor(F.col("span") / 2).alias("span")).agg(
            F.min_by("cell", "span").alias("left"), F.max_by("cell", "span").alias("right"), F.count(F.lit(1)).alias("parts"))
        joined = pairs.where("parts = 2").select("conversation", "span", _join_spans("left", "right").alias("cell"))
        spans = stage(joined.unionByName(pairs.where("parts = 1").select("conversation", "span", F.col("left").alias("cell"))))
    repairs = stage(spans.select("conversation", _cheapest("cell").alias("best")).select("conversation", "best.*"))

    lines = repairs.select("conversation", "audit")
    schema = lines.select("conversation").schema.add("line", "long").add("place", "long").add("new_role", "string")
    texts = rows.groupBy("conversation", "same").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    repaired = (lines.mapInArrow(_repaired_lines, schema)
                .join(placed.select("conversation", "place", "same"), ["conversation", "place"], "left")
                .join(texts, ["conversation", "same"], "left")
                .select("conversation.conv_id", "line", F.coalesce("new_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    report = counts.join(repairs, "conversation").select(
        "conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the hash of each conversation's ``role:text`` lines in the order of ``line``.

    A conversation without turns has no row.
    """
    keyed = turns.select(F.struct("conv_id").alias("conversation"), "line", "role", "text")
    ordered = keyed.repartition("conversation").sortWithinPartitions("conversation", "line").drop("line")
    schema = keyed.select("conversation").schema.add("repaired_sha256", "string")
    return ordered.mapInArrow(_digests, schema).select("conversation.conv_id", "repaired_sha256")
