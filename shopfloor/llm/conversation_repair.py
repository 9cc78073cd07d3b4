"""Repair of conversations whose turns are missing, blank, repeated, cut off or mislabelled.

A sound conversation is an optional system turn, then user and assistant in alternation,
ending with the assistant. A damaged one is made sound by the cheapest edits: keep a turn,
give it the role that is due, delete it, or insert an empty turn.

What edits cost from some turn on depends only on the role before it, so four numbers say it
all. Less their minimum, these take few different values. For each value and each block of
``BLOCK`` turns, a table made once holds the value before the block and the cost added. A
conversation is looked up block by block from its end to its start. Its edits are then read
from the start, by expanding each block backward from the value after it. Every cheapest
choice is open at that point, so of equally cheap edits the first in alphabetical order is
taken.

A conversation of any length is cut into pieces. One task holds one byte for each turn of a
conversation and the edits, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage

BLOCK = 4
PIECE_TURNS = 4096
PIECE_BYTES = 1 << 20
WHITE_SPACE = " \t\n\x0b\f\r"

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "sua"
RELABEL_COST = INSERT_COST = 2
DELETE_COST = 3
TRUNCATED_COST = 1

# What the conversation repaired so far ends with: nothing, or a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state after a turn with the role that is due.
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_KEEP = {(_START, 0): _SYSTEM, (_START, 1): _USER, (_SYSTEM, 1): _USER, (_ASSISTANT, 1): _USER, (_USER, 2): _ASSISTANT}
# Cost of ending in each state: the turns still due are inserted.
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
# A turn that must go, or a role with or without a cut-off text.
_SYMBOLS = 1 + 2 * (len(ROLES) + 1)


def _symbol(code: int) -> int:
    """What edits depend on in the code of a turn (``4 * role + fault``)."""
    role, fault = divmod(code, 4)
    return 0 if fault in (BLANK, DUPLICATE) else 1 + 2 * role + (fault == TRUNCATED)


_TO_SYMBOL = bytes(_symbol(code) for code in range(16)) + bytes(240)


def _moves(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edit, cost and next state of each way to deal with a turn, in alphabetical order."""
    moves = [("D", DELETE_COST, state)]
    if symbol:
        role, cut = divmod(symbol - 1, 2)
        if (state, role) in _KEEP:
            moves.append(("K", TRUNCATED_COST * cut, _KEEP[state, role]))
        moves.append(("R", RELABEL_COST + TRUNCATED_COST * cut, _DUE[state]))
    return moves


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state, given the costs after the turn."""
    costs = [min(cost + after[to] for _, cost, to in _moves(symbol, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT_COST + costs[_DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class _Tables(NamedTuple):
    values: list[tuple[int, ...]]
    blocks: dict[bytes, list[tuple[int, int]]]


@lru_cache(maxsize=1)
def _tables() -> _Tables:
    """All cost values that occur. For each block of up to ``BLOCK`` symbols, and each value
    after it: the value before it and the cost added."""
    values = [_END]
    turns: dict[bytes, list[tuple[int, int]]] = {bytes([symbol]): [] for symbol in range(_SYMBOLS)}
    for value in values:
        for symbol in range(_SYMBOLS):
            costs = _before(symbol, value)
            least = min(costs)
            reduced = tuple(cost - least for cost in costs)
            if reduced not in values:
                values.append(reduced)
            turns[bytes([symbol])].append((values.index(reduced), least))
    blocks = longest = dict(turns)
    for _ in range(BLOCK - 1):
        longest = {
            turn + rest: [(steps[value][0], steps[value][1] + cost) for value, cost in block]
            for turn, steps in turns.items()
            for rest, block in longest.items()
        }
        blocks = blocks | longest
    return _Tables(values, blocks)


@lru_cache(maxsize=1 << 17)
def _expand(symbols: bytes, value: int, state: int) -> tuple[str, int]:
    """The edits of a block entered in ``state``, and the state after it."""
    costs = [_tables().values[value]]
    for symbol in reversed(symbols):
        costs.append(_before(symbol, costs[-1]))
    costs.reverse()
    edits = []
    for i, symbol in enumerate(symbols):
        edit = ""
        while edit in ("", "I"):
            moves = [(e, cost + costs[i + 1][to], to) for e, cost, to in _moves(symbol, state)]
            moves.append(("I", INSERT_COST + costs[i][_DUE[state]], _DUE[state]))
            edit, _, state = min(move for move in moves if move[1] == costs[i][state])
            edits.append(edit)
    return "".join(edits), state


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits that make the turns sound; of equally cheap ones the first in alphabetical order.

    ``codes`` has ``4 * role + fault`` for each turn; the roles are system, user, assistant and
    any other. The edits are K (keep), R (relabel), D (delete) and I (insert).
    """
    tables = _tables()
    symbols = codes.translate(_TO_SYMBOL)
    parts = [symbols[i : i + BLOCK] for i in range(0, len(symbols), BLOCK)]
    value = total = 0
    after = []
    for part in reversed(parts):
        after.append(value)
        value, cost = tables.blocks[part][value]
        total += cost
    total += tables.values[value][_START]
    edits, state = [], _START
    for part in parts:
        done, state = _expand(part, after.pop(), state)
        edits.append(done)
    edits.append("I" * (_END[state] // INSERT_COST))
    return total, "".join(edits)


def _coded_turns(turns: DataFrame) -> DataFrame:
    """Equal turns as one row with their number, and the code of the first of them."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    lines = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    lines = lines.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    same = F.md5(F.concat_ws(":", F.octet_length("role"), "role", "text").cast("binary"))
    trimmed = F.btrim("text", F.lit(WHITE_SPACE))
    lines = lines.withColumn("same", same).withColumn("last", F.substring(trimmed, -1, 1))
    repeated = (
        lines.where("last <> ''")
        .groupBy(F.col("conv_id").alias("in_conv"), F.col("same").alias("as_same"))
        .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("turns"))
        .where("turns > 1")
    )
    lines = lines.join(repeated, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("same") == F.col("as_same")), "left")
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn")), DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return lines.select("conv_id", "turn", "role", "text", "copies", "same", (4 * number + fault).alias("code"))


_TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _cut(batches: Iterator[pa.RecordBatch], piece_turns: int) -> Iterator[pa.RecordBatch]:
    """Pieces of conversations from turns in their order; turns that must go leave only their code."""
    number = TaskContext.get().partitionId() << 32
    names = ["conv_id", "piece", "codes", "first_turn", "last_turn", "n_turns", "turns"]
    piece, size = None, 0

    def emit() -> pa.RecordBatch:
        conv, codes, numbers, turns = piece
        numbers = [n for n in numbers if n is not None]
        bounds = [numbers[0], numbers[-1], len(numbers)] if numbers else [None, None, 0]
        columns = [pa.array([conv], id_type), pa.array([number], pa.int64()), pa.array([bytes(codes)], pa.binary())]
        columns += [pa.array([b], pa.int64()) for b in bounds]
        return pa.RecordBatch.from_arrays([*columns, pa.array([turns], pa.list_(_TURN))], names)

    for batch in batches:
        id_type = batch.column(0).type
        done = []
        for conv, turn, role, text, copies, code in zip(*(column.to_pylist() for column in batch.columns[:6])):
            left = copies
            while left:
                if piece is None or piece[0] != conv or len(piece[1]) >= piece_turns or size > PIECE_BYTES:
                    if piece is not None:
                        done.append(emit())
                        number += 1
                    piece, size = (conv, bytearray(), [], []), 0
                if left == copies and _TO_SYMBOL[code]:
                    piece[3].append({"turn": turn, "role": role, "text": text})
                    size += len(text)
                if not piece[2] or piece[2][-1] != turn:
                    piece[2].append(turn)
                # After the first, copies of a turn are duplicates.
                fits = 1 if left == copies else min(left, piece_turns - len(piece[1]))
                piece[1].extend(bytes([code if left == copies or code % 4 == BLANK else code - code % 4 + DUPLICATE]) * fits)
                left -= fits
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if piece is not None:
        yield emit()


def _batches(rows: Iterator[dict], schema: Callable[[], pa.Schema], n_rows: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := [row for _, row in zip(range(n_rows), rows)]:
        yield pa.RecordBatch.from_pylist(some, schema())


def _report(pieces: list[dict]) -> dict:
    """Counts, edits and cost of a conversation from the codes of its pieces."""
    codes = b"".join(piece["codes"] for piece in pieces)
    cost, audit = cheapest_edits(codes)
    numbered = [piece for piece in pieces if piece["n_turns"]]
    n_turns = sum(piece["n_turns"] for piece in numbered)
    n_turns -= sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
    code = np.frombuffer(codes, np.uint8)
    role, fault = code >> 2, code & 3
    # Where the edits of each piece end, and how many turns they leave.
    edits = np.frombuffer(audit.encode(), np.uint8)
    taken = np.flatnonzero(edits != ord("I")) + 1
    kept = np.cumsum(edits != ord("D"))
    first = int(np.argmax(edits != ord("D"))) if len(kept) and kept[-1] else 0
    opening = int(bool(len(kept)) and edits[first] == ord("K") and role[first] == ROLES.index("s"))
    parts, at, end = [], 0, 0
    for piece in pieces:
        start, at = end, at + len(piece["codes"])
        end = int(taken[at - 1]) if at < len(codes) else len(audit)
        before = int(kept[start - 1]) if start else 0
        parts.append({"piece": piece["piece"], "edits": audit[start:end], "after_user": (before - opening) % 2 == 1 and before > 0})
    return {
        "conv_id": pieces[0]["conv_id"],
        "gaps": numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - n_turns if numbered else 0,
        "blank": int((fault == BLANK).sum()),
        "duplicate": int((fault == DUPLICATE).sum()),
        "truncated": int((fault == TRUNCATED).sum()),
        "illegal": int((~np.isin(4 * role[:-1] + role[1:], (1, 6, 9))).sum()),
        "cost": cost,
        "audit": audit,
        "pieces": parts,
    }


def _apply(edits: str, after_user: bool, codes: bytes, turns: list[dict]) -> list[dict]:
    """The turns that the edits of a piece leave."""
    left, given = [], iter(turns)
    code = iter(codes)
    for edit in edits:
        turn = {"turn": None, "role": None, "text": ""}
        if edit != "I" and _TO_SYMBOL[next(code)]:
            turn = next(given)
        if edit == "D":
            continue
        if edit != "K":
            turn["role"] = "assistant" if after_user else "user"
        after_user = turn["role"][:1] == "u"
        left.append({"edit": edit, **turn})
    return left


class Repair(NamedTuple):
    """``reports``: one row for each conversation. ``repaired``: its turns, as one row with the
    array ``turns`` for each piece; conv_id and piece give their order."""

    reports: DataFrame
    repaired: DataFrame


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> Repair:
    """Find the faults of conversations and repair them by the cheapest edits.

    ``turns`` has conv_id, turn (a number), role and text; other columns are ignored. Turns are
    taken by number, those without one first, then by role, start of the text and checksum. A
    null role or text counts as one space. Each turn's first fault counts: blank, duplicate (an
    earlier turn has the same role and text) or truncated (the text doesn't end a sentence).
    Blank and duplicate turns are deleted. ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    may not follow each other. Rows without a conv_id are one conversation. ``piece_turns``
    bounds the turns of a piece and doesn't change the result.
    """
    order = ["conv_id", "turn", "role", "start", "same"]
    lines = _coded_turns(turns).withColumn("start", F.substring("text", 1, 64))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    turn_type = "turn long, role string, text string"
    pieces = stage(
        lines.select(F.col("conv_id"), F.col("turn").cast("long"), "role", "text", "copies", "code", "start", "same")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            partial(_cut, piece_turns=piece_turns),
            f"conv_id {id_type}, piece long, codes binary, first_turn long, last_turn long, n_turns long, "
            f"turns array<struct<{turn_type}>>",
        ),
        "conversation-pieces",
    )

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_type = []

        def rows() -> Iterator[dict]:
            for batch in batches:
                conv_type.append(batch.schema.field("conv_id").type)
                yield from batch.to_pylist()

        part = pa.struct([("piece", pa.int64()), ("edits", pa.string()), ("after_user", pa.bool_())])
        counts = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        reports = (_report(list(own)) for _, own in groupby(rows(), lambda row: row["conv_id"]))
        yield from _batches(
            reports, lambda: pa.schema([("conv_id", conv_type[0]), *counts, ("audit", pa.string()), ("pieces", pa.list_(part))])
        )

    plans = stage(
        pieces.drop("turns")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(
            plan,
            f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, pieces array<struct<piece: long, edits: string, after_user: boolean>>",
        ),
        "conversation-edits",
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = pa.list_(pa.struct([("edit", pa.string()), *_TURN]))
        for batch in batches:
            done = [_apply(*row) for row in zip(*(column.to_pylist() for column in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(done, left)], ["conv_id", "piece", "turns"])

    repaired = (
        pieces.join(plans.select(F.inline("pieces")), "piece")
        .select("conv_id", "piece", "edits", "after_user", "codes", "turns")
        .mapInArrow(apply, f"conv_id {id_type}, piece long, turns array<struct<edit: string, {turn_type}>>")
    )
    return Repair(plans.drop("pieces"), repaired)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read piece by piece."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_type = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                conv_type.append(batch.column(0).type)
                yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())

        def digests() -> Iterator[dict]:
            for conv, own in groupby(rows(), lambda row: row[0]):
                total, mark = hashlib.sha256(), b""
                for _, text in own:
                    if text is not None:
                        total.update(mark + text.encode())
                        mark = b"\n"
                yield {"conv_id": conv, "repaired_sha256": total.hexdigest()}

        yield from _batches(digests(), lambda: pa.schema([("conv_id", conv_type[0]), ("repaired_sha256", pa.string())]))

    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    text = F.when(F.size("turns") > 0, F.array_join(lines, "\n")).alias("text")
    return (
        repaired.select("conv_id", "piece", text)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .select("conv_id", "text")
        .mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    )


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns, for each ``conv_id`` of ``conversations``.

    A conversation without turns has no faults and needs no edits.
    """
    reports, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired).withColumnRenamed("conv_id", "digest_id")
    found = reports.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id"))).withColumnRenamed("conv_id", "found_id")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return (
        conversations.select("conv_id")
        .distinct()
        .join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
        .select(
            "conv_id",
            *counts,
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
