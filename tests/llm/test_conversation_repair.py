"""Repair of conversations against a search through all edits."""

import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from shopfloor.llm.conversation_repair import cheapest_edits, conversation_digests, conversation_report, repair_conversations

ROLES = "sua?"


def every_edit(codes):
    """All sequences of edits by rising cost, up to the cheapest that make the turns sound."""
    queue, best = [(0, "", 0, "")], []
    while queue and (not best or queue[0][0] == best[0][0]):
        cost, audit, i, roles = heapq.heappop(queue)
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best.append((cost, audit))
        if len(audit) - i > 4 or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", i, roles + role))
        if i < len(codes):
            role, fault = divmod(codes[i], 4)
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, roles))
            if fault in (0, 3):
                heapq.heappush(queue, (cost + (fault == 3), audit + "K", i + 1, roles + ROLES[role]))
                for new in "ua":
                    heapq.heappush(queue, (cost + 2 + (fault == 3), audit + "R", i + 1, roles + new))
    return min(best)


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(6)
    some = [bytes(rng.choice([0, 4, 4, 8, 8, 12, 5, 6, 7, 11, 15, 3]) for _ in range(rng.randrange(7))) for _ in range(300)]
    for codes in [*map(bytes, itertools.product([0, 4, 8, 11], repeat=3)), *some]:
        assert cheapest_edits(codes) == every_edit(codes)


# Turns made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Since it"), (2, 4, "user", " \n"),
    (3, None, None, None),
    (4, 5, "assistant", "So."), (4, 6, "assistant", "Yes."), (4, None, "user", "Well?"), (4, 9, "user", "Well?"),
    (None, 1, "user", "Who?"),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], SCHEMA + ", piece string")
    reports, repaired = repair_conversations(turns)
    assert {tuple(r) for r in reports.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 2, 1, 1, 1, 1, 7, "KDKD"),
        (3, 0, 1, 0, 0, 0, 3, "D"),
        (4, 2, 0, 1, 0, 1, 5, "KKIKD"),
        (None, 0, 0, 0, 0, 0, 2, "KI"),
    }
    left = {r.conv_id: [(t.role, t.text, t.edit) for t in r.turns] for r in repaired.collect()}
    assert left[2] == [("user", "Why?", "K"), ("assistant", "Since it", "K")]
    assert left[3] == []
    assert left[None] == [("user", "Who?", "K"), ("assistant", "", "I")]


@pytest.mark.parametrize("partitions", [1, 7])
def test_pieces_do_not_change_the_result(spark, partitions):
    rng = random.Random(partitions)
    rows = [
        (conv, rng.choice([i, i, i, None]), rng.choice(["system", "user", "assistant", "assistant", "tool"]), rng.choice(["", "a.", f"b{i}", f"{i}?"]))
        for conv, size in enumerate([300, 1, 2, 5, 40])
        for i in range(size)
    ]
    rows += [(0, 7, "user", "again.")] * 50
    turns = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    whole, cut = repair_conversations(turns), repair_conversations(turns, piece_turns=3)
    assert sorted(map(tuple, whole.reports.collect())) == sorted(map(tuple, cut.reports.collect()))
    assert cut.repaired.count() > 100
    assert sorted(map(tuple, conversation_digests(whole.repaired).collect())) == sorted(
        map(tuple, conversation_digests(cut.repaired).collect())
    )
    roles = cut.repaired.select("conv_id", "piece", F.posexplode("turns")).orderBy("conv_id", "piece", "pos").collect()
    for _, own in itertools.groupby(roles, lambda r: r.conv_id):
        assert re.fullmatch("(s?(ua)+)?", "".join(r.col.role[0] for r in own))


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    report = conversation_report(turns.limit(0), turns).collect()
    assert len(report) == 5 and {(r.cost, r.audit) for r in report} == {(0, "")}
    assert conversation_report(turns, turns.limit(0)).count() == 0
