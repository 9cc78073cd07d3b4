"""Conversations from quoted messages whose answers are known."""

import random

from shopfloor.llm.quotations import build_conversations

SCHEMA = "message_id long, sent_at long, text string, box string, root string"


def quote(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_known_threads(spark):
    # Messages made up for the test: each quotes its parent, with all that the parent quotes.
    rng = random.Random(4)
    bodies, full, parents, rows = {}, {}, {}, []
    for i in range(120):
        bodies[i] = f"Message {i}\n\nsecond   paragraph of {i}, {rng.random()}"
        parents[i] = rng.randrange(i) if i and rng.random() < 0.85 else None
        full[i] = bodies[i]
        if parents[i] is not None:
            full[i] = f"On Monday, X wrote:\n{quote(full[parents[i]])}\n{bodies[i]}"
        rows.append((i, i * 10, full[i], "a", "x"))
    found = {r.message_id: r for r in build_conversations(spark.createDataFrame(rows, SCHEMA), mailbox_column="box").collect()}
    for i in range(120):
        root, depth = i, 0
        while parents[root] is not None:
            root, depth = parents[root], depth + 1
        assert (found[i].parent_id, found[i].conversation_id, found[i].depth, found[i].text) == (parents[i], root, depth, bodies[i])


def test_odd_messages(spark):
    rows = [
        (1, 1, "Hello", "a", ""),
        (2, 2, "hello", "a", ""),
        (3, 3, ">  HELLO \n\n> > unknown\nyes\r\nno", "a", ""),  # the latest of two equal texts
        (4, 3, "> yes no\nsame moment", "a", ""),
        (5, 9, "> hello\nother mailbox", "b", ""),
        (6, 9, "> gone\n>> hello\nknown only at a deeper level", "a", ""),
        (7, 9, None, "a", ""),
        (8, None, "> hello", "a", ""),
        (None, 9, "> hello", "a", ""),
        (3, 3, ">  HELLO \n\n> > unknown\nyes\r\nno", "a", ""),
        (9, 9, "x" * 50_000 + "\n" * 3000, None, ""),
    ]
    found = build_conversations(spark.createDataFrame(rows, SCHEMA), mailbox_column="box").collect()
    assert len(found) == len(rows)
    assert {r.message_id: r.parent_id for r in found if r.parent_id} == {3: 2, 6: 2}
    assert [r.text for r in found if r.message_id == 3] == ["yes\nno"] * 2
    assert {r.text for r in found if r.message_id in (7, 8)} == {""}
    assert build_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_reused_ids_do_not_answer_themselves(spark):
    # Message 1 comes again later and quotes the answer to its first appearance.
    rows = [
        (1, 1, "hello", "a", ""),
        (2, 3, "> hello\nanswer", "a", ""),
        (1, 5, "> answer\nagain", "a", ""),
        (3, 6, "> again\nlast", "a", ""),
    ]
    found = build_conversations(spark.createDataFrame(rows, SCHEMA), mailbox_column="box").collect()
    assert sorted((r.message_id, r.sent_at, r.parent_id, r.conversation_id, r.depth) for r in found if r.message_id != 1) == [
        (2, 3, 1, 1, 1),
        (3, 6, 1, 1, 1),
    ]
    assert [r.conversation_id for r in found if r.message_id == 1] == [1, 1]
