"""Contamination against a brute-force search for shared windows."""

import random
import re

import pytest

from shopfloor.llm.contamination import drop_contaminated, find_contamination


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        theirs = words(item)
        n = min(13, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1) if n else ():
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item_id)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("bitmap_bits", [64, 1 << 20])
def test_same_as_brute_force(spark, bitmap_bits):
    # Texts made up for the test, from few words so that windows repeat.
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice(["Ab", "b", "ç", "d9", "e", "F-g"]) for _ in range(n))
    items = [(i, draw(rng.choice([1, 3, 6, 13, 14, 30]))) for i in range(12)] + [(90, None), (91, ""), (92, "..."), (93, draw(20))]
    items.append((94, items[-1][1]))
    texts = [None, "", "!", "x" * 50_000, draw(4000)] + [
        f"{draw(rng.randrange(30))} {rng.choice(items)[1] or ''}, {draw(rng.randrange(300))}" for _ in range(60)
    ]
    rows = [(i, t, "n") for i, t in enumerate(texts)] + [(7, "other text of a repeated id", "n"), (None, items[0][1], "n")]
    rows.append(rows[8])
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), bitmap_bits=bitmap_bits)
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()), key=repr)
    assert got == sorted(((i, *brute_force(t, items)) for i, t, _ in rows), key=repr)


def test_threshold_and_empty_tables(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    docs = spark.createDataFrame(
        [(1, passage + " x" * 247), (2, passage + " x" * 248)], "doc_id long, text string"
    )
    items = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert {r.doc_id: r.contaminated for r in find_contamination(docs, items).collect()} == {1: True, 2: False}
    assert find_contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in find_contamination(docs, items.limit(0)).collect()} == {0}


def test_rows_are_dropped_by_their_own_text(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(None, passage), (None, "clean"), (1, passage + " end"), (1, "clean too"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_contaminated(docs, spark.createDataFrame([(5, passage)], "item_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([rows[1], rows[3], rows[4]], key=repr)
