"""Sharding: copies together, near-equal sizes, gapless slots."""

from collections import defaultdict

import pytest

from shopfloor.llm.sharding import assign_shards, longest_first, number_slots


def test_longest_first_fills_the_emptiest():
    assert longest_first({("a",): 5, ("b",): 4, ("c",): 3, ("d",): 3}, 2) == {("a",): 0, ("b",): 1, ("c",): 1, ("d",): 0}


@pytest.mark.parametrize("parts_per_shard", [4, 1000])
def test_copies_stay_together_and_sizes_are_near_equal(spark, parts_per_shard):
    texts = [f"{i} " * (i % 50) for i in range(3000)] + ["copy " * 9] * 400 + [None, "", "long " * 9000]
    docs = spark.createDataFrame([(i, t, 1, 99) for i, t in enumerate(texts)], "doc_id long, text string, place int, shard int")
    rows = number_slots(assign_shards(docs, shards=5, parts_per_shard=parts_per_shard), rows_per_run=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shard_of, load, slots = {}, defaultdict(int), defaultdict(list)
    for r in rows:
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
        load[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(load) == list(range(5))
    # No bundle of small groups is much larger than its part of a shard.
    assert max(load.values()) - min(load.values()) < max(0.02, 2 / parts_per_shard) * max(load.values())
    assert {r.place for r in rows} == {1}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert number_slots(assign_shards(docs)).count() == 0
