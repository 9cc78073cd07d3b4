"""Loops in texts against a search of every period."""

import random

import numpy as np
import pytest

from shopfloor.llm.periodic_runs import find_loops, find_runs, lyndon_lengths


def every_run(words, min_length, min_repeats):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : end + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(min_length, min_repeats * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_lyndon_lengths_are_the_longest():
    rng = random.Random(2)
    for _ in range(300):
        word = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 20))]
        for i, length in enumerate(lyndon_lengths(word)):
            lyndon = [
                j - i for j in range(i + 1, len(word) + 1) if all(word[i:j] < word[k:j] for k in range(i + 1, j))
            ]
            assert length == max(lyndon)


@pytest.mark.parametrize("min_length,min_repeats", [(2, 2), (4, 3), (6, 4)])
def test_runs_are_those_of_every_period(min_length, min_repeats):
    rng = random.Random(min_repeats)
    for _ in range(300):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(30))]
        got = find_runs(np.array(words, np.int64), np.zeros(len(words), np.int64), min_length, min_repeats)
        assert [tuple(run) for run in got.tolist()] == every_run(words, min_length, min_repeats)


def test_loops_of_documents(spark):
    # Texts made up for the test.
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "a " * 100_000, "é x " * 9, "a b c " * 3, "x" * 300_000]
    for _ in range(60):
        words = [rng.choice(["a", "b", "B", "ç", " "]) for _ in range(rng.randrange(90))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words + words[-rng.randrange(1, 9) :] * rng.randrange(7)))
    rows = [(i, text, "other") for i, text in enumerate(texts)] + [(None, "a a a a a a b", "x"), (5, "b", "y"), (5, "b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in find_loops(docs).collect()]
    wanted = []
    for doc_id, text, _ in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        runs = every_run(words, 6, 4) if len(words) < 1000 else [(0, len(words), 1)]
        wanted.append((doc_id, len(words), runs, collapse(words, runs)))
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_empty_table_and_bounds(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert find_loops(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_loops(docs, min_repeats=1)
