"""Near duplicates against all pairs compared by brute force."""

import random

import pytest

from shopfloor.llm.components import connected_components
from shopfloor.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def brute_force(rows, size=5):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    leader = {i: i for i, _ in rows}

    def find(x):
        while leader[x] != x:
            x = leader[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(rows[i][0]), find(rows[j][0])))
                leader[y] = x
    return sorted((i, len(s), find(i)) for (i, _), s in zip(rows, sets))


@pytest.mark.parametrize("block_nodes", [3, 2048])
def test_same_components_as_all_pairs(spark, block_nodes):
    # Texts made up for the test: copies, chains of small edits, copies of one text that differ from each other.
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c d", "A b c  d", "z" * 30_000, "rep " * 5000, "rep " * 6000]
    for _ in range(12):
        base = draw(rng.choice([5, 9, 40, 150]))
        texts += [" ".join(base)] * 2
        chain = base
        for _ in range(8):
            edited, chain = list(base), list(chain)
            for words in (edited, chain):
                words[rng.randrange(len(words))] = f"x{rng.randrange(9999)}"
            texts += [" ".join(edited), " ".join(chain)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component_id string")
    found = find_near_duplicates(docs, block_nodes=block_nodes).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_rows_without_id_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (4, "d e f"), (9, "d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in find_near_duplicates(docs).collect()), key=str)
    assert found == [(4, 4, True)] * 3 + [(9, 4, False), (None, None, True)]
    assert find_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 40)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 if i < 40 else 100 for a, b in edges for i in (a, b)}


def test_repeated_ids_with_other_texts(spark):
    # Texts made up for the test; ids repeat, with the same text and with others.
    rng = random.Random(12)
    bases = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(25)]
    rows = []
    for i in range(150):
        words = list(rng.choice(bases))
        words[rng.randrange(60)] = f"x{rng.randrange(3)}"
        rows.append((rng.randrange(120), " ".join(words)))
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string")
    found = find_near_duplicates(docs, shingle_words=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(rows + rows[:9], 4)


def test_one_row_of_each_group_stays(spark):
    copy = " ".join(f"w{i}" for i in range(40))
    rows = [(1, copy, "a")] * 5 + [(None, copy + " x", "b"), (1, "another text of this id", "c"), (None, None, "d"), (2, "", "e"), (2, "", "e")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, number string"))
    assert left.columns == ["doc_id", "text", "number"]
    assert sorted(r.number for r in left.collect()) == ["a", "c", "d", "e", "e"]
