"""Counts against plain Python, accuracy on labelled documents, and estimates of known rules."""

import math
import os
import random
import re

import duckdb
import pytest

from shopfloor.llm.quality import fit_votes, keep_good_documents, score_documents


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    hit = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(hit) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit), failed


def test_counts_same_as_brute_force(spark):
    # Texts made up for the test, with odd white space and many repeats.
    rng = random.Random(8)
    parts = ["a", "bé", "北", "#x", "|", "!!", "\n", "\n\n", "\t", "\x0b", "\r", " ", " "]
    texts = [None, "", " ", "\n \n", "a", "a b", "a b c a b c", "long " * 5000, "\n".join(["same line"] * 30)]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randrange(150))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = {r.doc_id: tuple(r[n] for n in names) for r in score_documents(docs).collect()}
    assert found == {i: brute_force(t) for i, t in enumerate(texts)}
    assert keep_good_documents(docs).columns == docs.columns
    assert score_documents(docs.limit(0)).count() == keep_good_documents(docs.limit(0)).count() == 0


def test_agrees_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = dict(duckdb.sql(f"select doc_id, quality from '{folder}/labels.parquet'").fetchall())
    rows = score_documents(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    judged = [(r.kept, labels[r.doc_id]) for r in rows if r.doc_id in labels and not r.base_failed]
    good = [kept for kept, quality in judged if quality]
    poor = [kept for kept, quality in judged if not quality]
    assert sum(good) >= 0.98 * len(good)
    assert sum(poor) <= 0.1 * len(poor)


def test_estimates_how_often_rules_are_right():
    rng = random.Random(2)
    accuracies, counts = [0.95, 0.9, 0.6, 0.85], {}
    for _ in range(20_000):
        good = rng.random() < 0.7
        votes = tuple(0 if rng.random() < 0.2 else (1 if good == (rng.random() < a) else -1) for a in accuracies)
        counts[votes] = counts.get(votes, 0) + 1
    weights = fit_votes(list(counts.items())).weights
    expected = [math.log(a / (1 - a)) for a in accuracies]
    assert [w[1] for w in weights] == pytest.approx(expected, abs=0.35)
    assert [-w[-1] for w in weights] == pytest.approx(expected, abs=0.35)
