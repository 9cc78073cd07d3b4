"""The additive model: its figures, what it learns, and its accuracy on labels held out."""

import os
import random

import numpy as np
import pytest

from shopfloor.llm.additive_quality import FIGURES, document_scores, fit_additive, score_quality, text_figures


def test_figures_of_texts():
    assert text_figures(None) == text_figures(b" \n") == [0.0] * len(FIGURES)
    figures = dict(zip(FIGURES, text_figures("Aa aa aa\nÉ.! #1\nÉ.! #1".encode())))
    assert figures["words"] == 7
    assert figures["repeated_neighbours"] == pytest.approx(1 / 7)
    assert figures["repeated_lines"] == pytest.approx(1 / 3)
    assert figures["symbols"] == pytest.approx(2 / 7)
    assert figures["exclamations"] == pytest.approx(2 / 7)


def test_learns_single_figures_and_pairs():
    rng = np.random.default_rng(8)
    figures = rng.random((6000, 4))
    bounds = tuple(np.linspace(0.05, 0.95, 19) for _ in range(4))
    for good in (np.abs(figures[:, 0] - 0.5) < 0.25, (figures[:, 1] > 0.5) ^ (figures[:, 2] > 0.5)):
        model = fit_additive(bounds, figures[:4000], good[:4000].astype(float))
        assert ((model.probability(figures[4000:]) > 0.5) == good[4000:]).mean() > 0.97


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_scores(spark, folder).where("held_out").join(labels, "doc_id").select("quality", "score", "predicted").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 50
    assert sum(r.predicted for r in good) >= 0.98 * len(good)
    assert sum(r.predicted for r in bad) <= 0.1 * len(bad)


def test_odd_rows(spark):
    # Texts made up for the test.
    rng = random.Random(1)
    texts = [None, "", " ", "x" * 500_000, "a " * 200_000] + [" ".join(rng.choices("abcdef", k=30)) for _ in range(50)]
    rows = [(i, text, 0.5) for i, text in enumerate(texts)] + [(None, "a b", 1.0), (7, "other", 2.0), (7, "other", 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(7, None), (None, 1), (999, 1)], "doc_id long, quality int")
    scored = score_quality(docs, labels, max_training_rows=20)
    assert scored.columns == ["doc_id", "score", "predicted"]
    found = scored.collect()
    assert sorted((r.doc_id for r in found), key=str) == sorted((r[0] for r in rows), key=str)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0
