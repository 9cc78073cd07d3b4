"""The stages together: each one's decisions take effect, and clean documents come through."""

import os
import random

import duckdb

import corpus_pipeline


def test_stages_on_planted_documents(spark, tmp_path):
    # Texts made up for the test.
    rng = random.Random(9)
    words = "the of and to in is that it for was with as on be by river stone paper engine market window garden signal".split()
    prose = lambda n: ". ".join(" ".join(rng.choice(words) for _ in range(12)).capitalize() for _ in range(n)) + "."
    clean = [prose(20) for _ in range(40)]
    item = prose(3)
    texts = [*clean, clean[0] + " again", "### $$$ " * 100, f"{item} {prose(5)}", None, f"{prose(20)} Call +1 (853) 555-6478."]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    docs = documents
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {*range(40), 44}
    assert all(kept[i] == clean[i] for i in range(40)) and "555-6478" not in kept[44]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(kept)


def test_clean_documents_of_every_language_come_through(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    labelled = duckdb.sql(
        f"select doc_id, quality from '{folder}/labels.parquet' join '{folder}/documents.parquet' using (doc_id)"
        " where length(text) - length(replace(text, ' ', '')) > 60"
    ).fetchall()
    good = [doc_id in kept for doc_id, quality in labelled if quality]
    assert sum(good) >= 0.75 * len(good)  # the rest are copies and contaminated
    assert not any(doc_id in kept for doc_id, quality in labelled if not quality)
