"""Quality of documents by an additive model that people can read.

The score is a sum of table look-ups: one table for each figure of a text, such as its share of
capitals, and one for each of a few pairs of figures. Boosting fills the tables in turns: a
tree with few leaves on one figure corrects what the sum still gets wrong, then the next
figure has its turn, round after round. Trees on two figures follow for those pairs that
explain most of the rest.

Texts are read once, for their figures. The bounds of the tables come from the figures of all
documents. The model is fitted on at most ``MAX_TRAINING_ROWS`` labelled documents, each a
few bytes by then, and every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage
from shopfloor.llm.words import utf8

MAX_TRAINING_ROWS = 100_000
GOOD_FROM = 0.7
ROUNDS = 150
PAIRS = 8
LEARNING_RATE = 0.15
# Labelled rows that a leaf needs, and the rows without an effect that each leaf is averaged with.
MIN_LEAF = 20
SMOOTHING = 10.0
# Shares of documents below each bound of a table; rare high values have bounds of their own.
QUANTILES = [i / 32 for i in range(1, 32)] + [0.98, 0.99, 0.995, 0.999]

FIGURES = (
    "words", "word_length", "distinct_words", "repeated_neighbours", "distinct_pairs", "lines_a_word", "repeated_lines",
    "capitals", "digits", "stops", "commas", "exclamations", "symbols", "other_marks", "accents",
)

_CLASSES = {
    "capitals": range(65, 91), "digits": range(48, 58), "stops": b".?", "commas": b",;:", "exclamations": b"!",
    "symbols": b"#*$%&|<>@^~_=+\\", "other_marks": b"()[]{}\"'/-`", "accents": range(128, 256), "letters": range(97, 123),
    "second_bytes": range(128, 192),
}
_IN_CLASS = np.array([[byte in members for members in _CLASSES.values()] for byte in range(256)], np.float64)


def text_figures(text: bytes | None) -> list[float]:
    """The figures named in ``FIGURES``; all are 0 for a text without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FIGURES)
    n = len(words)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _IN_CLASS
    count = dict(zip(_CLASSES, counts.tolist()))
    letters = count["letters"] + count["capitals"] + count["accents"] - count["second_bytes"] + 1
    lines = text.split(b"\n")
    return [
        float(n),
        sum(map(len, words)) / n,
        len(set(words)) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / n,
        len(lines) / n,
        1 - len(set(lines)) / len(lines),
        count["capitals"] / letters,
        count["digits"] / letters,
        *(count[name] / n for name in ("stops", "commas", "exclamations", "symbols", "other_marks")),
        count["accents"] / letters,
    ]


def _tree(gradient: np.ndarray, rows: np.ndarray, leaves: int = 3) -> np.ndarray:
    """What a tree of a few leaves over one table adds to each entry."""
    parts = [(0, len(rows))]
    gain = lambda g, n: g * g / (n + SMOOTHING)
    while len(parts) < leaves:
        best = (1e-9, None, 0)
        for part in parts:
            g, n = np.cumsum(gradient[slice(*part)]), np.cumsum(rows[slice(*part)])
            gains = gain(g, n) + gain(g[-1] - g, n[-1] - n) - gain(g[-1], n[-1])
            gains[(n < MIN_LEAF) | (n[-1] - n < MIN_LEAF)] = 0
            at = int(np.argmax(gains))
            best = max(best, (float(gains[at]), part, part[0] + at + 1), key=lambda found: found[0])
        _, part, cut = best
        if part is None:
            break
        parts.remove(part)
        parts += [(part[0], cut), (cut, part[1])]
    added = np.empty(len(rows))
    for start, end in parts:
        added[start:end] = gradient[start:end].sum() / (rows[start:end].sum() + SMOOTHING)
    return added


def _pair_tree(gradient: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, float]:
    """What a tree with one cut through each of two tables adds, and how much it explains."""
    g, n = gradient.cumsum(0).cumsum(1), rows.cumsum(0).cumsum(1)
    corners = []
    for sums in (g, n):
        low, left, top = sums, sums[:, -1:] - sums, sums[-1:, :] - sums
        corners.append((low, left, top, sums[-1, -1] - low - left - top))
    explained = sum(gc * gc / (nc + SMOOTHING) for gc, nc in zip(*corners))
    i, j = np.unravel_index(int(np.argmax(explained)), explained.shape)
    added = np.empty(rows.shape)
    places = [(slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)), (slice(i + 1, None), slice(j + 1)), (slice(i + 1, None), slice(j + 1, None))]
    for place, gc, nc in zip(places, *corners):
        added[place] = gc[i, j] / (nc[i, j] + SMOOTHING)
    return added, float(explained[i, j])


@dataclass(frozen=True)
class AdditiveModel:
    """Log-odds of a good document: a start, a table for each figure, and tables for pairs."""

    bounds: tuple[np.ndarray, ...]
    start: float
    tables: tuple[np.ndarray, ...]
    pairs: dict[tuple[int, int], np.ndarray]

    def probability(self, figures: np.ndarray) -> np.ndarray:
        """Scores for rows of figures."""
        bins = find_bins(self.bounds, figures)
        odds = np.full(len(figures), self.start)
        for table, own in zip(self.tables, bins):
            odds += table[own]
        for (a, b), table in self.pairs.items():
            odds += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-odds))


def find_bins(bounds: tuple[np.ndarray, ...], figures: np.ndarray) -> list[np.ndarray]:
    return [np.searchsorted(bound, figures[:, i], side="left") for i, bound in enumerate(bounds)]


def fit_additive(bounds: tuple[np.ndarray, ...], figures: np.ndarray, good: np.ndarray, rounds: int = ROUNDS, n_pairs: int = PAIRS) -> AdditiveModel:
    """Fill the tables by boosting. Without labels, or with labels of one kind, they stay nearly empty."""
    bins = find_bins(bounds, figures)
    sizes = [len(bound) + 1 for bound in bounds]
    start = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    tables = [np.zeros(size) for size in sizes]
    odds = np.full(len(good), start)
    off = lambda: good - 1 / (1 + np.exp(-odds))
    counts = [np.bincount(own, minlength=size) for own, size in zip(bins, sizes)]
    for _ in range(rounds if len(good) else 0):
        for own, size, rows, table in zip(bins, sizes, counts, tables):
            # Four times the gradient: the step that suits odds near even.
            added = 4 * LEARNING_RATE * _tree(np.bincount(own, off(), size), rows)
            table += added
            odds += added[own]
    cells = {(a, b): bins[a] * sizes[b] + bins[b] for a in range(len(sizes)) for b in range(a)} if len(good) else {}

    def pair_tree(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        shape = (sizes[pair[0]], sizes[pair[1]])
        sums = [np.bincount(cells[pair], weights, shape[0] * shape[1]).reshape(shape) for weights in (off(), None)]
        return _pair_tree(*sums)

    chosen = sorted(cells, key=lambda pair: -pair_tree(pair)[1])[:n_pairs]
    pairs = {pair: np.zeros((sizes[pair[0]], sizes[pair[1]])) for pair in chosen}
    for _ in range(rounds // 3):
        for pair, table in pairs.items():
            added = 4 * LEARNING_RATE * pair_tree(pair)[0]
            table += added
            odds += added.ravel()[cells[pair]]
    return AdditiveModel(bounds, start, tuple(tables), pairs)


def measure_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id and figures of every row of ``docs``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = [text_figures(text) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(figures, pa.list_(pa.float64()))], ["id", "figures"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(measure, f"id {id_type}, figures array<double>")


def _training_rows(measured: DataFrame, labels: DataFrame, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Figures and labels of labelled documents; of more than ``max_rows``, those that a hash of the id picks."""
    labelled = measured.join(labels, "id").select("id", "figures", "good")
    n = labelled.count()
    if n > max_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / n)).limit(max_rows)
    rows = labelled.select("figures", "good").toArrow()
    figures = np.array(rows.column("figures").to_pylist(), np.float64).reshape(-1, len(FIGURES))
    return figures, rows.column("good").to_numpy().astype(np.float64)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``score`` and ``predicted``.

    ``score`` is the probability of label 1, and ``predicted`` is 1 from ``GOOD_FROM`` on.
    ``labels`` has the ids and labels (0 or 1) to learn from; rows without either are ignored,
    and without any label every score is 0.5. Null and empty texts are scored like other texts
    without words. Rows that repeat an id are scored by their own text.
    """
    measured = stage(measure_documents(docs, id_column, text_column), "text-figures")
    quantiles = F.array(*map(F.lit, QUANTILES))
    found = measured.select([F.percentile_approx(F.col("figures")[i], quantiles, F.lit(2000)) for i in range(len(FIGURES))])
    bounds = tuple(np.unique(np.array(values or [], np.float64)) for values in found.first())
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("good")).dropna()
    model = fit_additive(bounds, *_training_rows(measured, known, max_training_rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = batch.column(1).flatten().to_numpy().reshape(-1, len(FIGURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(figures))], ["id", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    scored = measured.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_column)
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0))


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_quality(docs, labels.where(~held_out())).select("doc_id", held_out().alias("held_out"), "score", "predicted")
