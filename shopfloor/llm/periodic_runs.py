"""Loops in documents: the same words over and over, found as runs of the word sequence.

A run is a stretch that repeats with a period and can't be made longer. Every run with two
or more periods holds a Lyndon word of the length of its period, under one order of the words
or under the opposite one. So it is enough to know, at each word, the longest Lyndon word that
starts there, and to see how far its period reaches to both sides.

* The longest Lyndon words come from the first phase of Baier's suffix sorter: it groups
  positions until each group shares that word, once for either order.
* How far a period reaches is the longest common extension of two positions, found by steps
  of halving length over hashes of blocks whose lengths are powers of two.

Words that occur less often in a stretch than a wanted run repeats can't be part of it. They
cut a text into the few stretches that are searched. Each document is read once and never
leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.words import mix, utf8

MIN_LENGTH = 6
MIN_REPEATS = 4
# Texts are searched together up to so many bytes; a longer text is searched alone.
GROUP_BYTES = 1 << 22

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position.

    Groups are handled from the greatest down. Those positions that come last before a group's
    members, and belong to a lower group, have that group's word appended to their own, as
    often as members point to them; they leave their group for a new one just above it.
    """
    n = len(symbols)
    ranks = {symbol: rank for rank, symbol in enumerate(sorted(set(symbols)))}
    group = [ranks[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in ranks]
    for at, own in enumerate(group):
        members[own].append(at)
    below = list(range(-1, len(ranks) - 1))
    above = list(range(1, len(ranks) + 1))
    length = [1] * len(ranks)
    found = [0] * n
    before = [-1] * n
    current = len(ranks) - 1
    top = current
    while current >= 0:
        inside = sorted(at for at in members[current] if group[at] == current)
        size = length[current]
        for at in inside:
            found[at] = size
        pointed: dict[int, int] = {}
        for at in inside:
            last = at - 1
            while last >= 0 and found[last]:
                last = before[last]
            step = at - 1
            while step != last:
                before[step], step = last, before[step]
            before[at] = last
            if last >= 0:
                pointed[last] = pointed.get(last, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for at, times in pointed.items():
            moved.setdefault((-times, group[at]), []).append(at)
        for times, old in sorted(moved):
            new = len(members)
            members.append(moved[times, old])
            for at in members[new]:
                group[at] = new
            length.append(length[old] - times * size)
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = new
            if old != top:
                below[upper] = new
        current = below[current]
    return found


def _frequent_stretches(words: np.ndarray, texts: np.ndarray, min_length: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of words that may lie in a run, and the stretch each belongs to.

    Dropping a rare word cuts a stretch in two, in which further words may be rare.
    """
    at, stretch = np.arange(len(words)), texts
    while len(at):
        order = np.lexsort((words[at], stretch))
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(words[at][order]) != 0) | (np.diff(stretch[order]) != 0)
        number = np.cumsum(new) - 1
        often = np.empty(len(at), bool)
        often[order] = np.bincount(number)[number] >= min_repeats
        kept, own = at[often], stretch[often]
        cut = np.ones(len(kept), bool)
        cut[1:] = (np.diff(kept) != 1) | (np.diff(own) != 0)
        number = np.cumsum(cut) - 1
        long = np.bincount(number, minlength=1)[number] >= min_length
        kept, number = kept[long], number[long]
        if len(kept) == len(at):
            return at, number
        at, stretch = kept, number
    return at, stretch


def _common(blocks: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many words agree from ``a`` and ``b`` on (``a < b``), or before them."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(blocks) - 1, -1, -1):
        names, size = blocks[level], 1 << level
        left, right = (a + total, b + total) if forward else (a - total - size, b - total - size)
        fits = (right < len(names)) if forward else (left >= 0)
        same = np.flatnonzero(fits)
        same = same[names[left[same]] == names[right[same]]]
        total[same] += size
    return total


def find_runs(words: np.ndarray, texts: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """(start, length, period) of all runs within texts, by start and period.

    ``words`` are numbers from 0 on, equal for equal words, and ``texts`` the ascending number
    of the text of each. Starts count from the first of all words.
    """
    at, stretch = _frequent_stretches(words, texts, min_length, min_repeats)
    if not len(at):
        return np.empty((0, 3), np.int64)
    # A symbol of its own after each stretch, so that nothing is equal across an end.
    ends = np.append(np.flatnonzero(np.diff(stretch)) + 1, len(at))
    symbols = np.insert(words[at].astype(np.int64), ends, -1 - np.arange(len(ends)))
    places = np.insert(at, ends, -1)
    roots = []
    start = 0
    for end in (ends + np.arange(len(ends))).tolist():
        own = symbols[start:end]
        for ordered in (own, -own):
            size = np.array(lyndon_lengths(ordered.tolist()))
            roots.append(np.column_stack((np.arange(start, end), size))[size * min_repeats <= end - start])
        start = end + 1
    first, period = np.concatenate(roots).T
    blocks = [mix(symbols.astype(np.uint64))]
    longest = int(np.diff(ends, prepend=0).max())
    while 2 << len(blocks) - 1 <= longest:
        half = 1 << len(blocks) - 1
        names = blocks[-1]
        blocks.append(mix(names[:-half] * np.uint64(0x9E3779B97F4A7C15) + names[half:], len(blocks)))
    left = _common(blocks, first, first + period, forward=False)
    length = left + period + _common(blocks, first, first + period, forward=True)
    wanted = (length >= min_length) & (length >= min_repeats * period)
    runs = np.column_stack((places[(first - left)[wanted]], length[wanted], period[wanted]))
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[bytes | None], min_length: int, min_repeats: int) -> Iterator[tuple[int, list[dict], bytes]]:
    """Number of words, runs and text without repeats for each text."""
    split = [text.split() if text else [] for text in texts]
    sizes = [len(words) for words in split]
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    flat = [word for words in split for word in words]
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(word, len(numbers)) for word in flat), np.int64, len(flat))
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes), min_length, min_repeats)
    bounds = np.searchsorted(runs[:, 0], offsets).tolist()
    for i, text_words in enumerate(split):
        own = runs[bounds[i] : bounds[i + 1]]
        if not len(own):
            yield len(text_words), [], b" ".join(text_words)
            continue
        own = own - [offsets[i], 0, 0]
        edges = np.zeros(len(text_words) + 1, np.int64)
        np.add.at(edges, own[:, 0] + own[:, 2], 1)
        np.add.at(edges, own[:, 0] + own[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()
        yield (
            len(text_words),
            [{"start": s, "length": l, "period": p} for s, l, p in own.tolist()],
            b" ".join([text_words[k] for k in kept]),
        )


def _groups(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text or b"") > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or b"")
    if group:
        yield group


def find_loops(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_length: int = MIN_LENGTH,
    min_repeats: int = MIN_REPEATS,
) -> DataFrame:
    """One row for each row of ``docs``: its id, n_words, runs and collapsed.

    ``runs`` holds start, length and period in words of every run of at least ``min_length``
    words and ``min_repeats`` periods (2 at least), by start, then period. ``collapsed`` is the
    text with only the first period of each run, its words joined by single spaces. Words are
    split at ASCII white space. Null and empty texts have no words, no runs and an empty
    ``collapsed``; rows that repeat or lack an id each get their result.
    """
    if min_repeats < 2 or min_length < 2:
        raise ValueError("a run has at least two periods and two words")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _groups(utf8(batch.column(1))):
                counts, runs, collapsed = zip(*_search(texts, min_length, min_repeats))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.array(counts, pa.int64()),
                        pa.array(runs, pa.list_(_RUN)),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    ["id", "n_words", "runs", "collapsed"],
                )
                done += len(texts)

    id_type = docs.schema[id_column].dataType.simpleString()
    run_type = "array<struct<start: long, length: long, period: long>>"
    found = docs.select(id_column, text_column).mapInArrow(
        search, f"id {id_type}, n_words long, runs {run_type}, collapsed string"
    )
    return found.withColumnRenamed("id", id_column)


def loop_report(docs: DataFrame) -> DataFrame:
    """Every document's number of loops, its longest loop, and digests of all loops and of the
    text without them."""
    # The longest run, of several the first, of those the one with the shortest period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = find_loops(docs).withColumn("longest", F.array_max(ranked)["run"])
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
