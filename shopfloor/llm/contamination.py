"""Benchmark passages in training documents, found by winnowing.

A passage counts when a document holds ``window_words`` consecutive words of a benchmark
item. Of all runs of ``gram_words`` words within a window, only the one with the least hash is
kept, as the window's fingerprint; neighbouring windows mostly share theirs. Equal windows
have equal fingerprints, so a join on fingerprints misses no shared passage of a window or
more. Each hit is then extended word by word in both texts, as far as a window that holds the
fingerprint can reach. The spans of a longer passage overlap and cover it. An item shorter
than a window is its own fingerprint.

Documents are read once. A bitmap of fixed size, filled with the items' fingerprints, lets
each task leave out fingerprints that can't match, so only suspicious ones are shuffled; a
large benchmark fills the bitmap and lets more through, but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.staging import number_rows, stage
from shopfloor.llm.words import hash_words, mix, plain_words, utf8, window_hashes

WINDOW_WORDS = 13
GRAM_WORDS = 5
BITMAP_BITS = 1 << 23
# A document is contaminated when at least one in so many of its words is hit.
WORDS_PER_HIT = 20

_HITS = "array<struct<fingerprint: long, start: int, length: int, around: binary>>"
# Stand beyond the ends of a document and of an item, and differ.
_BEFORE_DOCUMENT, _BEFORE_ITEM = np.uint64(0), np.uint64(1)


def _fingerprints(hashes: np.ndarray, window_words: int, gram_words: int, beyond: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all windows, where each starts, and (one row each) the words around it."""
    grams = window_hashes(hashes, gram_words)
    reach = window_words - gram_words
    if len(grams) <= reach:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty((0, gram_words + 2 * reach), np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(grams, reach + 1).argmin(axis=1)
    starts = np.unique(least + np.arange(len(least)))
    padded = np.concatenate((np.full(reach, beyond), hashes, np.full(reach, beyond)))
    return grams[starts], starts, np.lib.stride_tricks.sliding_window_view(padded, gram_words + 2 * reach)[starts]


def _whole(hashes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints for short items of ``length`` words, apart from those of windows."""
    return mix(window_hashes(hashes, length), 1)


def item_fingerprints(items: DataFrame, id_column: str, text_column: str, window_words: int, gram_words: int) -> DataFrame:
    """The fingerprints of benchmark items: fingerprint, length, theirs (the words around it), item_id."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                hashes = hash_words(plain_words(text))
                if 0 < len(hashes) < window_words:
                    rows.append((_whole(hashes, len(hashes)).view(np.int64)[0], len(hashes), b"", item))
                else:
                    found, _, around = _fingerprints(hashes, window_words, gram_words, _BEFORE_ITEM)
                    rows += [(f, gram_words, w.tobytes(), item) for f, w in zip(found.view(np.int64).tolist(), around)]
            kinds = (pa.int64(), pa.int32(), pa.binary(), batch.schema.field(0).type)
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["fingerprint", "length", "theirs", "item_id"]
            )

    id_type = items.schema[id_column].dataType.simpleString()
    return (
        items.select(id_column, text_column)
        .mapInArrow(cut, f"fingerprint long, length int, theirs binary, item_id {id_type}")
        .distinct()
    )


def _extended(hits: DataFrame, window_words: int, gram_words: int) -> DataFrame:
    """``hits`` whose shared span is a window or longer, with its start and length."""
    reach = window_words - gram_words

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, length = (batch.column(name).to_numpy().copy() for name in ("start", "length"))
            ours, theirs = batch.column("around").to_pylist(), batch.column("theirs").to_pylist()
            wanted = np.array([not words for words in theirs], bool)
            at = np.flatnonzero(~wanted)
            sides = [np.frombuffer(b"".join(side[i] for i in at), np.uint64).reshape(len(at), -1) for side in (ours, theirs)]
            same = sides[0] == sides[1]
            before = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            after = np.cumprod(same[:, reach + gram_words :], axis=1).sum(axis=1)
            start[at] -= before.astype(start.dtype)
            length[at] += (before + after).astype(length.dtype)
            wanted[at] = same[:, reach : reach + gram_words].all(axis=1) & (length[at] >= window_words)
            columns = [batch.column(name) for name in ("id", "text_key", "items")]
            found = pa.RecordBatch.from_arrays([*columns, pa.array(start), pa.array(length)], ["id", "text_key", "items", "start", "length"])
            yield found.filter(pa.array(wanted))

    types = {field.name: field.dataType.simpleString() for field in hits.schema}
    return hits.mapInArrow(extend, f"id {types['id']}, text_key long, items {types['items']}, start int, length int")


def _bitmap(fingerprints: DataFrame, n_bits: int) -> np.ndarray:
    """Words of a bitmap with a bit set for each fingerprint; at most ``n_bits / 64`` rows reach the driver."""
    slot = F.pmod("fingerprint", F.lit(n_bits))
    rows = (
        fingerprints.select(slot.alias("slot"))
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
        .collect()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    for row in rows:
        bitmap[row.word] = row.bits
    return bitmap.view(np.uint64)


def _suspicious(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = fingerprints % np.uint64(64 * len(bitmap))
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
    bitmap_bits: int = BITMAP_BITS,
) -> DataFrame:
    """One row for each document row: id, n_words, n_hit, item_ids, passages, contaminated.

    ``n_hit`` counts the words that lie in a window shared with an item, ``item_ids`` are
    those items, sorted, and ``passages`` the shared spans (start, length in words), which may
    overlap. A document
    is ``contaminated`` when at least one word in twenty is hit. Null and empty texts and
    items have no words and match nothing. Repeated rows each get their result, and so do
    rows that share an id but not their text. ``bitmap_bits`` is a power of two.
    """
    wanted = stage(item_fingerprints(items, item_id_column, item_text_column, window_words, gram_words), "item-fingerprints")
    short = sorted(r.length for r in wanted.where("theirs = x''").select("length").distinct().collect())
    shared_bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(wanted, bitmap_bits))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared_bitmap.value
        for batch in batches:
            counts, keys, hits = [], [], []
            for text in utf8(batch.column(1)):
                hashes = hash_words(plain_words(text))
                prints, starts, around = _fingerprints(hashes, window_words, gram_words, _BEFORE_DOCUMENT)
                at = np.flatnonzero(_suspicious(bitmap, prints))
                found = [
                    {"fingerprint": f, "start": s, "length": gram_words, "around": w.tobytes()}
                    for f, s, w in zip(prints[at].view(np.int64).tolist(), starts[at].tolist(), around[at])
                ]
                for length in short:
                    prints = _whole(hashes, length)
                    at = np.flatnonzero(_suspicious(bitmap, prints))
                    found += [
                        {"fingerprint": f, "start": s, "length": length, "around": b""}
                        for f, s in zip(prints[at].view(np.int64).tolist(), at.tolist())
                    ]
                counts.append(len(hashes))
                keys.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63))
                hits.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(hits, hits_type)],
                ["id", "n_words", "text_key", "hits"],
            )

    hits_type = pa.list_(
        pa.struct([("fingerprint", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("around", pa.binary())])
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    scanned = stage(
        docs.select(id_column, text_column).mapInArrow(scan, f"id {id_type}, n_words long, text_key long, hits {_HITS}"),
        "suspicious-fingerprints",
    )
    by_print = wanted.groupBy("fingerprint", "theirs").agg(F.collect_set("item_id").alias("items"))
    hits = scanned.where(F.size("hits") > 0).select("id", "text_key", F.inline("hits")).join(by_print, "fingerprint")
    passages = (
        _extended(hits, window_words, gram_words)
        .groupBy("id", "text_key")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("passages"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
        .select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), "passages", "item_ids")
    )
    words = F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    item_type = items.schema[item_id_column].dataType.simpleString()
    return (
        scanned.join(passages, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.coalesce(F.size(F.array_distinct(words)), F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", F.expr(f"cast(array() as array<{item_type}>)")).alias("item_ids"),
            F.coalesce("passages", F.expr("cast(array() as array<struct<start: int, length: int>>)")).alias("passages"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the share of its words that also stand in benchmark items."""
    found = find_contamination(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    names = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        "contaminated",
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't contaminated with benchmark items.

    Each row is judged by its own text, whether its id is missing, repeated or its own.
    """
    rows = number_rows(docs)
    texts = rows.select("number", F.col("row")[text_column].alias("text"))
    dropped = find_contamination(texts, items, "number").where("contaminated").select("number")
    return rows.join(stage(dropped, "dropped-contaminated"), "number", "left_anti").select("row.*")
