"""Near-duplicate documents by one-permutation hashing.

A document is the set of its distinct word shingles. One hash function deals the set out to
bins and keeps the least value of each; an empty bin borrows from a filled one by a fixed
random order of its own (optimal densification), so a sketch costs one pass however many bins
it has. Bins are grouped into bands, and documents with an equal band share a bucket.

Documents with the same set are one node from the start. In every bucket, only the node that
shares most buckets with others is compared with the rest, which bounds the pairs to one for
each member: near copies differ less from what they were made of than from each other, and
that text is the one found in most buckets. Links are confirmed on full sets. Nodes of a
bucket that are still unconnected are then compared by their sketches, in blocks, and those
that look similar are confirmed in the same way, so a link through other members isn't lost.

With 30 bands of 5 bins, two documents at a similarity of 0.8 share no bucket with a
probability of 7e-6.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.llm.staging import number_rows, spread, stage
from shopfloor.llm.words import hash_words, mix, spaced_words, utf8, window_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS = 30
BINS_PER_BAND = 5
# Sketches that agree in this share of bins are compared in full. The share of a pair at
# 0.8 over 150 bins deviates by 0.033, so fewer than one such pair in 100,000 is missed.
SKETCH_SHARE = 0.65
# Nodes of one bucket that a task compares with as many others at a time.
BLOCK_NODES = 2048


def shingle_set(text: bytes | None, shingle_words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, no words give none."""
    words = hash_words(spaced_words(text))
    return np.unique(window_hashes(words, min(shingle_words, len(words)))) if len(words) else words


def set_key(shingles: np.ndarray) -> int:
    """A number for the whole set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


@lru_cache(maxsize=4)
def _borrowing_order(n_bins: int) -> np.ndarray:
    """For each bin, the order in which it looks for a filled one."""
    orders = mix(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(n_bins, n_bins)
    return orders.argsort(axis=1)


def sketch(shingles: np.ndarray, n_bins: int) -> np.ndarray:
    """The least hash of each bin, empty ones densified; ``shingles`` is sorted and not empty."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).astype(np.int64)
    least = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(n_bins, np.uint64), np.zeros(n_bins, bool)
    values[bins[least]], filled[bins[least]] = shingles[least], True
    empty = np.flatnonzero(~filled)
    order = _borrowing_order(n_bins)[empty]
    values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def _sketches(docs: DataFrame, shingle_words: int, bands: int, bins_per_band: int) -> DataFrame:
    """(id, n_shingles, set_key, bands) of every row; no set, no key."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8(batch.column(1)):
                shingles = shingle_set(text, shingle_words)
                if not len(shingles):
                    rows.append((0, None, None))
                    continue
                values = sketch(shingles, bands * bins_per_band)
                per_band = [xxhash.xxh3_64_intdigest(v.tobytes(), i) for i, v in enumerate(values.reshape(bands, -1))]
                rows.append(
                    (
                        len(shingles),
                        set_key(shingles),
                        np.array(per_band, np.uint64).view(np.int64),
                    )
                )
            columns = list(zip(*rows)) or [()] * 3
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["id", "n_shingles", "set_key", "bands"],
            )

    id_type = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(make, f"id {id_type}, n_shingles long, set_key long, bands array<long>")


def _shingle_sets(docs: DataFrame, ids: DataFrame, shingle_words: int, n_bins: int) -> DataFrame:
    """(node, shingles, bins, short) of the documents with ``ids``: the key of the set, the full
    set, the low byte of each bin of the sketch, and the low 16 bits of each shingle."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own for own in (shingle_set(text, shingle_words) for text in utf8(batch.column(1))) if len(own)]
            columns = [
                pa.array([set_key(s) for s in found], pa.int64()),
                pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                pa.array([sketch(s, n_bins).astype(np.uint8).tobytes() for s in found], pa.binary()),
                pa.array([s.astype("<u2").tobytes() for s in found], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles", "bins", "short"])

    named = docs.toDF("id", "text").join(ids, "id", "left_semi")
    return named.mapInArrow(sets, "node long, shingles array<long>, bins binary, short binary").dropDuplicates(["node"])


def _confirmed(edges: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The ``edges`` (a, b) whose full shingle sets are similar enough."""
    both = edges.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("theirs")), "b")
    both = both.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("ours")), "a")
    common = F.size(F.array_intersect("ours", "theirs"))
    union = F.size("ours") + F.size("theirs") - common
    return both.where(100 * common.cast("long") >= min_percent * union).select("a", "b")


def _columns(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Nodes, components, bins (a row for each node) and low shingle bits."""
    bins = np.frombuffer(b"".join(members.field("bins").to_pylist()), np.uint8).reshape(len(members), -1)
    short = [np.frombuffer(s, "<u2") for s in members.field("short").to_pylist()]
    return members.field("node").to_numpy(False), members.field("component").to_numpy(False), bins, short


def _still_apart(buckets: DataFrame, sets: DataFrame, min_percent: int, block_nodes: int) -> DataFrame:
    """Pairs of nodes in different components of a bucket that are probably similar enough.

    ``buckets``: (bucket, node, component, main), where main is the component of the node that
    the others have been compared with. A bucket is split into blocks; a task holds two of
    them. Pairs with similar sketches are compared by the low bits of their shingles, which
    can only make sets look more alike than they are.
    """
    outside = F.col("component") != F.col("main")
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.max(outside).alias("open"))
    blocks = F.ceil(F.col("size") / block_nodes).cast("int")
    # In a bucket of two, the only pair has been compared.
    open_ = sizes.where("open and size > 2").select("bucket", blocks.alias("blocks"))
    members = buckets.join(spread(open_), "bucket").join(sets.select("node", "bins", "short"), "node")
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    member = F.struct("node", "component", "bins", "short")
    left = members.where(outside).select("bucket", F.col("own").alias("i"), every.alias("j"), F.lit(True).alias("outer"), member.alias("m"))
    right = members.select("bucket", every.alias("i"), F.col("own").alias("j"), F.lit(False).alias("outer"), member.alias("m"))
    pairs = (
        left.unionByName(right)
        .groupBy("bucket", "i", "j")
        .agg(*(F.collect_list(F.when(F.col("outer") == side, F.col("m"))).alias(name) for name, side in (("l", True), ("r", False))))
        .where((F.size("l") > 0) & (F.size("r") > 0))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            for ours, theirs in zip(batch.column(0), batch.column(1)):
                (a, in_a, bins_a, short_a), (b, in_b, bins_b, short_b) = (_columns(side.values) for side in (ours, theirs))
                present = np.zeros(1 << 16, bool)
                for k in range(len(a)):
                    apart = np.flatnonzero(in_b != in_a[k])
                    present[short_a[k]] = True
                    for other in apart[(bins_b[apart] == bins_a[k]).mean(axis=1) >= SKETCH_SHARE]:
                        common = int(present[short_b[other]].sum())
                        if 100 * common >= min_percent * (len(short_a[k]) + len(short_b[other]) - common):
                            found_a.append(a[k])
                            found_b.append(b[other])
                    present[short_a[k]] = False
            yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())], ["x", "y"])

    found = pairs.select("l", "r").mapInArrow(compare, "x long, y long")
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    bins_per_band: int = BINS_PER_BAND,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """One row for each document row: id, n_shingles, component_id, kept.

    Two documents are linked when their sets of distinct shingles have a Jaccard similarity
    of at least ``min_percent`` / 100; ``component_id`` is the least id that links lead to
    and ``kept`` marks the document of that id. Ids are integers or strings.

    Null, empty and blank texts have no shingles, are linked with nothing and are kept. So
    are rows without an id; their component is null. Rows that repeat an id are one document
    with several texts, and any of them links it.
    """
    docs = docs.select(id_column, text_column)
    rows = stage(_sketches(docs, shingle_words, bands, bins_per_band), "sketches")
    linked = rows.where(F.col("set_key").isNotNull() & F.col("id").isNotNull())
    # Documents with the same set are one node from here on.
    nodes = stage(
        linked.groupBy(F.col("set_key").alias("node")).agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "set-nodes"
    )
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = stage(buckets.join(spread(shared), "bucket"), "buckets")
    weights = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = buckets.join(weights, "node")
    centres = stage(weighed.groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("centre")), "centres")
    stars = buckets.join(spread(centres), "bucket").where("node <> centre")
    edges = stage(stars.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), "star-edges")
    compared = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stage(
        _shingle_sets(docs, nodes.join(compared, "node").select("id"), shingle_words, bands * bins_per_band), "shingle-sets"
    )
    confirmed = stage(_confirmed(edges, sets, min_percent), "links")

    # The sets of rows that share an id belong together.
    several = linked.groupBy("id").agg(F.min("set_key").alias("a"), F.max("set_key").alias("last")).where("a < last")
    same_id = linked.join(spread(several), "id").where("set_key <> a").select("a", F.col("set_key").alias("b")).distinct()
    first = connected_components(confirmed)
    placed = buckets.join(first, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    centre_of = centres.join(first.withColumnRenamed("node", "centre"), "centre", "left")
    centre_of = centre_of.select("bucket", F.coalesce("component", "centre").alias("main"))
    apart = stage(_still_apart(placed.join(spread(centre_of), "bucket"), sets, min_percent, block_nodes), "apart")
    more = _confirmed(apart, sets, min_percent)
    final = connected_components(confirmed.union(more).union(same_id))
    grouped = nodes.join(final, "node", "left").select("node", "id", F.coalesce("component", "node").alias("component"))
    least = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    found = grouped.join(spread(least), "component").select(F.col("node").alias("set_key"), "component_id")
    return rows.join(spread(stage(found, "groups")), "set_key", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        (F.col("id").isNull() | F.col("component_id").isNull() | (F.col("id") == F.col("component_id"))).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles of 4 words, similarity of 0.8 or more."""
    return find_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=4)


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the least id.

    Each row counts by its own text, whether its id is missing, repeated or its own. Null,
    empty and blank texts all stay.
    """
    rows = number_rows(docs)
    texts = rows.select("number", F.col("row")[text_column].alias("text"))
    found = stage(find_near_duplicates(texts, "number", shingle_words=shingle_words).where("n_shingles > 0"), "groups-of-rows")
    groups = found.where("not kept").select("component_id").distinct()
    member = F.col("row")[id_column]
    members = found.join(spread(groups), "component_id").select("number", "component_id")
    members = members.join(rows.select("number", F.struct(member.isNull(), member, "number").alias("rank")), "number")
    first = members.groupBy("component_id").agg(F.min("rank")["number"].alias("stays"))
    dropped = members.join(spread(first), "component_id").where("number <> stays").select("number")
    return rows.join(stage(dropped, "dropped-copies"), "number", "left_anti").select("row.*")
