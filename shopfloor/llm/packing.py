"""Packing of documents into training sequences of equal length.

Tokens are cut into pieces: as many whole windows as a document fills, and loose pieces
of at most ``loose_tokens`` from its rest. The loose pieces of a block of documents are
then spread over windows by multiway differencing (Karmarkar and Karp): every piece
starts as a partition of its own, the two partitions with the largest imbalance are
merged so that full windows of one meet empty windows of the other, and so on until one
partition is left. Its windows are nearly equal. If the fullest is over capacity, the
block is packed again into more windows.

Blocks are packed where the documents are read, so nothing is shuffled, memory is bounded
by one block, and work grows in proportion to the corpus.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.tokens import default_rank_file, encode, load_encoding

WINDOW_TOKENS = 1024
LOOSE_TOKENS = 512
BLOCK_DOCUMENTS = 512
END_ID = 0
# Sequence numbers left to each partition.
SEQUENCES_PER_PARTITION = 1 << 36


def balance(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Spread ``sizes`` over ``n_windows`` with nearly equal sums; returns indices per window."""
    # A partition: its non-empty windows, largest first, as (sum, tree of indices).
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(first) + len(second) - n_windows)
        a, b = len(first) - shared, len(second) - shared
        merged = first[:a] + second[:b]
        merged += [(x + y, (s, t)) for (x, s), (y, t) in zip(first[a:], reversed(second[b:]))]
        merged.sort(key=lambda window: -window[0])
        emptiest = merged[-1][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (emptiest - merged[0][0], serial, merged))
        serial += 1
    return [_leaves(tree) for _, tree in heap[0][2]] if heap else []


def _leaves(tree) -> list[int]:
    found, stack = [], [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        else:
            found.append(node)
    return sorted(found)


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """``balance`` into the fewest windows tried of which none exceeds ``capacity``."""
    n_windows = math.ceil(sum(sizes) / capacity)
    while True:
        windows = balance(sizes, n_windows)
        if all(sum(sizes[i] for i in window) <= capacity for window in windows):
            return windows
        n_windows += max(1, n_windows // 100)


def _cut(n_tokens: int, window: int, loose: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(start, length) of the whole windows and of the loose pieces of one document."""
    rest = n_tokens - n_tokens % window
    whole = [(start, window) for start in range(0, rest, window)]
    return whole, [(start, min(loose, n_tokens - start)) for start in range(rest, n_tokens, loose)]


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rank_file: str | None = None,
    window_tokens: int = WINDOW_TOKENS,
    loose_tokens: int = LOOSE_TOKENS,
    block_documents: int = BLOCK_DOCUMENTS,
    end_id: int = END_ID,
) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    Columns: the document's id; ``start`` and ``length`` of the piece in the document's
    tokens; ``doc_tokens``, all its tokens with the closing ``end_id``; ``sequence_id``
    and ``offset``, where the piece lies; ``token_ids``, its ids as little-endian unsigned
    32-bit integers. Every id lies in exactly one piece.

    A null or empty text is a document of ``end_id`` alone. Repeated rows are packed each
    for itself. An empty table gives no rows. Other columns are not read.
    """
    rank_file = rank_file or default_rank_file()
    id_type = docs.schema[id_column].dataType
    schema = T.StructType(
        [
            T.StructField(id_column, id_type),
            *(T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens", "sequence_id", "offset")),
            T.StructField("token_ids", T.BinaryType()),
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        sequence = TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION
        block: list[tuple[object, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            rows, loose = [], []
            for doc_id, ids in block:
                whole, rest = _cut(len(ids), window_tokens, loose_tokens)
                for start, length in whole:
                    rows.append((doc_id, start, length, len(ids), sequence, 0, ids[start : start + length].tobytes()))
                    sequence += 1
                loose += [(doc_id, ids, start, length) for start, length in rest]
            for window in fill_windows([piece[3] for piece in loose], window_tokens):
                offset = 0
                for doc_id, ids, start, length in (loose[i] for i in window):
                    piece = ids[start : start + length].tobytes()
                    rows.append((doc_id, start, length, len(ids), sequence, offset, piece))
                    offset += length
                sequence += 1
            columns = list(zip(*rows))
            ids_type = id_arrow_type or pa.int64()
            arrays = [pa.array(columns[0], ids_type), *(pa.array(c, pa.int64()) for c in columns[1:6])]
            return pa.RecordBatch.from_arrays([*arrays, pa.array(columns[6], pa.binary())], names=schema.names)

        id_arrow_type = None
        for batch in batches:
            id_arrow_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                block.append((doc_id.as_py(), encode(encoding, text.as_py(), end_id, special=True)))
                if len(block) == block_documents:
                    yield packed()
                    block.clear()
        if block:
            yield packed()

    return docs.select(id_column, text_column).mapInArrow(pack, schema)


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; pieces with a checksum of their ids."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
