"""Token counts of the documents in flat token files.

Such files hold nothing but token ids, document after document, each closed by an id that
marks its end; there is no index. The files are read in blocks of fixed size, whatever the
length of files and documents, and each block is searched for the closing id as one array.
What a block can't know, where its first document began and how many documents came before
it, follows from a prefix scan over the blocks of its file, which are few and small rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.staging import open_store, stage

BLOCK_TOKENS = 8 << 20


def _ends_in_blocks(files: DataFrame, end_id: int, id_bytes: int, block_tokens: int) -> DataFrame:
    """(path, block, stop, ends): positions of ``end_id`` in each block, counted from the file's start."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, tokens in zip(*(column.to_pylist() for column in batch.columns)):
                store, place = open_store(path)
                start = block * block_tokens
                with store.open_input_file(place) as file:
                    raw = file.read_at(min(block_tokens, tokens - start) * id_bytes, start * id_bytes)
                ids = np.frombuffer(raw, f"<u{id_bytes}")
                ends = pa.array([np.flatnonzero(ids == end_id) + start], pa.list_(pa.int64()))
                row = [pa.array([path]), pa.array([block]), pa.array([start + len(ids)]), ends]
                yield pa.RecordBatch.from_arrays(row, ["path", "block", "stop", "ends"])

    last = F.expr(f"(tokens - 1) div {block_tokens}")
    blocks = files.where("tokens > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), "tokens")
    tasks = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return blocks.repartition(tasks).mapInArrow(search, "path string, block long, stop long, ends array<long>")


def count_tokens(
    spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row for each document in the token files under ``folder``.

    Columns: ``path`` of the file, ``document``, its number there from 0, ``start``, the
    position of its first id, ``n_tokens`` without the closing id, and ``closed``, false for
    ids that follow the last closing one. Ids are little-endian unsigned integers of
    ``id_bytes`` bytes. A document may be empty or span any number of blocks. Empty files
    hold no documents; a file that ends within an id is an error.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    whole = F.when(F.col("length") % id_bytes == 0, F.expr(f"length div {id_bytes}"))
    broken = F.raise_error(F.concat("path", F.lit(" ends within an id"))).cast("long")
    files = listed.select("path", F.coalesce(whole, broken).alias("tokens"))
    blocks = stage(_ends_in_blocks(files, end_id, id_bytes, block_tokens), "document-ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    following = Window.partitionBy("path").orderBy("block")
    counts = blocks.select("path", "block", "stop", F.size("ends").alias("n_ends"), F.array_max("ends").alias("last_end"))
    before = counts.select(
        "path",
        "block",
        F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(earlier) + 1, F.lit(0)).alias("begun_at"),
        F.lead("block").over(following).isNull().alias("is_last"),
    )
    ends = blocks.join(before, ["path", "block"])
    rest = F.coalesce(F.array_max("ends") + 1, "begun_at") < F.col("stop")
    # After the file's last closing id, what is left is a document that ends with the file.
    stops = F.when(F.col("is_last") & rest, F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("begun_at"), F.transform("ends", lambda end: end + 1))
    documents = ends.select(
        "path", "documents_before", F.size("ends").alias("n_ends"), F.posexplode(F.arrays_zip(stops.alias("stop"), starts.alias("start")))
    )
    return documents.where(F.col("col.stop").isNotNull()).select(
        "path",
        (F.col("documents_before") + F.col("pos")).alias("document"),
        F.col("col.start").alias("start"),
        (F.col("col.stop") - F.col("col.start")).alias("n_tokens"),
        (F.col("pos") < F.col("n_ends")).alias("closed"),
    )
