"""Assignment of documents to shards of nearly equal size, copies together.

Groups of equal texts go to the least-loaded shard, longest first. Only groups that are
large against a shard are placed one by one: at most ``shards * PARTS_PER_SHARD`` groups can
hold more than that share of all bytes. The rest are bundled by a hash of their text into as
many bundles, which are placed in the same way, so the table of places that the driver makes
and every task receives has a fixed bound at any corpus size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.staging import stage

SHARDS = 24
PARTS_PER_SHARD = 1000
ROW_OVERHEAD_BYTES = 8
# Rows that one task numbers at a time.
ROWS_PER_RUN = 200_000


def document_bytes(text: str | Column = "text") -> Column:
    """UTF-8 bytes of a text (null: none) with a fixed allowance for the row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long")


def longest_first(sizes: dict[tuple, int], shards: int) -> dict[tuple, int]:
    """Give each key to the shard with the least load so far, largest sizes first."""
    loads = [(0, shard) for shard in range(shards)]
    places = {}
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        places[key] = shard
    return places


def assign_shards(
    docs: DataFrame, text_column: str = "text", shards: int = SHARDS, parts_per_shard: int = PARTS_PER_SHARD
) -> DataFrame:
    """``docs`` with the column ``shard`` (an existing one is replaced).

    Equal texts share a shard; null counts as empty. A group of copies larger than a shard's
    share stays whole, so its shard is that much larger. Repeated rows count each. An empty
    table stays empty. Texts are not shuffled.
    """
    parts = shards * parts_per_shard
    key = F.xxhash64(F.coalesce(F.col(text_column), F.lit("")))
    groups = stage(
        docs.select(key.alias("group"), document_bytes(text_column).alias("size"))
        .groupBy("group")
        .agg(F.sum("size").alias("size")),
        "text-groups",
    )
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") * parts > total
    place = F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(parts)))
    placed = groups.groupBy(alone.alias("alone"), place.alias("place")).agg(F.sum("size").alias("size"))
    places = longest_first({(r.alone, r.place): r.size for r in placed.collect()}, shards)
    spark = docs.sparkSession
    found = {
        side: F.broadcast(
            spark.createDataFrame(
                [(place, shard) for (is_alone, place), shard in places.items() if is_alone == side],
                f"place_{side} long, shard_{side} int",
            )
        )
        for side in (True, False)
    }
    names = [name for name in docs.columns if name != "shard"]
    row = F.struct(*(F.col(f"`{name}`") for name in names)).alias("row")
    return (
        docs.select(row, key.alias("group"))
        .join(found[True], F.col("group") == F.col("place_True"), "left")
        .join(found[False], F.pmod("group", F.lit(parts)) == F.col("place_False"), "left")
        .select("row.*", F.coalesce("shard_True", "shard_False").alias("shard"))
    )


def number_slots(docs: DataFrame, order_column: str = "doc_id", rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """``docs`` with ``slot``: 0, 1, 2 and so on within each ``shard``, without gaps.

    A shard is numbered in runs by a hash of ``order_column``, each after the runs before it,
    so that no task needs a whole shard. Rows equal in it are numbered in any order.
    """
    runs = docs.count() // rows_per_run + 1
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != "slot")).alias("row")
    run = F.pmod(F.xxhash64(order_column), F.lit(runs)).alias("run")
    rows = docs.select(row, "shard", run, F.col(order_column).alias("order"))
    sizes = rows.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "run", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("order")) - 1
    return rows.withColumn("place", place).join(starts, ["shard", "run"]).select("row.*", (F.col("before") + F.col("place")).alias("slot"))


def shard_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over 24 shards of nearly equal bytes, copies together."""
    sharded = assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    rows = sharded.select(
        "doc_id",
        document_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    return number_slots(stage(rows, "sharded")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
