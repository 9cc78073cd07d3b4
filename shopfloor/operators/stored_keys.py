"""Keys of a large table, stored by a hash so that a look-up reads only the parts it needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.joins import broadcast_if_bounded

BUCKETS = 256


def key_bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_keys(keys: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Add ``keys`` (columns key and exported) to the folder; each bucket is a folder of its own."""
    placed = keys.where(F.col("key").isNotNull()).distinct().withColumn("bucket", key_bucket(F.col("key"), buckets))
    placed.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


@dataclass(frozen=True)
class StoredKeys:
    """Keys under ``path``, and those of the latest loads in ``recent`` (key, exported)."""

    path: str
    buckets: int
    recent: DataFrame | None = None

    def present(self, candidates: DataFrame, column: str, small: bool | None = None) -> DataFrame:
        """The distinct values of ``column`` that are stored, each with ``exported``.

        When the candidates are proven ``small``, only the buckets that their keys fall into
        are read, and the keys are broadcast to them.
        """
        spark = candidates.sparkSession
        wanted = candidates.select(F.col(column).alias("key")).where(F.col(column).isNotNull()).distinct()
        stored = spark.read.schema("key string, exported boolean, bucket int").parquet(self.path)
        if small:
            found = wanted.select(key_bucket(F.col("key"), self.buckets).alias("bucket")).distinct().collect()
            stored = stored.where(F.col("bucket").isin([row.bucket for row in found]))
            wanted = F.broadcast(wanted)
        elif small is None:
            wanted = broadcast_if_bounded(wanted)
        stored = stored.select("key", "exported")
        if self.recent is not None:
            stored = stored.unionByName(self.recent)
        matched = stored.join(wanted, "key", "left_semi").groupBy("key").agg(F.max("exported").alias("exported"))
        return matched.withColumnRenamed("key", column)
