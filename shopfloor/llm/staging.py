"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.storage import checkpoint_root, run_id


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path for one run under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{run_id()}"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, a URI or a local path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute it nor
    depend on the executors that made it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(docs: DataFrame) -> DataFrame:
    """Every row as the struct ``row`` with a ``number`` of its own, written once so that it stays.

    For operators that drop rows: ids may be missing, or shared by rows with other texts.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    return stage(docs.select(F.monotonically_increasing_id().alias("number"), row), "numbered-rows")


def spread(df: DataFrame) -> DataFrame:
    """Deal out grouped rows evenly before they are joined back on their key.

    A join that reuses the partitions of a preceding aggregation cannot be split when a
    key is hot; after this, both sides are shuffled for the join and Spark splits such a
    partition while running.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
