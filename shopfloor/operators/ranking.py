"""Top rows, globally or per group, with ties handled explicitly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_dense_rank_one(df: DataFrame, partition: list[str], order: Column, rank_name: str) -> DataFrame:
    """Rows whose dense rank within ``partition`` is 1, ties kept, rank column included.

    Applied after aggregation, so each window partition holds one row per group key.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(rank_name, F.dense_rank().over(w)).where(F.col(rank_name) == 1)


def top_one(df: DataFrame, *order: Column) -> DataFrame:
    """The first row by ``order``; Spark runs this as a per-task top-1 and one merge."""
    return df.orderBy(*order).limit(1)
