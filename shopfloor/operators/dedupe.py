"""Keep one row per key by an explicit order, without a window per key.

An aggregate of ``min(struct(...))`` is combined map-side before the shuffle, so a key
repeated millions of times costs one partial row per task instead of one huge window
partition. Struct comparison puts NULL fields first, field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: list[str], carry: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row that is smallest by ``order`` (NULLs first), then ``carry``."""
    fields = list(order) + [c for c in (carry or []) if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col("_best").getField(c).alias(c) for c in fields])
