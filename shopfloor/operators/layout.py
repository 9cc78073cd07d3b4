"""Physical layouts that stand in for the store database's indexes on ``sales``.

Parquet keeps min/max statistics per row group, so a table written in sorted,
non-overlapping ranges lets a filter on the sort key skip most files and row groups.
Range partitioning (rather than hash buckets) also splits a hot store across several
consecutive files, so one store holding a third of all rows does not end up in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def cluster_by(df: DataFrame, *columns: str) -> DataFrame:
    """Rows range-partitioned and sorted by ``columns``: each output file covers its own range."""
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
