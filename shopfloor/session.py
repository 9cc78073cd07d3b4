"""Spark settings sized for the volume a run reads.

The analyses are plain DataFrame plans; how well they scale depends on a handful of
settings. ``scale_settings`` derives them from the bytes of Parquet a run reads and the
cores the cluster offers:

* adaptive execution on, so shuffles are coalesced to ``advisory`` sized partitions and a
  skewed join partition (a store holding a third of all sales) is split at run time;
* the initial number of shuffle partitions sized from the data, so the one shuffle that
  is not pre-aggregated (claims to sales on ``sale_id``) fits executor memory;
* file splits of the same size, so a scan task reads a bounded slice of a table;
* runtime bloom filters on, so a selective join side prunes the large side before its
  shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024
# Size each shuffle partition should reach after coalescing.
ADVISORY_PARTITION_BYTES = 256 * MB
# Share of the scanned bytes that reaches the largest shuffle: a fact-to-fact join moves
# a few narrow columns of each fact, never whole rows.
SHUFFLED_SHARE = 0.25


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a run reading ``input_bytes`` of Parquet on ``total_cores`` cores."""
    by_volume = math.ceil(input_bytes * SHUFFLED_SHARE / ADVISORY_PARTITION_BYTES)
    partitions = max(2 * total_cores, by_volume)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * ADVISORY_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(
    app_name: str = "shopfloor",
    input_bytes: int | None = None,
    total_cores: int | None = None,
    master: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with ``scale_settings`` applied (when the volume is known) and the UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if input_bytes is not None and total_cores is not None:
        for key, value in scale_settings(input_bytes, total_cores).items():
            builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
