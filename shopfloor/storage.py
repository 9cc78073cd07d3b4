"""Where jobs write: table locations, run folders and catalog registration.

Tables are written to a fresh versioned folder and the catalog entry is then pointed
at it, so a rerun replaces what readers see without deleting any earlier files.
Jobs only ever create new folders; nothing here removes data.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session does not name one (a local run), a folder under the warehouse is
    used and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the warehouse for one run of a job."""
    return f"{warehouse_root(spark)}/shopfloor/{kind}/run-{run_id()}"


def replace_table(
    spark: SparkSession, df: DataFrame, qualified_name: str, location: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to ``location``, then point the external table ``qualified_name`` at it.

    Until all files are written the table shows its earlier content, and a failed write
    changes nothing. Earlier files stay; a managed table of that name is never touched.
    """
    namespace, _, name = qualified_name.rpartition(".")
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    known = spark.catalog.tableExists(qualified_name)
    if known and (spark.catalog.getTable(qualified_name).tableType or "").upper() != "EXTERNAL":
        raise ValueError(f"{qualified_name} is a managed table; refusing to replace it")
    df.write.mode("errorifexists").options(**(options or {})).parquet(location)
    written = spark.read.parquet(location)
    if known and spark.table(quote(qualified_name)).schema == written.schema:
        escaped = location.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {quote(qualified_name)} SET LOCATION '{escaped}'")
        spark.catalog.refreshTable(quote(qualified_name))
    else:
        if known:
            spark.sql(f"DROP TABLE {quote(qualified_name)}")
        spark.catalog.createTable(quote(qualified_name), path=location, source="parquet", schema=written.schema)
    return spark.table(quote(qualified_name))


def quote(qualified_name: str) -> str:
    return ".".join(f"`{part}`" for part in qualified_name.split("."))
