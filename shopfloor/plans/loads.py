"""Loads: materialise the retail tables, migrate a declaration, and append landing feeds.

Appends are written to a load target folder in parts, each partitioned by load:

* ``incoming``   the lines of the load as received (typed), numbered;
* ``staged``     the same lines with their checks;
* ``lines``      every feed line of the load with its outcome (appended, known, rejected)
                 and, when rejected, the reason;
* ``rows``       the rows appended to the table;
* ``quarantine`` rejected lines with their original text and reason;
* ``pending``    (claims only) claims waiting for their sale to be loaded;
* ``commits``    numbered versions of the list of loads and of the hourly batches they
  covered; the next version is a load's commit mark.

Readers only see loads that the newest version lists, so a load that stops half-way is
invisible and is simply redone; a rerun skips batches already committed and appends
nothing. Every step reads what the previous step wrote, which also cuts lineage.

For recurring loads, ``LoadTarget.index_keys`` stores the keys of the table once, by a hash
(``keys``). From then on a load looks its ids up in the parts they fall into, and in the
latest loads, instead of reading all keys of the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.audits import length_audit, not_null_audit
from shopfloor.operators.conform import conform_sale_lines
from shopfloor.operators.dedupe import first_per_key
from shopfloor.operators.joins import keys_present
from shopfloor.operators.stored_keys import BUCKETS, StoredKeys, write_keys
from shopfloor.schema import CLAIM_FEED, RETAIL_TABLES, STORE_SALES, WARRANTY_CLAIMS, TableSpec, field_metadata
from shopfloor.sources.feeds import read_claim_feed, read_sale_feed
from shopfloor.sources.tables import (
    DEFAULT_BROADCAST_MAX_ROWS,
    RetailTables,
    as_tables,
    fits_broadcast,
    read_retail_tables,
)
from shopfloor.storage import new_location, quote, replace_table, run_id
from shopfloor.versions import VersionLog

APPENDED, KNOWN, REJECTED, PENDING = "appended", "known", "rejected", "pending"
# Loads whose keys are looked up in their own rows before they join the stored keys.
FOLD_LOADS = 16


# --------------------------------------------------------------------------- tables


def with_declared_metadata(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Record each string column's length limit in the column's metadata."""
    for col in spec.columns:
        meta = field_metadata(col)
        if meta:
            df = df.withMetadata(col.name, meta)
    return df


def load_retail_tables(spark: SparkSession, source: "str | RetailTables", namespace: str = "retail") -> DataFrame:
    """Create ``namespace`` and write the five typed tables unchanged; report rows read back.

    Each run writes a new versioned folder per table and re-points the table at it.
    """
    t = as_tables(spark, source)
    base = new_location(spark, f"{namespace}_tables")
    counts = []
    for spec in RETAIL_TABLES:
        name = f"{namespace}.{spec.name}"
        replace_table(spark, with_declared_metadata(t.table(spec.name), spec), name, f"{base}/{spec.name}")
        written = spark.table(quote(name)).agg(F.count(F.lit(1)).alias("n_rows"))
        counts.append(written.select(F.lit(spec.name).alias("table_name"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)


LOAD_RETAIL_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {spec.name}" for spec in RETAIL_TABLES
)

# The warranty declaration after its widening: ids and status up to 50 characters,
# claim_id required.
WIDENED_WARRANTY = WARRANTY_CLAIMS.with_limits(claim_id=50, sale_id=50, repair_status=50).with_required("claim_id")


class DeclarationViolation(ValueError):
    """Rows break the declaration a migration moves to; nothing was written."""


def migrate_widen_columns(
    spark: SparkSession, source: "str | RetailTables", location: str | None = None, spec: TableSpec = WIDENED_WARRANTY
) -> DataFrame:
    """Move the warranty table to its widened declaration, keeping every row.

    Lengths and required columns are checked first in one pass; any violation fails the
    job before anything is written.
    """
    t = as_tables(spark, source)
    claims = t.table(spec.name)
    audit = length_audit(claims, spec.name, spec.limits()).select("column_name", "violations").unionByName(
        not_null_audit(claims, spec.name, spec.required()).select("column_name", "violations")
    )
    found = audit.where(F.col("violations") > 0).collect()
    if found:
        detail = ", ".join(f"{r['column_name']}: {r['violations']}" for r in found)
        raise DeclarationViolation(f"{spec.name} breaks its new declaration ({detail}); nothing written")
    location = location or new_location(spark, f"{spec.name}_migrated")
    with_declared_metadata(claims, spec).write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location).select(*spec.column_names)


# --------------------------------------------------------------------------- feeds

SALE_ORDER = ["received_at", "batch_id", "sale_date", "store_id", "product_id", "quantity"]
CLAIM_ORDER = ["received_at", "batch_id", "claim_date", "sale_id", "repair_status"]

LINE_SCHEMAS = {
    "sale": T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("sale_id", T.StringType()),
            T.StructField("sale_date", T.DateType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("sale_date_text", T.StringType()),
            T.StructField("quantity_text", T.StringType()),
            T.StructField("line_id", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("outcome", T.StringType()),
        ]
    ),
    "claim": T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("claim_id", T.StringType()),
            T.StructField("claim_date", T.DateType()),
            T.StructField("sale_id", T.StringType()),
            T.StructField("repair_status", T.StringType()),
            T.StructField("line_id", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("outcome", T.StringType()),
        ]
    ),
}


@dataclass(frozen=True)
class LoadTarget:
    """A folder that receives appended rows of one table, load by load."""

    root: str
    kind: str  # "sale" or "claim"

    @property
    def table(self) -> TableSpec:
        return STORE_SALES if self.kind == "sale" else WARRANTY_CLAIMS

    def part(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def log(self) -> VersionLog:
        return VersionLog(self.part("commits"))

    def loads(self, spark: SparkSession) -> list[str]:
        """Ids of the committed loads, in the order of their commits."""
        return self.log.latest(spark)[1].get("loads", [])

    def committed(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(load,) for load in self.loads(spark)], "load string")

    def read(self, spark: SparkSession, part: str, schema: T.StructType, partition: str = "load") -> DataFrame:
        """One part of the target, every load (or snapshot); a part never written reads as empty."""
        full = T.StructType(list(schema.fields) + [T.StructField(partition, T.StringType())])
        try:
            return spark.read.schema(full).parquet(self.part(part))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], full)

    def committed_part(self, spark: SparkSession, part: str, schema: T.StructType) -> DataFrame:
        return self.read(spark, part, schema).join(self.committed(spark), "load", "left_semi")

    def _read_loads(self, spark: SparkSession, part: str, schema: T.StructType, loads: list[str]) -> DataFrame:
        """A part that every load has, of the loads given; no other folder is listed."""
        full = T.StructType(list(schema.fields) + [T.StructField("load", T.StringType())])
        if not loads:
            return spark.createDataFrame([], full)
        paths = [f"{self.part(part)}/load={load}" for load in loads]
        return spark.read.schema(full).option("basePath", self.part(part)).parquet(*paths)

    def rows(self, spark: SparkSession, loads: list[str] | None = None) -> DataFrame:
        """Every row appended by a committed load, or by the ``loads`` given."""
        loads = self.loads(spark) if loads is None else loads
        return self._read_loads(spark, "rows", self.table.schema, loads).select(*self.table.column_names)

    def lines(self, spark: SparkSession) -> DataFrame:
        return self._read_loads(spark, "lines", LINE_SCHEMAS[self.kind], self.loads(spark))

    def loaded_batches(self, spark: SparkSession) -> DataFrame:
        batches = self.log.latest(spark)[1].get("batches", [])
        return spark.createDataFrame([(batch,) for batch in batches], "batch_id long")

    def _loaded_keys(self, spark: SparkSession, loads: list[str]) -> DataFrame:
        rows = self._read_loads(spark, "rows", self.table.schema, loads)
        return rows.select(F.col(self.table.key).alias("key"), F.lit(False).alias("exported"))

    def index_keys(self, spark: SparkSession, exported: DataFrame, buckets: int = BUCKETS) -> None:
        """Store the keys of the ``exported`` table and of all loads for look-ups by later loads.

        Does nothing when they are stored already. Call it again with another number of
        ``buckets`` to store them anew.
        """
        version, state = self.log.latest(spark)
        if state.get("keys", {}).get("buckets") == buckets:
            return
        path = self.part(f"keys-{run_id()}")
        loads = state.get("loads", [])
        keys = exported.select(F.col(self.table.key).alias("key"), F.lit(True).alias("exported"))
        write_keys(keys.unionByName(self._loaded_keys(spark, loads)), path, buckets)
        keys_state = {"path": path, "buckets": buckets, "n_loads": len(loads)}
        self.log.commit(spark, version + 1, state | {"keys": keys_state})

    def stored_keys(self, spark: SparkSession) -> StoredKeys | None:
        """The stored keys, with those of loads since; None before ``index_keys``."""
        state = self.log.latest(spark)[1]
        keys = state.get("keys")
        if not keys:
            return None
        recent = state["loads"][keys["n_loads"] :] if "loads" in state else []
        return StoredKeys(keys["path"], keys["buckets"], self._loaded_keys(spark, recent) if recent else None)

    def commit(self, spark: SparkSession, load: str, batches: list[int]) -> None:
        """Make ``load`` visible.

        Every ``FOLD_LOADS`` loads, the keys of those before it go to the stored keys. They are
        committed, so keys stored twice by an interrupted run do no harm.
        """
        version, state = self.log.latest(spark)
        loads = state.get("loads", [])
        keys = state.get("keys")
        if keys and len(loads) - keys["n_loads"] >= FOLD_LOADS:
            write_keys(self._loaded_keys(spark, loads[keys["n_loads"] :]), keys["path"], keys["buckets"])
            state = state | {"keys": keys | {"n_loads": len(loads)}}
        known = sorted({*state.get("batches", []), *batches})
        self.log.commit(spark, version + 1, state | {"loads": [*loads, load], "batches": known})

    def load_rows(self, spark: SparkSession, load: str) -> DataFrame:
        return spark.read.schema(self.table.schema).parquet(f"{self.part('rows')}/load={load}")

    def pending(self, spark: SparkSession) -> DataFrame:
        """Claims still waiting for their sale: the pending part of the latest committed load."""
        pending = self._read_loads(spark, "pending", CLAIM_FEED.schema, self.loads(spark)[-1:])
        return pending.select(*CLAIM_FEED.column_names)

    def derived(self, spark: SparkSession, part: str, schema: T.StructType) -> DataFrame:
        """A per-load derived part, over committed loads only."""
        return self.committed_part(spark, part, schema)

    # Running totals kept beside the table: per-load deltas, folded now and then into a
    # snapshot so readers do not sum an ever longer list of deltas.

    def _snapshot_parts(self, part: str) -> tuple[str, str]:
        return f"{part}_snapshot", f"{part}_snapshot_loads"

    def _latest_snapshot(self, spark: SparkSession, part: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
        """Totals of the latest committed snapshot of ``part`` and the loads it covers."""
        totals_part, loads_part = self._snapshot_parts(part)
        covered_all = self.read(spark, loads_part, T.StructType([T.StructField("covered", T.StringType())]), "snap")
        latest = covered_all.agg(F.max("snap").alias("snap"))  # one row
        covered = covered_all.join(F.broadcast(latest), "snap", "left_semi").select(F.col("covered").alias("load"))
        totals = self.read(spark, totals_part, schema, "snap").join(F.broadcast(latest), "snap", "left_semi")
        return totals.drop("snap"), covered

    def totals(self, spark: SparkSession, part: str, schema: T.StructType, keys: list[str]) -> DataFrame:
        """Current totals of a derived part: the latest snapshot plus deltas of later loads."""
        measures = [f.name for f in schema.fields if f.name not in keys]
        snapshot, covered = self._latest_snapshot(spark, part, schema)
        deltas = self.derived(spark, part, schema).join(covered, "load", "left_anti").drop("load")
        both = snapshot.unionByName(deltas.select(*schema.fieldNames()))
        return both.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])

    def compact(self, spark: SparkSession, part: str, schema: T.StructType, keys: list[str]) -> str:
        """Fold every committed delta of ``part`` into a new snapshot; returns its id.

        The loads it covers are fixed first, its totals are written next, and the list of
        covered loads last, as the snapshot's commit mark; loads committed meanwhile stay
        deltas. Earlier snapshots and deltas are left in place.
        """
        snap = run_id()
        totals_part, loads_part = self._snapshot_parts(part)
        staging = f"{self.part(loads_part)}_staging/snap={snap}"
        self.committed(spark).select(F.col("load").alias("covered")).write.mode("errorifexists").parquet(staging)
        covered_now = spark.read.parquet(staging).select(F.col("covered").alias("load"))
        measures = [f.name for f in schema.fields if f.name not in keys]
        snapshot, covered_before = self._latest_snapshot(spark, part, schema)
        new_deltas = (
            self.read(spark, part, schema)
            .join(covered_now, "load", "left_semi")
            .join(covered_before, "load", "left_anti")
            .drop("load")
        )
        folded = snapshot.unionByName(new_deltas.select(*schema.fieldNames())).groupBy(*keys).agg(
            *[F.sum(m).alias(m) for m in measures]
        )
        folded.write.mode("errorifexists").parquet(f"{self.part(totals_part)}/snap={snap}")
        spark.read.parquet(staging).write.mode("errorifexists").parquet(f"{self.part(loads_part)}/snap={snap}")
        return snap

    def has_committed(self, spark: SparkSession, load_prefix: str) -> bool:
        return any(load.startswith(load_prefix) for load in self.loads(spark))


def _first_reason(*checks: tuple[Column, str]) -> Column:
    reason = None
    for cond, label in checks:
        reason = (F.when if reason is None else reason.when)(cond, F.lit(label))
    return reason


def _length_over(col: str, n: int) -> Column:
    return F.coalesce(F.length(col) > n, F.lit(False))


def _flag_present(df: DataFrame, present: DataFrame, key: str, flag: str) -> DataFrame:
    return df.join(present.select(key).withColumn(flag, F.lit(True)), key, "left").fillna({flag: False})


def _stored(keys: "DataFrame | StoredKeys", lines: DataFrame, key: str, small: bool | None) -> DataFrame:
    if isinstance(keys, StoredKeys):
        return keys.present(lines, key, small)
    return keys_present(keys, lines, key, small=small)


def classify_sale_lines(
    typed: DataFrame,
    t: RetailTables,
    loaded_sales: DataFrame | None,
    small: bool | None = None,
    keys: StoredKeys | None = None,
) -> DataFrame:
    """Typed sale lines given a rejection reason (or NULL) and a known-key flag.

    Known sales are looked up in the stored ``keys``, or else in the exported and loaded sales.

    ``small`` says the lines are proven few enough to broadcast their key sets; None
    measures each key set instead.
    """
    typed = _flag_present(typed, keys_present(t.stores, typed, "store_id", small=small), "store_id", "_store_ok")
    typed = _flag_present(typed, keys_present(t.products, typed, "product_id", small=small), "product_id", "_product_ok")
    reason = _first_reason(
        (~F.col("accepted"), "type"),
        (F.col("sale_id").isNull() | (F.col("sale_id") == ""), "missing_sale_id"),
        (_length_over("sale_id", 50), "sale_id_too_long"),
        (_length_over("store_id", 5), "store_id_too_long"),
        (_length_over("product_id", 10), "product_id_too_long"),
        (F.col("store_id").isNotNull() & ~F.col("_store_ok"), "unknown_store"),
        (F.col("product_id").isNotNull() & ~F.col("_product_ok"), "unknown_product"),
    )
    existing = keys
    if existing is None:
        existing = t.sales.select("sale_id")
        if loaded_sales is not None:
            existing = existing.unionByName(loaded_sales.select("sale_id"))
    typed = _flag_present(typed, _stored(existing, typed, "sale_id", small), "sale_id", "_known")
    return typed.select(
        *[c for c in typed.columns if not c.startswith("_") and c != "accepted"],
        reason.alias("reason"),
        F.col("_known").alias("known"),
        F.lit(False).alias("waiting"),
    )


def classify_claim_lines(
    feed: DataFrame,
    t: RetailTables,
    loaded_claims: DataFrame | None,
    parents: "DataFrame | StoredKeys | None",
    wait_for_sales: bool = False,
    small: bool | None = None,
    keys: StoredKeys | None = None,
) -> DataFrame:
    """Each claim line given a rejection reason (or NULL), a known flag and a waiting flag.

    A claim id already in the warranty export is rejected; one appended by an earlier
    load is known and dropped. ``parents`` None switches the sale check off; with
    ``wait_for_sales`` a claim whose sale is not loaded yet waits instead of being rejected.
    """
    if keys is not None:
        present = keys.present(feed, "claim_id", small)
        lines = feed.join(present.select("claim_id", F.col("exported").alias("_exported")), "claim_id", "left")
        lines = lines.withColumn("_known", F.coalesce(~F.col("_exported"), F.lit(False))).fillna({"_exported": False})
    else:
        lines = _flag_present(feed, keys_present(t.claims, feed, "claim_id", small=small), "claim_id", "_exported")
        if loaded_claims is not None:
            lines = _flag_present(lines, keys_present(loaded_claims, lines, "claim_id", small=small), "claim_id", "_known")
        else:
            lines = lines.withColumn("_known", F.lit(False))
    checks = [
        (_length_over("claim_id", 50), "claim_id_too_long"),
        (_length_over("sale_id", 50), "sale_id_too_long"),
        (_length_over("repair_status", 50), "repair_status_too_long"),
        (F.col("_exported"), "known_claim_id"),
    ]
    waiting = F.lit(False)
    if parents is not None:
        lines = _flag_present(lines, _stored(parents, lines, "sale_id", small), "sale_id", "_parent")
        orphan = F.col("sale_id").isNotNull() & ~F.col("_parent")
        if wait_for_sales:
            # Every line of a claim id waits while one of its lines waits for its sale, so
            # the earliest line still wins once the sale arrives, as in a batch load.
            reason_so_far = _first_reason(*checks)
            blocked = (
                lines.where(reason_so_far.isNull())
                .groupBy("claim_id")
                .agg(F.max(orphan.cast("int")).alias("_blocked"))
            )
            lines = lines.join(blocked, "claim_id", "left")
            waiting = F.coalesce(F.col("_blocked") == 1, F.lit(False))
        else:
            checks.append((orphan, "unknown_sale"))
    reason = _first_reason(*checks)
    return lines.select(
        *feed.columns,
        reason.alias("reason"),
        F.col("_known").alias("known"),
        (reason.isNull() & waiting).alias("waiting"),
    )


Classifier = Callable[[DataFrame, bool], DataFrame]


def commit_load(
    spark: SparkSession,
    target: LoadTarget,
    incoming: DataFrame,
    classify: Classifier,
    key: str,
    order: list[str],
    load: str,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> str:
    """Write one load: outcome per line, appended rows, quarantine, then the batch commit mark.

    The incoming lines are written first, numbered, and counted once: a load of at most
    ``DEFAULT_BROADCAST_MAX_ROWS`` lines has no key set larger than that, so every key
    look-up of ``classify(lines, small)`` may broadcast the load's keys. ``derived`` maps a
    part name to a function of the appended rows; each result is written with the load
    before the commit mark, so incremental aggregates kept beside the table commit with it.
    """
    arrived_path = f"{target.part('incoming')}/load={load}"
    incoming.withColumn("line_id", F.monotonically_increasing_id()).write.mode("errorifexists").parquet(arrived_path)
    arrived = spark.read.parquet(arrived_path)
    small = fits_broadcast(arrived, DEFAULT_BROADCAST_MAX_ROWS)
    stage = f"{target.part('staged')}/load={load}"
    classify(arrived, small).write.mode("errorifexists").parquet(stage)
    staged = spark.read.parquet(stage)
    candidates = staged.where(F.col("reason").isNull() & ~F.col("known") & ~F.col("waiting"))
    winners = first_per_key(candidates, key, order + ["line_id"]).select("line_id").withColumn("_won", F.lit(True))
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit(REJECTED))
        .when(F.col("waiting"), F.lit(PENDING))
        .when(F.col("_won"), F.lit(APPENDED))
        .otherwise(F.lit(KNOWN))
    )
    schema = LINE_SCHEMAS[target.kind]
    lines = staged.join(winners, "line_id", "left").select(
        *[outcome.alias(f.name) if f.name == "outcome" else F.col(f.name) for f in schema.fields]
    )
    lines_path = f"{target.part('lines')}/load={load}"
    lines.write.mode("errorifexists").parquet(lines_path)
    written = spark.read.schema(schema).parquet(lines_path)
    rows_path = f"{target.part('rows')}/load={load}"
    written.where(F.col("outcome") == APPENDED).select(*target.table.column_names).write.mode("errorifexists").parquet(
        rows_path
    )
    quarantine_cols = [c for c in schema.fieldNames() if c not in ("line_id", "outcome")]
    written.where(F.col("outcome") == REJECTED).select(*quarantine_cols).write.mode("errorifexists").parquet(
        f"{target.part('quarantine')}/load={load}"
    )
    if target.kind == "claim":
        written.where(F.col("outcome") == PENDING).select(*CLAIM_FEED.column_names).write.mode("errorifexists").parquet(
            f"{target.part('pending')}/load={load}"
        )
    appended = spark.read.schema(target.table.schema).parquet(rows_path)
    for part, derive in (derived or {}).items():
        derive(appended).write.mode("errorifexists").parquet(f"{target.part(part)}/load={load}")
    batches = written.select("batch_id").where("batch_id IS NOT NULL").distinct().collect()  # one row for each hour
    target.commit(spark, load, [row.batch_id for row in batches])
    return load


def _unloaded(feed: DataFrame, target: LoadTarget, spark: SparkSession) -> DataFrame:
    return feed.join(target.loaded_batches(spark), "batch_id", "left_anti")


def load_sale_lines(
    spark: SparkSession,
    t: RetailTables,
    feed: DataFrame,
    target: LoadTarget,
    load: str | None = None,
    skip_loaded_batches: bool = True,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> str:
    """Append the sale lines of ``feed`` into ``target``; returns the load id.

    Batch loads skip hourly batches already committed; a stream, whose micro-batches may
    split an hourly batch, relies on its own epoch bookkeeping instead.
    """
    load = load or run_id()
    lines = _unloaded(feed, target, spark) if skip_loaded_batches else feed
    keys = target.stored_keys(spark)
    loaded = None if keys else target.rows(spark)

    def classify(arrived: DataFrame, small: bool) -> DataFrame:
        return classify_sale_lines(arrived, t, loaded, small, keys)

    return commit_load(spark, target, conform_sale_lines(lines), classify, "sale_id", SALE_ORDER, load, derived)


def load_claim_lines(
    spark: SparkSession,
    t: RetailTables,
    feed: DataFrame,
    target: LoadTarget,
    parents: "DataFrame | StoredKeys | None",
    load: str | None = None,
    skip_loaded_batches: bool = True,
    wait_for_sales: bool = False,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> str:
    """Append the claims of ``feed`` into ``target``; returns the load id."""
    load = load or run_id()
    lines = _unloaded(feed, target, spark) if skip_loaded_batches else feed
    keys = target.stored_keys(spark)
    loaded = None if keys else target.rows(spark)

    def classify(arrived: DataFrame, small: bool) -> DataFrame:
        return classify_claim_lines(arrived, t, loaded, parents, wait_for_sales, small, keys)

    return commit_load(spark, target, lines, classify, "claim_id", CLAIM_ORDER, load, derived)


def conform_sale_feed(
    spark: SparkSession,
    source: str,
    quarantine_table: str = "shopfloor.sale_feed_type_quarantine",
    quarantine_location: str | None = None,
) -> DataFrame:
    """Type every raw sale line; lines whose text does not convert go to a quarantine table."""
    typed = conform_sale_lines(read_sale_feed(spark, source))
    quarantine_location = quarantine_location or new_location(spark, "sale_feed_type_quarantine")
    rejected = typed.where(~F.col("accepted")).drop("accepted").withColumn("reason", F.lit("type"))
    replace_table(spark, rejected, quarantine_table, quarantine_location)
    # The feed stores arrival times without a zone; reported as Spark timestamps in the session zone.
    return typed.select(
        "batch_id",
        F.col("received_at").cast("timestamp").alias("received_at"),
        "sale_id",
        "sale_date",
        "store_id",
        "product_id",
        "quantity",
        "accepted",
    )


CONFORM_SALE_FEED_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(sale_date, '^\s+|\s+$', '', 'g') AS d, regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS q
  FROM sale_feed
), c AS (
  SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END AS td,
            CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS tq
  FROM t
)
SELECT batch_id, received_at, sale_id, td AS sale_date, store_id, product_id, tq AS quantity,
       NOT ((sale_date IS NOT NULL AND td IS NULL) OR (quantity IS NOT NULL AND tq IS NULL)) AS accepted
FROM c
"""


_TYPED_SALE_LINES_SQL = CONFORM_SALE_FEED_SQL.strip().rsplit("SELECT batch_id", 1)[0]

# Sale lines that pass every check and carry a new sale id, first arrival per id.
_NEW_SALES_CTE = (
    _TYPED_SALE_LINES_SQL
    + r""", v AS (
  SELECT * FROM c
  WHERE NOT ((sale_date IS NOT NULL AND td IS NULL) OR (quantity IS NOT NULL AND tq IS NULL))
    AND sale_id IS NOT NULL AND sale_id <> '' AND length(sale_id) <= 50
    AND (store_id IS NULL OR length(store_id) <= 5) AND (product_id IS NULL OR length(product_id) <= 10)
    AND (store_id IS NULL OR store_id IN (SELECT store_id FROM stores))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
    AND sale_id NOT IN (SELECT sale_id FROM store_sales)
), first_sale AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY received_at NULLS FIRST, batch_id NULLS FIRST,
         td NULLS FIRST, store_id NULLS FIRST, product_id NULLS FIRST, tq NULLS FIRST) AS rn
  FROM v
), new_sales AS (
  SELECT sale_id, td AS sale_date, store_id, product_id, tq AS quantity FROM first_sale WHERE rn = 1
)"""
)

INGEST_SALE_FEED_SQL = _NEW_SALES_CTE + " SELECT * FROM new_sales"


def _claims_sql(checked: bool) -> str:
    sale_check = "AND (sale_id IS NULL OR sale_id IN (SELECT sale_id FROM parents))" if checked else ""
    return (
        (_NEW_SALES_CTE + ", parents AS (SELECT sale_id FROM store_sales UNION ALL SELECT sale_id FROM new_sales)" if checked else "WITH unused AS (SELECT 1)")
        + f""", ok AS (
  SELECT * FROM claim_feed
  WHERE COALESCE(length(claim_id) <= 50, true) AND COALESCE(length(sale_id) <= 50, true)
    AND COALESCE(length(repair_status) <= 50, true)
    AND claim_id NOT IN (SELECT claim_id FROM warranty_claims)
    {sale_check}
), first_claim AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at NULLS FIRST, batch_id NULLS FIRST,
         claim_date NULLS FIRST, sale_id NULLS FIRST, repair_status NULLS FIRST) AS rn
  FROM ok
)
SELECT claim_id, claim_date, sale_id, repair_status FROM first_claim WHERE rn = 1"""
    )


APPEND_CLAIMS_CHECKED_SQL = _claims_sql(True)
APPEND_CLAIMS_UNCHECKED_SQL = _claims_sql(False)


def sale_target(spark: SparkSession, root: str | None = None) -> LoadTarget:
    return LoadTarget(root or new_location(spark, "sale_loads"), "sale")


def claim_target(spark: SparkSession, root: str | None = None) -> LoadTarget:
    return LoadTarget(root or new_location(spark, "claim_loads"), "claim")


def ingest_sale_feed(spark: SparkSession, source: str, target: LoadTarget | None = None) -> DataFrame:
    """Load the received sale lines into the sales table; returns the rows this load appended.

    ``target`` holds the appended rows, quarantine and loaded batch ids; by default a new
    one is created under the warehouse.
    """
    t = read_retail_tables(spark, source)
    target = target or sale_target(spark)
    load = load_sale_lines(spark, t, read_sale_feed(spark, source), target)
    return target.load_rows(spark, load)


def with_loads(
    spark: SparkSession, source: "str | RetailTables", sales: LoadTarget | None = None, claims: LoadTarget | None = None
) -> RetailTables:
    """The retail tables with all rows appended by committed loads, for any analysis to read.

    Nothing is copied: the export and the loads' files are read as one table.
    """
    t = as_tables(spark, source)
    return replace(
        t,
        sales=t.sales.unionByName(sales.rows(spark)) if sales else t.sales,
        claims=t.claims.unionByName(claims.rows(spark)) if claims else t.claims,
        claim_sales=None,
    )


def parent_sales(spark: SparkSession, t: RetailTables, sales: LoadTarget | None) -> "DataFrame | StoredKeys":
    """Sale ids a claim may refer to: the sales export plus sales appended to ``sales``."""
    if sales is not None and (keys := sales.stored_keys(spark)):
        return keys
    parents = t.sales.select("sale_id")
    if sales is not None:
        parents = parents.unionByName(sales.rows(spark).select("sale_id"))
    return parents


def append_claims_checked(
    spark: SparkSession, source: str, target: LoadTarget | None = None, sales: LoadTarget | None = None
) -> DataFrame:
    """Append received claims with key, length limits and the sale reference enforced.

    Parent sales include the sale lines loaded into ``sales``; when none is given, the
    sale feed is loaded first into a new sales target.
    """
    t = read_retail_tables(spark, source)
    if sales is None:
        sales = sale_target(spark)
        load_sale_lines(spark, t, read_sale_feed(spark, source), sales)
    target = target or claim_target(spark)
    load = load_claim_lines(spark, t, read_claim_feed(spark, source), target, parent_sales(spark, t, sales))
    return target.load_rows(spark, load)


def append_claims_unchecked(spark: SparkSession, source: str, target: LoadTarget | None = None) -> DataFrame:
    """Append received claims with the sale reference switched off (orphans accepted)."""
    t = read_retail_tables(spark, source)
    target = target or claim_target(spark)
    load = load_claim_lines(spark, t, read_claim_feed(spark, source), target, None)
    return target.load_rows(spark, load)


__all__ = [
    "load_retail_tables",
    "migrate_widen_columns",
    "conform_sale_feed",
    "ingest_sale_feed",
    "append_claims_checked",
    "append_claims_unchecked",
    "LoadTarget",
    "DeclarationViolation",
]
