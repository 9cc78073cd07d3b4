"""Primary and foreign keys for tables that are already loaded.

Parquet has no keys, so a key is a record beside the tables. It is added only when no row
breaks it, and from then on every append through ``append_rows`` is checked against it, until
it is dropped. Records and appended rows share one numbered list of versions: an append that
was checked before a key was added can't slip in after it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.audits import foreign_key_audit, primary_key_audit
from shopfloor.operators.joins import keys_present
from shopfloor.schema import RETAIL_TABLES, SPECS
from shopfloor.sources.tables import DEFAULT_BROADCAST_MAX_ROWS, RetailTables, as_tables, fits_broadcast
from shopfloor.storage import new_location, run_id
from shopfloor.versions import VersionLog


class KeyViolation(ValueError):
    """Rows to append break recorded keys; nothing was appended."""


@dataclass(frozen=True)
class Key:
    """A primary key, or with ``parent`` a reference to the key column of that table."""

    table: str
    column: str
    parent: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}"


DECLARED_KEYS = tuple(Key(spec.name, spec.key) for spec in RETAIL_TABLES) + tuple(
    Key(spec.name, column, parent) for spec in RETAIL_TABLES for column, parent, _ in spec.foreign_keys
)


@dataclass(frozen=True)
class KeyedTables:
    """A folder with the keys recorded for the retail tables and the rows appended under them."""

    root: str

    @property
    def log(self) -> VersionLog:
        return VersionLog(f"{self.root.rstrip('/')}/versions")

    def keys(self, spark: SparkSession) -> list[Key]:
        """Recorded keys, in the order in which they were added."""
        return [Key(**key) for key in self.log.latest(spark)[1].get("keys", [])]

    def drop_key(self, spark: SparkSession, table: str, column: str) -> None:
        """Forget a key; later appends ignore it. References to a dropped primary key stay recorded."""
        version, state = self.log.latest(spark)
        kept = [key for key in state.get("keys", []) if (key["table"], key["column"]) != (table, column)]
        if len(kept) == len(state.get("keys", [])):
            raise ValueError(f"no key is recorded for {table}.{column}")
        self.log.commit(spark, version + 1, state | {"keys": kept})

    def with_appends(self, spark: SparkSession, source: "str | RetailTables") -> RetailTables:
        """The retail tables with all rows appended here."""
        return _with_appends(spark, as_tables(spark, source), self.log.latest(spark)[1])


def _with_appends(spark: SparkSession, t: RetailTables, state: dict) -> RetailTables:
    fields = {"store_sales": "sales", "warranty_claims": "claims"}
    more = {}
    for name, paths in state.get("appended", {}).items():
        rows = spark.read.schema(SPECS[name].schema).parquet(*paths)
        more[fields.get(name, name)] = t.table(name).unionByName(rows)
    return replace(t, **more, _fits={}) if more else t


def count_violations(t: RetailTables, key: Key) -> int:
    """Rows that break ``key``: its value is NULL or repeated, or is missing in the parent table.

    Rows are counted for each value before anything is joined, so a hot value is one row.
    """
    if key.parent is None:
        bad = primary_key_audit(t.table(key.table), key.table, key.column)
    else:
        bad = foreign_key_audit(t.table(key.table), key.table, key.column, t.table(key.parent), SPECS[key.parent].key)
    return bad.agg(F.sum("n_rows")).first()[0] or 0


def add_table_keys(
    spark: SparkSession,
    source: "str | RetailTables",
    keyed: KeyedTables | None = None,
    keys: tuple[Key, ...] = DECLARED_KEYS,
) -> DataFrame:
    """Record each of ``keys`` that no existing row breaks; report all with their violations.

    A reference is added only if the parent's primary key is recorded too. ``keyed`` keeps the
    records, by default in a new folder; rows appended there count as existing rows.
    """
    keyed = keyed or KeyedTables(new_location(spark, "keyed_tables"))
    version, state = keyed.log.latest(spark)
    t = _with_appends(spark, as_tables(spark, source), state)
    recorded = {Key(**key) for key in state.get("keys", [])}
    added, report = [], []
    for key in sorted(keys, key=lambda key: key.parent is not None):
        n_violations = count_violations(t, key)
        parent_known = key.parent is None or Key(key.parent, SPECS[key.parent].key) in recorded
        fits = n_violations == 0 and parent_known
        if fits and key not in recorded:
            recorded.add(key)
            added.append(vars(key))
        kind = "primary" if key.parent is None else "foreign"
        report.append((key.table, key.column, kind, key.parent, n_violations, fits))
    if added:
        keyed.log.commit(spark, version + 1, state | {"keys": [*state.get("keys", []), *added]})
    return spark.createDataFrame(
        report,
        "table_name string, column_name string, key_kind string, parent_table string, n_violations bigint, added boolean",
    )


def _broken_by(rows: DataFrame, t: RetailTables, key: Key, small: bool) -> bool:
    """Whether ``rows``, to be appended, break ``key``."""
    if key.parent is None:
        if not primary_key_audit(rows, key.table, key.column).isEmpty():
            return True
        return not keys_present(t.table(key.table), rows, key.column, small=small).isEmpty()
    values = rows.where(F.col(key.column).isNotNull()).select(F.col(key.column).alias("value"))
    parents = t.table(key.parent).select(F.col(SPECS[key.parent].key).alias("value"))
    if key.parent == key.table:
        parents = parents.unionByName(rows.select(F.col(SPECS[key.parent].key).alias("value")))
    return not values.join(keys_present(parents, values, "value", small=small), "value", "left_anti").isEmpty()


def append_rows(
    spark: SparkSession, source: "str | RetailTables", keyed: KeyedTables, table: str, rows: DataFrame
) -> None:
    """Append ``rows`` to ``table`` if they break none of its recorded keys, or else raise ``KeyViolation``.

    The rows are written once and checked as written. They are part of the table only from the
    next version on, so a refused or interrupted append leaves it as it was.
    """
    version, state = keyed.log.latest(spark)
    t = _with_appends(spark, as_tables(spark, source), state)
    path = f"{keyed.root.rstrip('/')}/{table}/append-{run_id()}"
    rows.select(*SPECS[table].column_names).write.mode("errorifexists").parquet(path)
    written = spark.read.schema(SPECS[table].schema).parquet(path)
    small = fits_broadcast(written, DEFAULT_BROADCAST_MAX_ROWS)
    own = [key for key in (Key(**key) for key in state.get("keys", [])) if key.table == table]
    broken = [key.name for key in own if _broken_by(written, t, key, small)]
    if broken:
        raise KeyViolation(f"rows for {table} break the keys on {', '.join(broken)}; nothing appended")
    appended = state.get("appended", {})
    keyed.log.commit(spark, version + 1, state | {"appended": appended | {table: [*appended.get(table, []), path]}})
