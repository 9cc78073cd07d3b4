"""Sorted copies of the sales table that loads keep current and selective reads use.

A copy is a list of slices: files of sorted rows whose ranges follow each other. The list,
with the first and last key of each slice, is small and stored in numbered versions. A read
opens only slices that may hold its rows. A load rewrites only slices that its rows fall
into, and writes them anew beside the old ones, so readers of the older version go on
undisturbed. A slice takes in new rows as a whole until its room is used up; only then is it
cut anew, which takes further passes over its rows. A value with very many rows spreads over
several slices, in order of sale ids.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans.loads import LoadTarget, load_sale_lines, sale_target
from shopfloor.schema import STORE_SALES
from shopfloor.sources.feeds import read_sale_feed
from shopfloor.sources.tables import read_retail_tables
from shopfloor.storage import new_location, run_id
from shopfloor.versions import VersionLog

STORE_DATE, PRODUCT = "store_date", "product"
# The sale id comes last, so that rows with one value of the other columns can be split.
COPIES = {STORE_DATE: ("store_id", "sale_date", "sale_id"), PRODUCT: ("product_id", "sale_date", "sale_id")}
# A slice has room for a tenth of its rows, so that the task that writes it stays about as large.
ROOM = 10


_SALES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORE_SALES.schema)


def _key(values) -> list[list]:
    """Values in the order in which Spark sorts them: NULL first."""
    return [[value is not None, "" if value is None else str(value)] for value in values]


def _write_sorted(spread: DataFrame, columns: tuple[str, ...], path: str) -> None:
    """Write a file for each partition and old slice of ``spread``, in folders named after both."""
    parts = spread.withColumn("part", F.spark_partition_id()).sortWithinPartitions("slice", "part", *columns)
    parts.write.mode("errorifexists").partitionBy("slice", "part").parquet(path)


def _write_slices(rows: DataFrame, columns: tuple[str, ...], home: str, n_slices: int | None = None) -> list[dict]:
    """Write ``rows`` (with ``slice``, the old slice they belong to) sorted; describe the new slices.

    No new slice holds rows of two old ones, so the order of slices stays as it is. Without
    ``n_slices``, Spark's advisory partition size decides how many there are.
    """
    run = run_id()
    order = ["slice", *columns]
    spread = rows.repartitionByRange(n_slices, *order) if n_slices else rows.repartitionByRange(*order)
    _write_sorted(spread, columns, f"{home}/{run}")
    written = rows.sparkSession.read.schema(f"{_SALES}, slice int, part int").parquet(f"{home}/{run}")
    # One row for each slice written.
    return [
        {
            "path": f"{run}/slice={row.slice}/part={row.part}",
            "low": _key(row.low),
            "high": _key(row.high),
            "room": row.n_rows // ROOM,
        }
        for row in _extents(written.groupBy("slice", "part"), columns).collect()
    ]


def _extents(groups: GroupedData, columns: tuple[str, ...]) -> DataFrame:
    """First and last key and number of rows of each group."""
    key = F.struct(*columns)
    return groups.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.count(F.lit(1)).alias("n_rows"))


def _extend_slices(rows: DataFrame, columns: tuple[str, ...], home: str, slices: list[dict], added: list[Row]) -> list[dict]:
    """Write each old slice in ``rows`` as one new slice; describe them from the old ones and what was ``added``."""
    run = run_id()
    _write_sorted(rows.repartitionById(len(slices), F.col("slice")), columns, f"{home}/{run}")
    return [
        {
            "path": f"{run}/slice={new.slice}/part={new.slice}",
            "low": min(slices[new.slice]["low"], _key(new.low)),
            "high": max(slices[new.slice]["high"], _key(new.high)),
            "room": slices[new.slice]["room"] - new.n_rows,
        }
        for new in added
    ]


def _placed(rows: DataFrame, columns: tuple[str, ...], slices: list[dict]) -> DataFrame:
    """New ``rows`` with the number of the slice whose range each belongs to."""
    # Plain texts compare faster than the lists of a key: a mark before each value puts it after NULL.
    lows = [tuple("\x01" + value if known else "" for known, value in part["low"]) for part in slices]

    def marked(column: pa.Array) -> list[str]:
        return pc.fill_null(pc.binary_join_element_wise("\x01", column.cast(pa.string()), ""), "").to_pylist()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(*(marked(batch.column(name)) for name in columns))
            found = [max(0, bisect_right(lows, key) - 1) for key in keys]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], [*batch.schema.names, "slice"])

    return rows.select(*STORE_SALES.column_names).mapInArrow(place, f"{_SALES}, slice int")


@dataclass(frozen=True)
class ClusteredSales:
    """The copies under one folder; each version lists the slices of both and the loads they hold."""

    root: str

    @property
    def log(self) -> VersionLog:
        return VersionLog(self._home("versions"))

    def _home(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def slices(self, spark: SparkSession, copy: str, low: tuple = (), high: tuple = ()) -> list[dict]:
        """Slices that may hold keys from ``low`` to ``high``, given as the first columns of the copy."""
        least, most = _key(low), _key(high)
        return [
            part
            for part in self.log.latest(spark)[1]["copies"][copy]
            if part["high"][: len(least)] >= least and part["low"][: len(most)] <= most
        ]

    def read(self, spark: SparkSession, copy: str, low: tuple = (), high: tuple = ()) -> DataFrame:
        """All sales between two keys, with others of the same slices; without keys, the whole copy."""
        return self._read(spark, copy, self.slices(spark, copy, low, high)).select(*STORE_SALES.column_names)

    def _read(self, spark: SparkSession, copy: str, slices: list[dict]) -> DataFrame:
        if not slices:
            return spark.createDataFrame([], STORE_SALES.schema)
        return spark.read.schema(STORE_SALES.schema).parquet(*(f"{self._home(copy)}/{part['path']}" for part in slices))

    def build(self, spark: SparkSession, sales: DataFrame, n_slices: int | None = None) -> None:
        """Write both copies of ``sales`` anew."""
        version, _ = self.log.latest(spark)
        rows = sales.select(*STORE_SALES.column_names, F.lit(0).alias("slice"))
        copies = {}
        for copy, columns in COPIES.items():
            copies[copy] = _in_order(_write_slices(rows, columns, self._home(copy), n_slices))
        self.log.commit(spark, version + 1, {"copies": copies, "loads": []})

    def refresh(self, spark: SparkSession, target: LoadTarget) -> int:
        """Merge loads of ``target`` that the copies lack; returns how many there were.

        Only slices that new rows fall into are read and rewritten.
        """
        version, state = self.log.latest(spark)
        held = set(state["loads"])
        new = [load for load in target.loads(spark) if load not in held]
        if not new:
            return 0
        copies = {
            copy: self._merge(spark, copy, state["copies"][copy], target.rows(spark, new)) for copy in COPIES
        }
        self.log.commit(spark, version + 1, {"copies": copies, "loads": [*state["loads"], *new]})
        return len(new)

    def _numbered(self, spark: SparkSession, copy: str, paths: dict[int, str]) -> DataFrame:
        """Rows of the slices in ``paths``, each with the number of its slice.

        The names of a slice's folders are read as numbers, once for each file; taking them from
        the path of every row costs more than sorting the rows.
        """
        runs: dict[str, list[tuple[int, int, int]]] = {}
        for number, path in sorted(paths.items()):
            run, *folders = path.split("/")
            runs.setdefault(run, []).append((*(int(folder.split("=")[1]) for folder in folders), number))
        found = []
        for run, places in runs.items():
            home = f"{self._home(copy)}/{run}"
            # One row for each slice that is rewritten.
            numbers = spark.createDataFrame(places, "slice int, part int, number int")
            rows = spark.read.schema(f"{_SALES}, slice int, part int").option("basePath", home).parquet(
                *(f"{home}/slice={old}/part={part}" for old, part, _ in places)
            )
            found.append(rows.join(F.broadcast(numbers), ["slice", "part"]))
        return reduce(DataFrame.unionByName, found).select(*STORE_SALES.column_names, F.col("number").alias("slice"))

    def _merge(self, spark: SparkSession, copy: str, slices: list[dict], rows: DataFrame) -> list[dict]:
        columns, home = COPIES[copy], self._home(copy)
        rows = _placed(rows, columns, slices)
        # One row for each slice that new rows fall into.
        added = _extents(rows.groupBy("slice"), columns).collect()
        if not slices:
            return _in_order(_write_slices(rows, columns, home)) if added else slices
        # Slices written before room was noted have none.
        fitting = [new for new in added if new.n_rows <= slices[new.slice].get("room", 0)]
        full = [new for new in added if new.n_rows > slices[new.slice].get("room", 0)]

        def merged(touched: list[Row]) -> DataFrame:
            numbers = [new.slice for new in touched]
            old = self._numbered(spark, copy, {i: slices[i]["path"] for i in numbers})
            return rows.where(F.col("slice").isin(numbers)).unionByName(old)

        touched = {new.slice for new in added}
        result = [part for i, part in enumerate(slices) if i not in touched]
        if fitting:
            result += _extend_slices(merged(fitting), columns, home, slices, fitting)
        if full:
            result += _write_slices(merged(full), columns, home)
        return _in_order(result)


def _in_order(slices: list[dict]) -> list[dict]:
    return sorted(slices, key=lambda part: part["low"])


def refresh_clustered_sales(
    spark: SparkSession, source: str, clustered: ClusteredSales | None = None, target: LoadTarget | None = None
) -> DataFrame:
    """Load new sale lines and merge them into the clustered copies; returns the copy by store and date.

    ``clustered`` holds the copies and ``target`` the loads from run to run. Copies that don't
    exist yet are made from the sales export first. A run without new lines changes nothing.
    """
    t = read_retail_tables(spark, source)
    clustered = clustered or ClusteredSales(new_location(spark, "clustered_sales"))
    target = target or sale_target(spark)
    if not clustered.log.latest(spark)[0]:
        clustered.build(spark, t.sales)
    load_sale_lines(spark, t, read_sale_feed(spark, source), target)
    clustered.refresh(spark, target)
    return clustered.read(spark, STORE_DATE)
