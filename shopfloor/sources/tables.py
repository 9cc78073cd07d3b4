"""The five retail tables, read from Parquet exports under their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schema import SPECS

# Largest dimension (in rows, and in approximate bytes) that is shipped to every
# executor for a broadcast join. Above either, joins fall back to shuffled sort-merge
# joins that AQE splits when skewed.
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Fixed per-value allowance added to string lengths when sizing a row.
VALUE_OVERHEAD_BYTES = 8

DIMENSIONS = ("stores", "categories", "products")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one export with its declared column names and types (no schema inference)."""
    spec = SPECS[name]
    return spark.read.schema(spec.schema).parquet(table_path(root, name)).select(*spec.column_names)


@dataclass
class RetailTables:
    """The five retail tables as DataFrames.

    ``dim(name)`` returns a dimension ready to join: marked for broadcast when its count
    and size prove it small, otherwise left for a shuffled join. A dimension is measured
    when an analysis first joins it.
    """

    stores: DataFrame
    categories: DataFrame
    products: DataFrame
    sales: DataFrame
    claims: DataFrame
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES
    # Optional: every (claim, sale) pair with equal sale_id, already joined and written
    # (see ``shopfloor.plans.warranty.with_claim_sales``); warranty analyses then read it
    # instead of joining the two fact tables again.
    claim_sales: DataFrame | None = None
    _fits: dict[str, bool] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        return {
            "stores": self.stores,
            "categories": self.categories,
            "products": self.products,
            "store_sales": self.sales,
            "warranty_claims": self.claims,
        }[name]

    def _measure(self, name: str) -> bool:
        if name not in self._fits:
            self._fits[name] = fits_broadcast(getattr(self, name), self.broadcast_max_rows, self.broadcast_max_bytes)
        return self._fits[name]

    def dim(self, name: str) -> DataFrame:
        df = getattr(self, name)
        return F.broadcast(df) if self._measure(name) else df

    def dim_is_broadcast(self, name: str) -> bool:
        return self._measure(name)


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` is small in rows and in bytes; every task sends one pair of sums."""
    n_rows, n_bytes = df.select(_row_bytes(df)).agg(F.count(F.lit(1)), F.sum("row_bytes")).first()
    return n_rows <= max_rows and (n_bytes or 0) <= max_bytes


def _row_bytes(df: DataFrame):
    """Approximate size of a row: string lengths plus a fixed allowance per value."""
    size = F.lit(VALUE_OVERHEAD_BYTES * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype == "string":
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return size.alias("row_bytes")


def read_retail_tables(
    spark: SparkSession,
    root: str,
    broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    broadcast_max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
) -> RetailTables:
    """Read the five exports found under ``root`` (``<root>/<table>.parquet``)."""
    return RetailTables(
        stores=read_table(spark, root, "stores"),
        categories=read_table(spark, root, "categories"),
        products=read_table(spark, root, "products"),
        sales=read_table(spark, root, "store_sales"),
        claims=read_table(spark, root, "warranty_claims"),
        broadcast_max_rows=broadcast_max_rows,
        broadcast_max_bytes=broadcast_max_bytes,
    )


def catalog_tables(
    spark: SparkSession, namespace: str = "retail", broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS
) -> RetailTables:
    """The five tables registered in ``namespace`` (as ``load_retail_tables`` writes them)."""

    def table(name: str) -> DataFrame:
        return spark.table(f"`{namespace}`.`{name}`").select(*SPECS[name].column_names)

    return RetailTables(
        stores=table("stores"),
        categories=table("categories"),
        products=table("products"),
        sales=table("store_sales"),
        claims=table("warranty_claims"),
        broadcast_max_rows=broadcast_max_rows,
    )


def as_tables(spark: SparkSession, source: "str | RetailTables") -> RetailTables:
    """Accept either a folder of exports or tables already in hand."""
    if isinstance(source, RetailTables):
        return source
    return read_retail_tables(spark, source)


def scan_retail_table(spark: SparkSession, source: "str | RetailTables", name: str = "store_sales") -> DataFrame:
    """Full scan of one retail table under its declared schema, rows exactly as stored."""
    if name not in SPECS:
        raise ValueError(f"unknown retail table {name!r}; expected one of {sorted(SPECS)}")
    if isinstance(source, RetailTables):
        return source.table(name)
    return read_table(spark, source, name)


SCAN_RETAIL_TABLE_SQL = """
SELECT sale_id, sale_date, store_id, product_id, quantity FROM store_sales
"""
