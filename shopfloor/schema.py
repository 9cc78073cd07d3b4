"""Declared schema of the retail tables and landing feeds.

The store database declares every table with typed columns, string length limits,
one primary key and foreign keys between tables. Parquet cannot enforce any of these,
so the declarations live here and the audit and load jobs check them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: str | None = None
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default_factory=tuple)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}

    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def with_limits(self, **limits: int) -> "TableSpec":
        cols = tuple(
            Column(c.name, c.dtype, limits.get(c.name, c.max_length), c.required) for c in self.columns
        )
        return TableSpec(self.name, cols, self.key, self.foreign_keys)

    def with_required(self, *names: str) -> "TableSpec":
        cols = tuple(
            Column(c.name, c.dtype, c.max_length, c.required or c.name in names) for c in self.columns
        )
        return TableSpec(self.name, cols, self.key, self.foreign_keys)


S = T.StringType()

# Declared column types and varchar(n) limits of the store database, after its ALTERs.
STORES = TableSpec(
    "stores",
    (Column("store_id", S, 5, True), Column("store_name", S, 30), Column("city", S, 25), Column("country", S, 25)),
    key="store_id",
)
CATEGORIES = TableSpec(
    "categories",
    (Column("category_id", S, 10, True), Column("category_name", S, 20)),
    key="category_id",
)
PRODUCTS = TableSpec(
    "products",
    (
        Column("product_id", S, 10, True),
        Column("product_name", S, 40),
        Column("category_id", S, 10),
        Column("launch_date", T.DateType()),
        Column("price", T.DoubleType()),
    ),
    key="product_id",
    foreign_keys=(("category_id", "categories", "category_id"),),
)
STORE_SALES = TableSpec(
    "store_sales",
    (
        Column("sale_id", S, 50, True),
        Column("sale_date", T.DateType()),
        Column("store_id", S, 5),
        Column("product_id", S, 10),
        Column("quantity", T.IntegerType()),
    ),
    key="sale_id",
    foreign_keys=(("store_id", "stores", "store_id"), ("product_id", "products", "product_id")),
)
WARRANTY_CLAIMS = TableSpec(
    "warranty_claims",
    (
        Column("claim_id", S, 50, True),
        Column("claim_date", T.DateType()),
        Column("sale_id", S, 50),
        Column("repair_status", S, 50),
    ),
    key="claim_id",
    foreign_keys=(("sale_id", "store_sales", "sale_id"),),
)

RETAIL_TABLES: tuple[TableSpec, ...] = (STORES, CATEGORIES, PRODUCTS, STORE_SALES, WARRANTY_CLAIMS)
SPECS: dict[str, TableSpec] = {t.name: t for t in RETAIL_TABLES}

# Raw hourly landing feeds: sale lines arrive as untyped text, claims already typed.
SALE_FEED = TableSpec(
    "sale_feed",
    (
        Column("batch_id", T.LongType()),
        Column("received_at", T.TimestampNTZType()),
        Column("sale_id", S),
        Column("sale_date", S),
        Column("store_id", S),
        Column("product_id", S),
        Column("quantity", S),
    ),
)
CLAIM_FEED = TableSpec(
    "claim_feed",
    (
        Column("batch_id", T.LongType()),
        Column("received_at", T.TimestampNTZType()),
        Column("claim_id", S),
        Column("claim_date", T.DateType()),
        Column("sale_id", S),
        Column("repair_status", S),
    ),
)
FEEDS: dict[str, TableSpec] = {t.name: t for t in (SALE_FEED, CLAIM_FEED)}


def field_metadata(col: Column) -> dict:
    """Column metadata that records a declared length limit with the column."""
    if col.max_length is None:
        return {}
    return {"max_length": col.max_length, "comment": f"varchar({col.max_length})"}
