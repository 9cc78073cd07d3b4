"""Denormalised facts for reporting tools, access-path reads, and the sales layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.numeric import revenue
from shopfloor.operators.layout import cluster_by
from shopfloor.plans.clustered import PRODUCT, STORE_DATE, ClusteredSales
from shopfloor.schema import STORE_SALES
from shopfloor.sources.tables import RetailTables, as_tables
from shopfloor.storage import new_location, replace_table

CLUSTER_COLUMNS = ("product_id", "store_id", "sale_date", "quantity")

# Parquet bloom filters on product_id let a product look-up skip row groups of the
# store-and-date layout, whose min/max statistics on product_id are not selective.
PRODUCT_BLOOM_FILTER = {"parquet.bloom.filter.enabled#product_id": "true"}


def build_sales_enriched(t: RetailTables) -> DataFrame:
    """Every sale row with store, product and category attributes and its revenue; no row dropped."""
    products = t.dim("products").select("product_id", "product_name", "category_id", "launch_date", "price")
    categories = t.dim("categories").select(
        F.col("category_id").alias("_category_id"), "category_name"
    )
    joined = (
        t.sales.join(t.dim("stores").select("store_id", "store_name", "country"), "store_id", "left")
        .join(products, "product_id", "left")
        .join(categories, F.col("category_id") == F.col("_category_id"), "left")
    )
    return joined.select(
        "sale_id",
        "sale_date",
        "store_id",
        "store_name",
        "country",
        "product_id",
        "product_name",
        "category_name",
        "launch_date",
        "price",
        "quantity",
        revenue(F.col("quantity"), F.col("price")).alias("revenue"),
    )


def sales_enriched(
    spark: SparkSession,
    source: "str | RetailTables",
    table_name: str = "shopfloor.sales_enriched",
    location: str | None = None,
) -> DataFrame:
    """Write the denormalised sales fact as a table and return it as read back."""
    t = as_tables(spark, source)
    location = location or new_location(spark, "sales_enriched")
    return replace_table(spark, build_sales_enriched(t), table_name, location)


SALES_ENRICHED_SQL = """
SELECT s.sale_id, s.sale_date, s.store_id, st.store_name, st.country, s.product_id, p.product_name, c.category_name,
       p.launch_date, p.price, s.quantity, s.quantity * p.price AS revenue
FROM store_sales s LEFT JOIN stores st ON s.store_id = st.store_id
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
"""


def build_claims_enriched(t: RetailTables) -> DataFrame:
    """Every claim with its sale, store and product attributes and days from sale to claim."""
    sales = t.sales.select("sale_id", "sale_date", "store_id", "product_id", "quantity")
    joined = (
        t.claims.join(sales, "sale_id", "left")
        .join(t.dim("stores").select("store_id", "country"), "store_id", "left")
        .join(t.dim("products").select("product_id", "product_name", "price"), "product_id", "left")
    )
    return joined.select(
        "claim_id",
        "claim_date",
        "repair_status",
        "sale_id",
        "sale_date",
        "store_id",
        "country",
        "product_id",
        "product_name",
        "price",
        "quantity",
        F.datediff(F.col("claim_date"), F.col("sale_date")).alias("days_to_claim"),
    )


def claims_enriched(
    spark: SparkSession,
    source: "str | RetailTables",
    table_name: str = "shopfloor.claims_enriched",
    location: str | None = None,
) -> DataFrame:
    """Write the denormalised claims fact as a table and return it as read back."""
    t = as_tables(spark, source)
    location = location or new_location(spark, "claims_enriched")
    return replace_table(spark, build_claims_enriched(t), table_name, location)


CLAIMS_ENRICHED_SQL = """
SELECT w.claim_id, w.claim_date, w.repair_status, w.sale_id, s.sale_date, s.store_id, st.country, s.product_id,
       p.product_name, p.price, s.quantity, CAST(date_diff('day', s.sale_date, w.claim_date) AS INTEGER) AS days_to_claim
FROM warranty_claims w LEFT JOIN store_sales s ON w.sale_id = s.sale_id
LEFT JOIN stores st ON s.store_id = st.store_id
LEFT JOIN products p ON s.product_id = p.product_id
"""


def read_store_date_range(
    spark: SparkSession,
    source: "str | RetailTables | ClusteredSales",
    store: str = "ST001",
    start: dt.date = dt.date(2024, 1, 1),
    end: dt.date = dt.date(2024, 7, 1),
) -> DataFrame:
    """One store's sales with ``start <= sale_date < end``; both tests reach the Parquet scan.

    Of clustered sales, only the slices for that store and time are opened.
    """
    if isinstance(source, ClusteredSales):
        sales = source.read(spark, STORE_DATE, (store, start), (store, end))
    else:
        sales = as_tables(spark, source).sales
    return sales.where(
        (F.col("store_id") == F.lit(store)) & (F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end))
    )


READ_STORE_DATE_RANGE_SQL = """
SELECT * FROM store_sales
WHERE store_id = 'ST001' AND sale_date >= DATE '2024-01-01' AND sale_date < DATE '2024-07-01'
"""


def read_product_sales(
    spark: SparkSession, source: "str | RetailTables | ClusteredSales", product: str = "PR-00001"
) -> DataFrame:
    """All sales of one product, compared exactly; of clustered sales, only its slices are opened."""
    if isinstance(source, ClusteredSales):
        sales = source.read(spark, PRODUCT, (product,), (product,))
    else:
        sales = as_tables(spark, source).sales
    return sales.where(F.col("product_id") == F.lit(product))


READ_PRODUCT_SALES_SQL = """
SELECT * FROM store_sales WHERE product_id = 'PR-00001'
"""


def _read_back(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(STORE_SALES.schema).parquet(location).select(*STORE_SALES.column_names)


def cluster_sales_by_column(
    spark: SparkSession, source: "str | RetailTables", column: str = "sale_date", location: str | None = None
) -> DataFrame:
    """Copy the sales table sorted by one column, in files of non-overlapping ranges; return it read back."""
    if column not in CLUSTER_COLUMNS:
        raise ValueError(f"column must be one of {CLUSTER_COLUMNS}, not {column!r}")
    t = as_tables(spark, source)
    location = location or new_location(spark, f"sales_by_{column}")
    writer = cluster_by(t.sales, column).write.mode("errorifexists")
    if column != "product_id":
        writer = writer.options(**PRODUCT_BLOOM_FILTER)
    writer.parquet(location)
    return _read_back(spark, location)


CLUSTER_SALES_BY_COLUMN_SQL = """
SELECT sale_id, sale_date, store_id, product_id, quantity FROM store_sales
"""


def cluster_sales_by_store_date(
    spark: SparkSession,
    source: "str | RetailTables",
    table_name: str = "shopfloor.sales_by_store_date",
    location: str | None = None,
) -> DataFrame:
    """Copy the sales table as a new table laid out by store, then date; return it read back."""
    t = as_tables(spark, source)
    location = location or new_location(spark, "sales_by_store_date")
    replace_table(
        spark, cluster_by(t.sales, "store_id", "sale_date"), table_name, location, options=PRODUCT_BLOOM_FILTER
    )
    return _read_back(spark, location)


CLUSTER_SALES_BY_STORE_DATE_SQL = CLUSTER_SALES_BY_COLUMN_SQL
