"""Data-quality audits over the five retail tables, against their declared schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.audits import foreign_key_audit, length_audit, not_null_audit, primary_key_audit
from shopfloor.operators.star import sales_at_grain
from shopfloor.plans.warranty import claim_sale_pairs
from shopfloor.schema import RETAIL_TABLES
from shopfloor.sources.tables import RetailTables, as_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def audit_string_lengths(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Longest value and over-limit rows for every length-limited column (15 rows)."""
    t = as_tables(spark, source)
    return _union([length_audit(t.table(spec.name), spec.name, spec.limits()) for spec in RETAIL_TABLES])


AUDIT_STRING_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, CAST(MAX(length({c})) AS INTEGER) AS max_length, "
    f"CAST(COUNT(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM {spec.name}"
    for spec in RETAIL_TABLES
    for c, n in spec.limits().items()
)


def audit_required_columns(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """NULL counts in the required (key) columns (5 rows)."""
    t = as_tables(spark, source)
    return _union([not_null_audit(t.table(spec.name), spec.name, spec.required()) for spec in RETAIL_TABLES])


AUDIT_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {spec.name}"
    for spec in RETAIL_TABLES
    for c in spec.required()
)


def audit_primary_keys(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Repeated and NULL primary-key values per table."""
    t = as_tables(spark, source)
    return _union([primary_key_audit(t.table(spec.name), spec.name, spec.key) for spec in RETAIL_TABLES])


AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, {spec.key} AS key_value, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {spec.name} "
    f"GROUP BY {spec.key} HAVING COUNT(*) > 1 OR {spec.key} IS NULL"
    for spec in RETAIL_TABLES
)


def audit_foreign_keys(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Child key values without an exactly equal parent, for the four declared references."""
    t = as_tables(spark, source)
    frames = []
    for spec in RETAIL_TABLES:
        for column, parent, parent_key in spec.foreign_keys:
            frames.append(foreign_key_audit(t.table(spec.name), spec.name, column, t.table(parent), parent_key))
    return _union(frames)


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS child_table, '{column}' AS child_column, c.{column} AS key_value, "
    f"CAST(COUNT(*) AS BIGINT) AS n_rows FROM {spec.name} c "
    f"WHERE c.{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column}) "
    f"GROUP BY c.{column}"
    for spec in RETAIL_TABLES
    for column, parent, parent_key in spec.foreign_keys
)


def date_order_audit(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Pairs out of business order: claims before their sale, sales before their product's launch."""
    t = as_tables(spark, source)
    early_claims = (
        claim_sale_pairs(t, ["claim_date"], ["sale_date"])
        .where(F.col("claim_date") < F.col("sale_date"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("claim_before_sale").alias("check_name"), "n_rows")
    )
    early_sales = (
        sales_at_grain(t, [F.col("sale_date")], {"products": (["launch_date"], "inner")})
        .where(F.col("sale_date") < F.col("launch_date"))
        .agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"))
        .select(F.lit("sale_before_launch").alias("check_name"), "n_rows")
    )
    return early_claims.unionByName(early_sales)


DATE_ORDER_AUDIT_SQL = """
SELECT 'claim_before_sale' AS check_name, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM warranty_claims w JOIN store_sales s ON w.sale_id = s.sale_id WHERE w.claim_date < s.sale_date
UNION ALL
SELECT 'sale_before_launch' AS check_name, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM store_sales s JOIN products p ON s.product_id = p.product_id WHERE s.sale_date < p.launch_date
"""
