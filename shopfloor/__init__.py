"""shopfloor: retail sales and warranty analytics on Apache Spark.

The library works on five tables (stores, categories, products, store_sales and
warranty_claims) and two raw landing feeds (sale_feed, claim_feed). Every analysis is
a plain function that takes a SparkSession and a table source (a folder of Parquet
exports or a :class:`~shopfloor.sources.tables.RetailTables`) and returns a lazy
DataFrame built from Spark's own expressions, so Catalyst plans it and the same code
runs on a laptop or on a cluster.
"""

from shopfloor.sources.tables import RetailTables, read_retail_tables

__all__ = ["RetailTables", "read_retail_tables"]
