"""Run every business analysis with its defaults and keep each result as a table."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.plans import products, stores, trends, warranty
from shopfloor.sources.tables import RetailTables, as_tables
from shopfloor.storage import new_location, quote, replace_table, run_id

# The business questions of the retail report, in the order the report lists them.
BUSINESS_ANALYSES: dict[str, Callable[..., DataFrame]] = {
    "stores_per_country": stores.stores_per_country,
    "units_per_store": stores.units_per_store,
    "sales_in_period": trends.sales_in_period,
    "stores_without_claims": warranty.stores_without_claims,
    "claim_status_share": warranty.claim_status_share,
    "top_store_last_year": stores.top_store_last_year,
    "products_sold_last_year": products.products_sold_last_year,
    "avg_price_per_category": products.avg_price_per_category,
    "claims_in_year": warranty.claims_in_year,
    "best_weekday_per_store": stores.best_weekday_per_store,
    "least_sold_product": products.least_sold_product,
    "claims_within_days": warranty.claims_within_days,
    "claims_on_recent_launches": warranty.claims_on_recent_launches,
    "high_volume_months": trends.high_volume_months,
    "claims_per_category": warranty.claims_per_category,
    "claim_rate_per_country": warranty.claim_rate_per_country,
    "store_yearly_growth": trends.store_yearly_growth,
    "claims_per_price_band": warranty.claims_per_price_band,
    "top_store_by_status": warranty.top_store_by_status,
    "monthly_running_revenue": trends.monthly_running_revenue,
    "product_lifecycle_sales": products.product_lifecycle_sales,
    "claims_per_status": warranty.claims_per_status,
    "yearly_unit_growth": trends.yearly_unit_growth,
    "avg_price_per_category_name": products.avg_price_per_category_name,
}

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def business_report_batch(
    spark: SparkSession,
    source: "str | RetailTables",
    as_of: dt.date = DEFAULT_AS_OF,
    namespace: str = "report",
    folder: str | None = None,
) -> DataFrame:
    """Write each analysis as table ``<namespace>.<analysis>``; report each table's row count.

    A run writes all results under one new folder and re-points the tables at it, so a
    rerun replaces what the tables show.
    """
    base = f"{folder.rstrip('/')}/run-{run_id()}" if folder else new_location(spark, "business_report")
    # Claims meet sales once for the whole run; the warranty questions read the pairs.
    t = warranty.with_claim_sales(spark, as_tables(spark, source), f"{base}/_claim_sales")
    counts = []
    for name, analysis in BUSINESS_ANALYSES.items():
        kwargs = {"as_of": as_of} if "as_of" in inspect.signature(analysis).parameters else {}
        table = f"{namespace}.{name}"
        replace_table(spark, analysis(spark, t, **kwargs), table, f"{base}/{name}")
        counts.append(
            spark.table(quote(table)).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("analysis"), "n_rows")
        )
    return reduce(DataFrame.unionByName, counts)
