"""Warranty analyses: claim counts, rates, bands, delays and the stores behind them.

Claims meet sales on ``sale_id``, a join of two fact tables that Spark runs as a
shuffled sort-merge join (AQE splits any skewed partition). Only the columns each
analysis needs cross the shuffle, and claim counts are then summed to the product or
store grain before a dimension is joined.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.dates import in_year, since
from shopfloor.functions.numeric import half_up_ratio, half_up_sql
from shopfloor.operators.ranking import top_one
from shopfloor.sources.tables import RetailTables, as_tables

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Price bands of the claim analysis, inclusive at both ends; prices in the gaps
# (below 1, between 1000 and 1001, above 2000 up to 2001) or NULL form a NULL band.
PRICE_BANDS = ((1, 1000, "low-price"), (1001, 2000, "medium-price"))
HIGH_BAND_ABOVE = 2001
HIGH_BAND = "high-price"


CLAIM_COLUMNS = ["claim_id", "claim_date", "repair_status"]
SALE_COLUMNS = ["sale_date", "store_id", "product_id", "quantity"]


def claim_sale_pairs(
    t: RetailTables,
    claim_cols: list[str],
    sale_cols: list[str],
    claim_filter: Column | None = None,
    sale_filter: Column | None = None,
    sale_keys: DataFrame | None = None,
) -> DataFrame:
    """Every (claim, sale) pair with equal ``sale_id``; a claim on a repeated sale id pairs twice.

    Filters are applied to each side before the join, and ``sale_keys`` (one column of a
    sale attribute, such as a set of product ids) keeps only sales whose value is in it,
    so the shuffled join moves fewer rows. When the tables carry written pairs
    (``t.claim_sales``) those are read instead of joining the two fact tables.
    """
    if t.claim_sales is not None:
        pairs = t.claim_sales
        for cond in (claim_filter, sale_filter):
            if cond is not None:
                pairs = pairs.where(cond)
        if sale_keys is not None:
            pairs = pairs.join(sale_keys, sale_keys.columns, "left_semi")
        return pairs.select("sale_id", *[c for c in claim_cols + sale_cols if c != "sale_id"])
    claims = t.claims if claim_filter is None else t.claims.where(claim_filter)
    sales = t.sales if sale_filter is None else t.sales.where(sale_filter)
    if sale_keys is not None:
        sales = sales.join(sale_keys, sale_keys.columns, "left_semi")
    claims = claims.select("sale_id", *[c for c in claim_cols if c != "sale_id"])
    return claims.join(sales.select("sale_id", *[c for c in sale_cols if c != "sale_id"]), "sale_id")


def with_claim_sales(spark: SparkSession, t: RetailTables, location: str) -> RetailTables:
    """Join claims to sales once, write the pairs to ``location``, and return tables using them.

    A run of several warranty analyses then shuffles the two fact tables once instead of
    once per analysis; the written pairs also cut the lineage of what follows.
    """
    claim_sale_pairs(t, CLAIM_COLUMNS, SALE_COLUMNS).write.mode("errorifexists").parquet(location)
    return replace(t, claim_sales=spark.read.parquet(location), _fits=t._fits)


def _claimed_store_ids(t: RetailTables) -> DataFrame:
    return claim_sale_pairs(t, [], ["store_id"]).select("store_id").distinct()


def stores_without_claims(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Stores none of whose sales has a warranty claim, stores without sales included."""
    t = as_tables(spark, source)
    return t.stores.join(_claimed_store_ids(t), "store_id", "left_anti").select("store_id", "store_name", "city", "country")


def stores_without_claims_count(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """How many stores have no claimed sale."""
    return stores_without_claims(spark, source).agg(F.count(F.lit(1)).alias("n_stores"))


STORES_WITHOUT_CLAIMS_COUNT_SQL = """
SELECT COUNT(*) AS n_stores FROM stores
WHERE NOT EXISTS (
  SELECT 1 FROM store_sales JOIN warranty_claims USING (sale_id) WHERE store_sales.store_id = stores.store_id
)
"""


def claim_status_share(spark: SparkSession, source: "str | RetailTables", status: str = "Warranty Void") -> DataFrame:
    """Percentage of claims in ``status`` over claims that carry a claim date (one pass)."""
    t = as_tables(spark, source)
    return t.claims.agg(
        half_up_ratio(F.count_if(F.col("repair_status") == F.lit(status)), F.count("claim_date")).alias("warranty_void")
    )


CLAIM_STATUS_SHARE_SQL = f"""
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE repair_status = 'Warranty Void') AS n, COUNT(claim_date) AS d FROM warranty_claims
)
SELECT {half_up_sql("n", "d")} AS warranty_void FROM c
"""


def claims_in_year(spark: SparkSession, source: "str | RetailTables", year: int = 2020) -> DataFrame:
    """Claims dated in one calendar year, orphans and repeats included."""
    t = as_tables(spark, source)
    return t.claims.where(in_year(F.col("claim_date"), year)).agg(F.count(F.lit(1)).alias("claimed"))


CLAIMS_IN_YEAR_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS claimed FROM warranty_claims WHERE year(claim_date) = 2020
"""


def _days_to_claim() -> Column:
    return F.datediff(F.col("claim_date"), F.col("sale_date"))


def claims_within_days(spark: SparkSession, source: "str | RetailTables", days: int = 180) -> DataFrame:
    """(claim, sale) pairs at most ``days`` after the sale; claims dated before the sale count too."""
    t = as_tables(spark, source)
    pairs = claim_sale_pairs(t, ["claim_date"], ["sale_date"])
    return pairs.where(_days_to_claim() <= days).agg(F.count(F.lit(1)).alias("claims_filed"))


CLAIMS_WITHIN_DAYS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS claims_filed
FROM warranty_claims w JOIN store_sales s ON w.sale_id = s.sale_id
WHERE date_diff('day', s.sale_date, w.claim_date) <= 180
"""


def claims_within_days_after_sale(spark: SparkSession, source: "str | RetailTables", days: int = 180) -> DataFrame:
    """(claim, sale) pairs filed from the sale day up to ``days`` after it, both ends included."""
    t = as_tables(spark, source)
    pairs = claim_sale_pairs(t, ["claim_date"], ["sale_date"])
    return pairs.where(_days_to_claim().between(0, days)).agg(F.count(F.lit(1)).alias("claims_filed"))


CLAIMS_WITHIN_DAYS_AFTER_SALE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS claims_filed
FROM warranty_claims w JOIN store_sales s ON w.sale_id = s.sale_id
WHERE date_diff('day', s.sale_date, w.claim_date) BETWEEN 0 AND 180
"""


def claims_on_recent_launches(
    spark: SparkSession, source: "str | RetailTables", as_of: dt.date = DEFAULT_AS_OF, years: int = 2
) -> DataFrame:
    """Claims per product name, for products launched in the look-back window."""
    t = as_tables(spark, source)
    recent = t.dim("products").where(since(F.col("launch_date"), as_of, years)).select("product_id", "product_name")
    per_product = (
        claim_sale_pairs(t, ["claim_id"], ["product_id"], sale_keys=recent.select("product_id"))
        .groupBy("product_id")
        .agg(F.count("claim_id").alias("claims"))
    )
    return per_product.join(recent, "product_id").groupBy("product_name").agg(F.sum("claims").alias("claims")).select(
        "claims", "product_name"
    )


def _claims_per_category_name(t: RetailTables, as_of: dt.date, years: int) -> DataFrame:
    per_product = (
        claim_sale_pairs(t, [], ["product_id"], claim_filter=since(F.col("claim_date"), as_of, years))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_product.join(t.dim("products").select("product_id", "category_id"), "product_id").join(
        t.dim("categories").select("category_id", "category_name"), "category_id"
    )
    return joined.groupBy("category_name").agg(F.sum("n").alias("claims")).select("claims", "category_name")


def claims_per_category(
    spark: SparkSession, source: "str | RetailTables", as_of: dt.date = DEFAULT_AS_OF, years: int = 2
) -> DataFrame:
    """Claims filed in the look-back (no upper bound) per category name."""
    return _claims_per_category_name(as_tables(spark, source), as_of, years)


def top_category_by_claims(
    spark: SparkSession, source: "str | RetailTables", as_of: dt.date = DEFAULT_AS_OF, years: int = 2
) -> DataFrame:
    """The category name(s) with the most claims filed in the look-back, ties kept."""
    per_name = _claims_per_category_name(as_tables(spark, source), as_of, years)
    # One row per category name: the unpartitioned window is dimension-sized.
    best = per_name.withColumn("_top", F.max("claims").over(Window.partitionBy()))
    return best.where(F.col("claims") == F.col("_top")).select("claims", "category_name")


TOP_CATEGORY_BY_CLAIMS_SQL = """
WITH filed AS (
  SELECT COUNT(*) AS claims, category_name
  FROM warranty_claims JOIN store_sales USING (sale_id) JOIN products USING (product_id) JOIN categories USING (category_id)
  WHERE claim_date > DATE '2023-01-01' GROUP BY category_name
)
SELECT claims, category_name FROM filed WHERE claims = (SELECT MAX(claims) FROM filed)
"""


def claim_rate_per_country(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Claims per hundred units over claimed sales, per country (a sale's units count once per claim)."""
    t = as_tables(spark, source)
    per_store = (
        claim_sale_pairs(t, [], ["store_id", "quantity"])
        .groupBy("store_id")
        .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n"))
    )
    per_country = (
        per_store.join(t.dim("stores").select("store_id", "country"), "store_id")
        .groupBy("country")
        .agg(F.sum("units").alias("total_sales"), F.sum("n").alias("total_claims"))
    )
    # A rate without units is 0; one too large for its type stays NULL.
    no_units = F.coalesce(F.col("total_sales") == 0, F.lit(True))
    rate = half_up_ratio(F.col("total_claims"), F.col("total_sales"))
    per = F.when(no_units, F.lit(0).cast("decimal(10,2)")).otherwise(rate)
    return per_country.select("total_sales", "total_claims", "country", per.alias("per")).orderBy(F.desc("per"))


def claim_probability_per_country(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Percentage of sale rows per country that received at least one claim."""
    t = as_tables(spark, source)
    claimed_ids = t.claims.where(F.col("sale_id").isNotNull()).select("sale_id").distinct().withColumn("_claimed", F.lit(1))
    flagged = t.sales.select("sale_id", "store_id").join(claimed_ids, "sale_id", "left")
    per_store = flagged.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_sales"), F.count("_claimed").alias("n_claimed")
    )
    per_country = (
        per_store.join(t.dim("stores").select("store_id", "country"), "store_id")
        .groupBy("country")
        .agg(F.sum("n_sales").alias("n_sales"), F.sum("n_claimed").alias("n_claimed"))
    )
    return per_country.select(
        "country", "n_sales", "n_claimed", half_up_ratio(F.col("n_claimed"), F.col("n_sales")).alias("per")
    ).orderBy(F.desc_nulls_last("per"))


CLAIM_PROBABILITY_PER_COUNTRY_SQL = f"""
WITH c AS (
  SELECT st.country, COUNT(*) AS n_sales,
         COUNT(*) FILTER (WHERE s.sale_id IN (SELECT sale_id FROM warranty_claims WHERE sale_id IS NOT NULL)) AS n_claimed
  FROM store_sales s JOIN stores st ON s.store_id = st.store_id
  GROUP BY st.country
)
SELECT country, CAST(n_sales AS BIGINT) AS n_sales, CAST(n_claimed AS BIGINT) AS n_claimed,
       {half_up_sql("n_claimed", "n_sales")} AS per
FROM c ORDER BY per DESC NULLS LAST
"""


def price_band(price: Column) -> Column:
    band = None
    for lo, hi, label in PRICE_BANDS:
        band = (F.when if band is None else band.when)(price.between(lo, hi), F.lit(label))
    return band.when(price > HIGH_BAND_ABOVE, F.lit(HIGH_BAND))


def _recent_claims_per_product(t: RetailTables, as_of: dt.date, years: int) -> DataFrame:
    return (
        claim_sale_pairs(t, [], ["product_id"], sale_filter=since(F.col("sale_date"), as_of, years))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("claims"))
    )


def claims_per_price_band(
    spark: SparkSession, source: "str | RetailTables", as_of: dt.date = DEFAULT_AS_OF, years: int = 5
) -> DataFrame:
    """Claims on sales made in the look-back, per product price band (gaps form a NULL band)."""
    t = as_tables(spark, source)
    priced = _recent_claims_per_product(t, as_of, years).join(t.dim("products").select("product_id", "price"), "product_id")
    return priced.groupBy(price_band(F.col("price")).alias("price_range")).agg(F.sum("claims").alias("claims")).select(
        "claims", "price_range"
    )


def price_claim_correlation(
    spark: SparkSession, source: "str | RetailTables", as_of: dt.date = DEFAULT_AS_OF, years: int = 5
) -> DataFrame:
    """Population Pearson correlation of list price and claims on recent sales, over priced products."""
    t = as_tables(spark, source)
    claims = _recent_claims_per_product(t, as_of, years)
    products = t.products.where(F.col("price").isNotNull()).select("product_id", "price")
    per_product = products.join(claims, "product_id", "left").select(
        "price", F.coalesce(F.col("claims"), F.lit(0)).cast("double").alias("claims")
    )
    spread = F.stddev_pop("price") * F.stddev_pop("claims")
    stats = per_product.agg(
        F.count(F.lit(1)).alias("n_products"), F.try_divide(F.covar_pop("price", "claims"), spread).alias("r")
    )
    return stats.select("n_products", F.when(F.col("n_products") >= 2, F.col("r")).alias("r"))


PRICE_CLAIM_CORRELATION_SQL = """
WITH c AS (
  SELECT s.product_id, COUNT(*) AS claims
  FROM warranty_claims w JOIN store_sales s ON w.sale_id = s.sale_id
  WHERE s.sale_date > DATE '2020-01-01' GROUP BY s.product_id
), p AS (
  SELECT p.price, CAST(COALESCE(c.claims, 0) AS DOUBLE) AS claims
  FROM products p LEFT JOIN c ON p.product_id = c.product_id WHERE p.price IS NOT NULL
)
SELECT CAST(COUNT(*) AS BIGINT) AS n_products,
       CASE WHEN COUNT(*) >= 2 THEN covar_pop(price, claims) / NULLIF(stddev_pop(price) * stddev_pop(claims), 0) END AS r
FROM p
"""


def _store_status_counts(t: RetailTables, status: str) -> DataFrame:
    per_store = (
        claim_sale_pairs(t, ["repair_status"], ["store_id"])
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.count_if(F.col("repair_status") == F.lit(status)).alias("n_status"),
        )
    )
    return per_store.join(t.dim("stores").select("store_id"), "store_id", "left_semi").where(F.col("n_status") > 0)


def top_store_by_status(spark: SparkSession, source: "str | RetailTables", status: str = "Paid Repaired") -> DataFrame:
    """The store with the highest share of claims in ``status``, as a fraction rounded before ranking."""
    t = as_tables(spark, source)
    counts = _store_status_counts(t, status).select(
        "store_id",
        "total_claims",
        F.col("n_status").alias("claims_PR"),
        half_up_ratio(F.col("n_status"), F.col("total_claims"), factor=1).alias("per_claims"),
    )
    return top_one(counts, F.desc("per_claims"), F.asc("store_id"))


TOP_STORE_BY_STATUS_SQL = f"""
WITH c AS (
  SELECT st.store_id, COUNT(*) AS total_claims, COUNT(*) FILTER (WHERE w.repair_status = 'Paid Repaired') AS claims_PR
  FROM stores st JOIN store_sales s ON st.store_id = s.store_id JOIN warranty_claims w ON s.sale_id = w.sale_id
  GROUP BY st.store_id
)
SELECT store_id, CAST(total_claims AS BIGINT) AS total_claims, CAST(claims_PR AS BIGINT) AS claims_PR,
       {half_up_sql("claims_PR", "total_claims", factor=1)} AS per_claims
FROM c WHERE claims_PR > 0
ORDER BY per_claims DESC, store_id LIMIT 1
"""


def top_store_by_status_percent(
    spark: SparkSession, source: "str | RetailTables", status: str = "Paid Repaired"
) -> DataFrame:
    """The store with the highest unrounded share of claims in ``status``, as a percentage."""
    t = as_tables(spark, source)
    counts = _store_status_counts(t, status).select(
        "store_id",
        "total_claims",
        F.col("n_status").alias("claims_status"),
        (F.lit(100.0) * F.col("n_status") / F.col("total_claims")).alias("pct"),
    )
    return top_one(counts, F.desc("pct"), F.asc("store_id"))


TOP_STORE_BY_STATUS_PERCENT_SQL = """
WITH c AS (
  SELECT st.store_id, COUNT(*) AS total_claims, COUNT(*) FILTER (WHERE w.repair_status = 'Paid Repaired') AS claims_status
  FROM stores st JOIN store_sales s ON st.store_id = s.store_id JOIN warranty_claims w ON s.sale_id = w.sale_id
  GROUP BY st.store_id
)
SELECT store_id, CAST(total_claims AS BIGINT) AS total_claims, CAST(claims_status AS BIGINT) AS claims_status,
       100.0 * claims_status / total_claims AS pct
FROM c WHERE claims_status > 0
ORDER BY pct DESC, store_id LIMIT 1
"""


def claims_per_status(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Claims per exact repair status, NULL its own group."""
    t = as_tables(spark, source)
    return t.claims.groupBy("repair_status").agg(F.count("claim_id").alias("claim_count"))


CLAIMS_PER_STATUS_SQL = """
SELECT repair_status, CAST(COUNT(claim_id) AS BIGINT) AS claim_count FROM warranty_claims GROUP BY repair_status
"""


def early_claims_per_product(spark: SparkSession, source: "str | RetailTables", days: int = 180) -> DataFrame:
    """Claims filed within ``days`` after the sale per product, with the product's units sold."""
    t = as_tables(spark, source)
    early = (
        claim_sale_pairs(t, ["claim_date"], ["sale_date", "product_id"])
        .where(_days_to_claim().between(0, days))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("early_claims"))
    )
    units = t.sales.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    named = early.join(t.dim("products").select("product_id", "product_name"), "product_id")
    return (
        named.join(units, "product_id", "left")
        .select("product_id", "product_name", "early_claims", "units_sold")
        .orderBy(F.desc("early_claims"))
    )


EARLY_CLAIMS_PER_PRODUCT_SQL = """
WITH e AS (
  SELECT s.product_id, COUNT(*) AS early_claims
  FROM warranty_claims w JOIN store_sales s ON w.sale_id = s.sale_id
  WHERE date_diff('day', s.sale_date, w.claim_date) BETWEEN 0 AND 180
  GROUP BY s.product_id
), u AS (SELECT product_id, SUM(quantity) AS units_sold FROM store_sales GROUP BY product_id)
SELECT p.product_id, p.product_name, CAST(e.early_claims AS BIGINT) AS early_claims, CAST(u.units_sold AS BIGINT) AS units_sold
FROM e JOIN products p ON e.product_id = p.product_id LEFT JOIN u ON e.product_id = u.product_id
ORDER BY early_claims DESC
"""


def claim_delay_quantiles(spark: SparkSession, source: "str | RetailTables", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from sale to claim, per category name.

    ``percentile_approx`` keeps a mergeable quantile summary per group, combined map-side;
    with ``accuracy`` 10000 a returned value's rank is within ``n / 10000`` of the target.
    """
    t = as_tables(spark, source)
    pairs = claim_sale_pairs(t, ["claim_date"], ["sale_date", "product_id"]).where(
        F.col("claim_date").isNotNull() & F.col("sale_date").isNotNull()
    )
    delays = pairs.select("product_id", _days_to_claim().alias("delay"))
    joined = delays.join(t.dim("products").select("product_id", "category_id"), "product_id").join(
        t.dim("categories").select("category_id", "category_name"), "category_id"
    )
    return joined.groupBy("category_name").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.percentile_approx("delay", 0.5, accuracy).alias("p50_days"),
        F.percentile_approx("delay", 0.9, accuracy).alias("p90_days"),
    )


def claims_on_recent_launches_total(
    spark: SparkSession, source: "str | RetailTables", as_of: dt.date = DEFAULT_AS_OF, years: int = 2
) -> DataFrame:
    """One total of claims on products launched in the look-back window (all names together)."""
    per_name = claims_on_recent_launches(spark, source, as_of, years)
    return per_name.agg(F.coalesce(F.sum("claims"), F.lit(0)).cast("long").alias("claims"))


def store_claim_rate_trend(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Per store and month of sale: units sold, claims on those sales, claims per 100 units.

    Shows whether a store's repair rate is rising. Sales must match a store and carry a
    date; a claim counts in the month its sale was made.
    """
    t = as_tables(spark, source)
    dated = t.sales.where(F.col("sale_date").isNotNull())
    month = F.trunc("sale_date", "MM").alias("month")
    units = dated.groupBy("store_id", month).agg(F.sum("quantity").alias("units"))
    claims = (
        claim_sale_pairs(t, [], ["store_id", "sale_date"], sale_filter=F.col("sale_date").isNotNull())
        .groupBy("store_id", F.trunc("sale_date", "MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_claims"))
    )
    joined = units.join(claims, ["store_id", "month"], "left").join(
        t.dim("stores").select("store_id"), "store_id", "left_semi"
    )
    n_claims = F.coalesce(F.col("n_claims"), F.lit(0)).cast("long")
    return joined.select(
        "store_id",
        "month",
        "units",
        n_claims.alias("n_claims"),
        F.when(F.col("units") > 0, half_up_ratio(n_claims, F.col("units"))).alias("claims_per_100_units"),
    )


STORE_CLAIM_RATE_TREND_SQL = f"""
WITH u AS (
  SELECT s.store_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, SUM(s.quantity) AS units
  FROM store_sales s WHERE s.sale_date IS NOT NULL AND s.store_id IN (SELECT store_id FROM stores)
  GROUP BY ALL
), c AS (
  SELECT s.store_id, CAST(date_trunc('month', s.sale_date) AS DATE) AS month, COUNT(*) AS n
  FROM warranty_claims w JOIN store_sales s ON w.sale_id = s.sale_id WHERE s.sale_date IS NOT NULL
  GROUP BY ALL
)
SELECT u.store_id, u.month, CAST(u.units AS BIGINT) AS units, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_claims,
       CASE WHEN u.units > 0 THEN {half_up_sql("COALESCE(c.n, 0)", "u.units")} END AS claims_per_100_units
FROM u LEFT JOIN c ON u.store_id = c.store_id AND u.month = c.month
"""
