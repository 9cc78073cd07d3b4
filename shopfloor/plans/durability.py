"""How products hold up after their sale: repeat repairs and claims by age.

Claims are counted by sale, or by product and age, before a dimension is joined, so only
sums cross the later shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.dates import month_diff
from shopfloor.operators.star import sales_at_grain
from shopfloor.plans.warranty import claim_sale_pairs
from shopfloor.sources.tables import RetailTables, as_tables


def repeat_claim_sales(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Products with sales that were claimed at least twice, and how common such sales are.

    Sales and claims are counted by their ids, so rows that an export repeats count once.
    """
    t = as_tables(spark, source)
    claims = t.claims.where(F.col("sale_id").isNotNull()).select("sale_id", "claim_id").distinct()
    per_sale = claims.groupBy("sale_id").agg(F.count("claim_id").alias("n_claims"))
    sold = t.sales.select("sale_id", "product_id").join(per_sale, "sale_id").distinct()
    per_product = sold.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("claimed_sales"),
        F.count_if(F.col("n_claims") >= 2).alias("repeat_sales"),
        F.max("n_claims").alias("max_claims"),
    )
    named = per_product.where("repeat_sales > 0").join(t.dim("products").select("product_id", "product_name"), "product_id")
    share = F.col("repeat_sales") / F.col("claimed_sales")
    return named.select(
        "product_id", "product_name", "claimed_sales", "repeat_sales", share.alias("repeat_share"), "max_claims"
    ).distinct()


REPEAT_CLAIM_SALES_SQL = """
WITH per_sale AS (
  SELECT s.product_id, s.sale_id, COUNT(DISTINCT w.claim_id) AS n
  FROM store_sales s JOIN warranty_claims w ON w.sale_id = s.sale_id
  GROUP BY ALL
)
SELECT product_id, product_name, COUNT(*) AS claimed_sales, COUNT(*) FILTER (WHERE n > 1) AS repeat_sales,
       COUNT(*) FILTER (WHERE n > 1) / COUNT(*) AS repeat_share, MAX(n) AS max_claims
FROM per_sale JOIN products USING (product_id)
GROUP BY ALL HAVING MAX(n) > 1
"""


def claim_development(spark: SparkSession, source: "str | RetailTables") -> DataFrame:
    """Claims per category name and year of sale by months since the sale, with running totals.

    Every cohort with a claim has a row for each month up to its oldest claim. Claims dated
    before their sale are left out; units are those of all the cohort's sales.
    """
    t = as_tables(spark, source)
    cohort = ["category_name", "sale_year"]
    dated = t.sales.where(F.col("sale_date").isNotNull())
    sold = sales_at_grain(
        t,
        [F.year("sale_date").alias("sale_year")],
        {"products": (["category_id"], "inner"), "categories": (["category_name"], "inner")},
        dated,
    )
    units = sold.groupBy(*cohort).agg(F.sum("units").alias("units"))

    pairs = claim_sale_pairs(t, ["claim_date"], ["sale_date", "product_id"]).where("claim_date >= sale_date")
    age = month_diff(F.col("sale_date"), F.col("claim_date"))
    per_product = pairs.groupBy("product_id", F.year("sale_date").alias("sale_year"), age.alias("age")).agg(
        F.count(F.lit(1)).alias("claims")
    )
    placed = per_product.join(t.dim("products").select("product_id", "category_id"), "product_id").join(
        t.dim("categories").select("category_id", "category_name"), "category_id"
    )
    claims = placed.groupBy(*cohort, "age").agg(F.sum("claims").alias("claims"))

    # One row per cohort holds its units and its claims by age.
    by_age = F.map_from_entries(F.collect_list(F.when(F.col("age").isNotNull(), F.struct("age", "claims"))))
    cohorts = (
        units.unionByName(claims, allowMissingColumns=True)
        .groupBy(*cohort)
        .agg(F.sum("units").alias("units"), F.max("age").alias("last_age"), by_age.alias("by_age"))
        .where(F.col("last_age").isNotNull())
    )
    months = cohorts.select("*", F.explode(F.sequence(F.lit(0), "last_age")).alias("age_months"))
    so_far = Window.partitionBy(*cohort).orderBy("age_months")
    counted = months.withColumn("claims", F.coalesce(F.try_element_at("by_age", "age_months"), F.lit(0)).cast("long"))
    totalled = counted.withColumn("total_claims", F.sum("claims").over(so_far))
    rate = F.when(F.col("units") > 0, F.lit(100.0) * F.col("total_claims") / F.col("units"))
    return totalled.select(*cohort, "age_months", "claims", "total_claims", "units", rate.alias("total_per_100_units"))
