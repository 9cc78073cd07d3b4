"""Nightly work on the sales and warranty tables: restated months and recovered sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.numeric import revenue
from shopfloor.functions.text import strip_space
from shopfloor.operators.joins import broadcast_if_bounded
from shopfloor.plans.loads import (
    REJECTED,
    LoadTarget,
    claim_target,
    load_claim_lines,
    load_sale_lines,
    parent_sales,
    sale_target,
    with_loads,
)
from shopfloor.schema import SALE_FEED
from shopfloor.sources.feeds import read_claim_feed, read_sale_feed
from shopfloor.sources.tables import RetailTables, read_retail_tables
from shopfloor.storage import run_id

RESPELT = "respelt-"


def restated_months(before: RetailTables, new_sales: DataFrame, new_claims: DataFrame) -> DataFrame:
    """Units, revenue and claims of every store month that new rows change, before and after.

    Only the months concerned are summed again: they are found first, from the new sales and
    the sales that new claims name.
    """
    month = F.trunc("sale_date", "month").alias("month")
    sales = before.sales.withColumn("is_new", F.lit(False)).unionByName(new_sales.withColumn("is_new", F.lit(True)))
    claimed = broadcast_if_bounded(new_claims.select("sale_id").where(F.col("sale_id").isNotNull()).distinct())
    touched = new_sales.unionByName(before.sales.join(claimed, "sale_id", "left_semi"))
    touched = broadcast_if_bounded(touched.select(F.col("store_id").alias("in_store"), month.alias("in_month")).distinct())
    sales = sales.select("*", month).join(
        touched, F.col("store_id").eqNullSafe(F.col("in_store")) & F.col("month").eqNullSafe(F.col("in_month")), "left_semi"
    )

    claims = before.claims.select("sale_id", F.lit(0).alias("late")).unionByName(new_claims.select("sale_id", F.lit(1).alias("late")))
    per_sale = claims.groupBy("sale_id").agg(F.count(F.lit(1)).alias("claims"), F.sum("late").alias("new_claims"))
    # One row for each product, so that a repeated one doesn't repeat its sales.
    prices = before.products.groupBy("product_id").agg(F.max("price").alias("price"))
    prices = F.broadcast(prices) if before.dim_is_broadcast("products") else prices
    priced = sales.join(per_sale, "sale_id", "left").join(prices, "product_id", "left")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    old = ~F.col("is_new")
    earned = revenue(F.col("quantity"), F.col("price"))
    return priced.groupBy("store_id", "month").agg(
        total(F.when(old, F.col("quantity")), "units_before"),
        total(F.col("quantity"), "units_after"),
        total(F.when(old, earned), "revenue_before"),
        total(earned, "revenue_after"),
        total(F.when(old, F.col("claims") - F.col("new_claims")), "claims_before"),
        total(F.col("claims"), "claims_after"),
    )


def nightly_load_restatement(
    spark: SparkSession, source: str, sales: LoadTarget | None = None, claims: LoadTarget | None = None
) -> DataFrame:
    """Load both feeds, then report the store months whose figures the new rows changed.

    ``sales`` and ``claims`` keep the appended rows from night to night; a rerun over batches
    already loaded appends nothing and reports no month.
    """
    t = read_retail_tables(spark, source)
    sales, claims = sales or sale_target(spark), claims or claim_target(spark)
    # Files are listed here, so rows appended below aren't part of what was there before.
    before = with_loads(spark, t, sales, claims)
    new_sales = sales.load_rows(spark, load_sale_lines(spark, t, read_sale_feed(spark, source), sales))
    claim_load = load_claim_lines(spark, t, read_claim_feed(spark, source), claims, parent_sales(spark, t, sales))
    return restated_months(before, new_sales, claims.load_rows(spark, claim_load))


def respell_sale_lines(lines: DataFrame) -> DataFrame:
    """Rejected sale lines as feed lines again, with spellings evened out that have one meaning.

    White space around values goes, store and product ids get capital letters, ``dd/mm/yyyy``
    becomes the ISO date, and ``1,000`` and ``2.0`` become whole numbers. All else stays.
    """

    def capitals(name: str) -> Column:
        return F.translate(strip_space(F.col(name)), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias(name)

    day = F.regexp_replace(strip_space(F.col("sale_date_text")), "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    number = F.regexp_replace(strip_space(F.col("quantity_text")), "^([+-]?[0-9,]+)\\.0+$", "$1")
    grouped = number.rlike("^[+-]?[0-9]{1,3}(,[0-9]{3})+$")
    return lines.select(
        "batch_id",
        "received_at",
        strip_space(F.col("sale_id")).alias("sale_id"),
        day.alias("sale_date"),
        capitals("store_id"),
        capitals("product_id"),
        F.when(grouped, F.replace(number, F.lit(","), F.lit(""))).otherwise(number).alias("quantity"),
    ).select(*SALE_FEED.column_names)


def recover_rejected_sales(spark: SparkSession, source: str, target: LoadTarget | None = None) -> DataFrame:
    """Append rejected sale lines that pass every check once they are respelt; returns those rows.

    ``target`` holds the loads whose quarantine is worked off; without one, the sale feed is
    loaded first. Lines that fail again are quarantined with their new reason. Each load is
    worked off once, so a rerun appends nothing.
    """
    t = read_retail_tables(spark, source)
    if target is None:
        target = sale_target(spark)
        load_sale_lines(spark, t, read_sale_feed(spark, source), target)
    done = target.derived(spark, "respelt", T.StructType([T.StructField("of_load", T.StringType())]))
    loads = target.committed(spark).where(~F.col("load").startswith(RESPELT))
    loads = loads.join(done.select(F.col("of_load").alias("load")), "load", "left_anti")
    rejected = target.lines(spark).where(F.col("outcome") == REJECTED).join(loads, "load", "left_semi")
    load = load_sale_lines(
        spark,
        t,
        respell_sale_lines(rejected),
        target,
        load=f"{RESPELT}{run_id()}",
        skip_loaded_batches=False,
        derived={"respelt": lambda _: loads.select(F.col("load").alias("of_load"))},
    )
    return target.load_rows(spark, load)
