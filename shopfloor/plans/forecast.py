"""Monthly demand forecast per category for inventory planning.

The model is seasonal and level-adjusted, computed with built-in aggregates and
windows over the category-by-month series (a dimension-sized grid):

* the series is units per category and calendar month, with months without sales
  filled as 0 between the first and the last month of history;
* ``level`` is the category's mean monthly units over its last ``level_months``;
* ``seasonal_index`` for a month of the year is the mean, over the category's complete
  calendar years, of that month's units divided by the year's monthly mean, so a
  rising trend does not leak into the seasonal pattern (1 when undefined);
* the forecast for each of the next ``horizon`` months is ``level * seasonal_index``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.star import sales_at_grain
from shopfloor.sources.tables import RetailTables, as_tables


def monthly_category_units(t: RetailTables, until: dt.date | None = None) -> DataFrame:
    """Units per category and month, zero-filled between the first and last month of history."""
    sales = t.sales.where(F.col("sale_date").isNotNull())
    if until is not None:
        sales = sales.where(F.col("sale_date") < F.lit(until))
    joined = sales_at_grain(
        t,
        [F.trunc("sale_date", "MM").alias("month")],
        {"products": (["category_id"], "inner"), "categories": (["category_name"], "inner")},
        sales=sales,
    )
    observed = (
        joined.groupBy("category_id", "category_name", "month")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    )
    # Calendar bounds over the grid of categories and months: dimension-sized rows.
    everything = Window.partitionBy()
    bounds = observed.select(
        "category_id",
        "category_name",
        F.min("month").over(everything).alias("first"),
        F.max("month").over(everything).alias("last"),
    ).dropDuplicates(["category_id"])
    grid = bounds.select(
        "category_id",
        "category_name",
        "last",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    return grid.join(observed.select("category_id", "month", "units"), ["category_id", "month"], "left").select(
        "category_id", "category_name", "month", "last", F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units")
    )


def category_demand_forecast(
    spark: SparkSession,
    source: "str | RetailTables",
    horizon: int = 3,
    level_months: int = 12,
    until: dt.date | None = None,
) -> DataFrame:
    """Units forecast per category for each of the ``horizon`` months after the history.

    ``until`` limits the history to sales before that date (for back-testing).
    """
    t = as_tables(spark, source)
    series = monthly_category_units(t, until)
    per_cat = Window.partitionBy("category_id")
    per_year = Window.partitionBy("category_id", F.year("month"))
    recent = F.months_between(F.col("last"), F.col("month")) < level_months
    stats = series.select(
        "category_id",
        "category_name",
        "last",
        F.month("month").alias("moy"),
        F.avg(F.when(recent, F.col("units"))).over(per_cat).alias("level"),
        F.try_divide(F.col("units"), F.avg("units").over(per_year)).alias("ratio"),
        F.count(F.lit(1)).over(per_year).alias("months_in_year"),
    )
    full_years = stats.where(F.col("months_in_year") == 12)
    seasonal = full_years.groupBy("category_id", "moy").agg(
        F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("seasonal_index")
    )
    heads = stats.select("category_id", "category_name", "last", "level").dropDuplicates(["category_id"])
    future = (
        heads.select(
            "category_id",
            "category_name",
            "level",
            F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"),
            "last",
        )
        .select("category_id", "category_name", "level", "step", F.add_months("last", F.col("step")).alias("forecast_month"))
    )
    joined = future.join(
        seasonal.select("category_id", "moy", "seasonal_index"),
        (future.category_id == seasonal.category_id) & (F.month(future.forecast_month) == seasonal.moy),
        "left",
    )
    return joined.select(
        future.category_id,
        future.category_name,
        "forecast_month",
        "level",
        F.coalesce(F.col("seasonal_index"), F.lit(1.0)).alias("seasonal_index"),
        (F.col("level") * F.coalesce(F.col("seasonal_index"), F.lit(1.0))).alias("forecast_units"),
    )
