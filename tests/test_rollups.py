"""Stored roll-ups: equal to a full recount after any order of loads, rewriting only touched periods."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.plans.loads import LoadTarget, load_sale_lines
from shopfloor.plans.rollups import REFRESH_SALES_ROLLUPS_SQL, SalesRollups, refresh_sales_rollups
from shopfloor.schema import PRODUCTS, STORE_SALES, STORES
from shopfloor.sources.tables import read_retail_tables
from tests.helpers import data_dir


def test_a_late_sale_corrects_later_totals(spark, tmp_path):
    # Sales made up for the test.
    day = dt.date
    t = read_retail_tables(spark, data_dir("odd"))
    t.stores = spark.createDataFrame([("S1", None, None, "A"), ("S2", None, None, None)], STORES.schema)
    prices = [("P1", 10.0), ("P2", 1.0), ("P3", None)]
    t.products = spark.createDataFrame([(p, None, None, None, price) for p, price in prices], PRODUCTS.schema)
    rows = [
        ("1", day(2024, 1, 5), "S1", "P1", 2),
        ("1", day(2024, 1, 5), "S1", "P1", 2),  # a repeated row counts again
        ("2", day(2024, 3, 1), "S1", "P2", None),
        ("3", day(2024, 3, 2), "S2", "P3", 4),
        ("4", None, "S1", "P1", 9),
        ("5", day(2024, 3, 2), "S9", "P1", 9),
        ("6", day(2024, 3, 2), "s1", "P1", 9),
    ]
    t.sales = spark.createDataFrame(rows, STORE_SALES.schema)
    rollups, target = SalesRollups(f"{tmp_path}/rollups"), LoadTarget(f"{tmp_path}/loads", "sale")
    rollups.build(spark, t)

    def months(place_level):
        found = rollups.read(spark, place_level, "month").drop("place_level", "period_level").collect()
        return sorted(map(tuple, found), key=repr)

    jan, feb, mar = (day(2024, month, 1) for month in (1, 2, 3))
    assert months("store") == [("S1", jan, 2, 4, 40.0, 1, 40.0), ("S1", mar, 1, 0, 0.0, 1, 40.0), ("S2", mar, 1, 4, 0.0, 1, 0.0)]
    assert months("country") == [("A", jan, 2, 4, 40.0, 1, 40.0), ("A", mar, 1, 0, 0.0, 1, 40.0), (None, mar, 1, 4, 0.0, 1, 0.0)]
    before = rollups.log.latest(spark)[1]["parts"]
    arrived = F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("received_at")
    late = spark.createDataFrame([(1, "7", "2024-02-03", "S1", "P2", "5")], "batch_id long, sale_id string, sale_date string, store_id string, product_id string, quantity string")
    load_sale_lines(spark, t, late.select("batch_id", arrived, *late.columns[1:]), target)
    assert rollups.refresh(spark, t, target) == 1
    assert months("all") == [(None, jan, 2, 4, 40.0, 1, 40.0), (None, feb, 1, 5, 5.0, 1, 45.0), (None, mar, 2, 4, 0.0, 2, 45.0)]
    (year,) = rollups.read(spark, "all", "year").collect()
    assert (year.n_sales, year.units, year.n_products) == (5, 13, 3)
    after = rollups.log.latest(spark)[1]["parts"]
    assert {part for part in after if after[part] != before.get(part)} == {"month-2024-02-01", "year-2024-01-01", "all"}


def test_no_sales(spark, tmp_path):
    t = read_retail_tables(spark, data_dir("odd"))
    t.sales = t.sales.limit(0)
    rollups = SalesRollups(f"{tmp_path}/rollups")
    rollups.build(spark, t)
    assert rollups.read(spark).count() == 0
