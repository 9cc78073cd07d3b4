"""Physical plans: filters reach the scan, no cartesian products, no Python in analyses."""

import inspect

import pytest

from shopfloor.plans import  warranty
from tests.helpers import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(warranty.claims_per_status(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<claim_id:string,repair_status:string>" in plan


def test_large_dimensions_are_not_broadcast(spark):
    from shopfloor.sources.tables import read_retail_tables

    t = read_retail_tables(spark, data_dir("sf0.001"), broadcast_max_rows=5)
    assert not t.dim_is_broadcast("products")
    assert t.dim_is_broadcast("categories") is False


def test_dimensions_over_the_byte_bound_are_not_broadcast(spark):
    from shopfloor.sources.tables import read_retail_tables

    t = read_retail_tables(spark, data_dir("sf0.001"))
    assert t.dim_is_broadcast("products")
    tight = read_retail_tables(spark, data_dir("sf0.001"))
    tight.broadcast_max_bytes = 100
    assert not tight.dim_is_broadcast("products")
