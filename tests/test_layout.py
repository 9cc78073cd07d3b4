"""Sales layouts: same rows, each file sorted, files covering ranges that do not overlap."""

import glob
import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from shopfloor.plans import facts
from shopfloor.sources.tables import read_retail_tables
from tests.helpers import data_dir


def files_of(location):
    return sorted(glob.glob(os.path.join(location, "*.parquet")))


def sort_key(value):
    return (value is not None, value)


def assert_clustered(location, columns):
    ranges = []
    for path in files_of(location):
        rows = pq.read_table(path, columns=list(columns)).to_pylist()
        if not rows:
            continue
        keys = [tuple(sort_key(r[c]) for c in columns) for r in rows]
        assert keys == sorted(keys), f"{path} is not sorted by {columns}"
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (_, high), (low, _) in zip(ranges, ranges[1:]):
        assert high < low, "two files overlap"
    return len(ranges)


def same_rows(df, spark, folder):
    want = spark.read.parquet(os.path.join(folder, "store_sales.parquet"))
    assert df.count() == want.count()
    assert df.exceptAll(want).isEmpty() and want.exceptAll(df).isEmpty()


@pytest.mark.parametrize("column", ["sale_date", "store_id", "quantity", "product_id"])
def test_cluster_by_column(spark, tmp_path, column):
    folder = data_dir("odd")
    location = str(tmp_path / column)
    df = facts.cluster_sales_by_column(spark, folder, column, location=location)
    same_rows(df, spark, folder)
    assert assert_clustered(location, [column]) >= 1


def test_cluster_by_store_and_date(spark, tmp_path):
    folder = data_dir("odd")
    location = str(tmp_path / "store_date")
    df = facts.cluster_sales_by_store_date(spark, folder, table_name="layout_test.sales_by_store_date", location=location)
    same_rows(df, spark, folder)
    assert assert_clustered(location, ["store_id", "sale_date"]) >= 1
    clustered = replace(read_retail_tables(spark, folder), sales=spark.table("layout_test.sales_by_store_date"))
    from_layout = facts.read_store_date_range(spark, clustered)
    assert from_layout.count() == facts.read_store_date_range(spark, folder).count() > 0


def test_store_date_read_skips_files(spark, tmp_path):
    folder = data_dir("sf0.01")
    location = str(tmp_path / "skip")
    facts.cluster_sales_by_store_date(spark, folder, table_name="layout_test.skip", location=location)
    df = spark.read.parquet(location).where("store_id = 'ST001' AND sale_date >= DATE'2024-01-01' AND sale_date < DATE'2024-07-01'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(store_id), IsNotNull(sale_date), EqualTo(store_id,ST001)" in plan
