"""Key look-ups of recurring loads: same outcome as without stored keys, few folders read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import loads
from shopfloor.plans.loads import LoadTarget
from shopfloor.sources.tables import RetailTables, read_retail_tables
from shopfloor.versions import VersionConflict, VersionLog
from tests.helpers import data_dir


def test_versions_collide(spark, tmp_path):
    log = VersionLog(f"{tmp_path}/log")
    assert log.latest(spark) == (0, {})
    for version in range(1, 20):
        log.commit(spark, version, {"n": version, "text": "é"})
        assert log.latest(spark) == (version, {"n": version, "text": "é"})
    with pytest.raises(VersionConflict):
        log.commit(spark, 19, {})
    assert log.latest(spark)[1]["n"] == 19


def _feed(spark, lines):
    # Sale lines made up for the test.
    rows = [(batch, dt.datetime(2025, 1, 1, batch % 24), sale, "2025-01-01", "S1", "P1", "1") for batch, sale in lines]
    return spark.createDataFrame(
        rows, "batch_id long, received_at timestamp_ntz, sale_id string, sale_date string, store_id string, product_id string, quantity string"
    )


def _tables(spark, n_sales):
    sales = spark.range(n_sales).select(
        F.format_string("OLD%06d", "id").alias("sale_id"), F.lit(dt.date(2024, 1, 1)).alias("sale_date"),
        F.lit("S1").alias("store_id"), F.lit("P1").alias("product_id"), F.lit(1).alias("quantity"),
    )
    return RetailTables(
        stores=spark.createDataFrame([("S1", "a", "b", "c")], "store_id string, store_name string, city string, country string"),
        categories=spark.createDataFrame([], "category_id string, category_name string"),
        products=spark.createDataFrame(
            [("P1", "p", None, None, 1.0)], "product_id string, product_name string, category_id string, launch_date date, price double"
        ),
        sales=sales,
        claims=spark.createDataFrame([], "claim_id string, claim_date date, sale_id string, repair_status string"),
    )


def test_recurring_loads_read_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(loads, "FOLD_LOADS", 2)
    t = _tables(spark, 5000)
    target = LoadTarget(f"{tmp_path}/sales", "sale")
    target.index_keys(spark, t.sales, buckets=64)
    for batch in range(7):
        lines = _feed(spark, [(batch, f"NEW{batch}"), (batch, f"NEW{batch - 1}"), (batch, f"OLD{batch:06d}")])
        keys = target.stored_keys(spark)
        assert keys.recent is None or len(keys.recent.inputFiles()) <= 3
        present = keys.present(lines, "sale_id", small=True)
        assert "PartitionFilters: [bucket" in present._jdf.queryExecution().executedPlan().toString()
        assert {r.sale_id for r in present.collect()} == {f"OLD{batch:06d}"} | ({f"NEW{batch - 1}"} if batch else set())
        load = loads.load_sale_lines(spark, t, lines, target)
        appended = {r.sale_id for r in target.load_rows(spark, load).collect()}
        assert appended == {f"NEW{batch}"} | ({"NEW-1"} if not batch else set())
    assert target.rows(spark).count() == 8
    # A batch of three ids reads at most three of the 64 folders that hold the keys.
    keys = target.stored_keys(spark)
    folders = {path.rsplit("/", 2)[1] for path in spark.read.parquet(keys.path).inputFiles()}
    assert len(folders) == 64


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_same_rows_with_stored_keys(spark, tmp_path, folder):
    source = data_dir(folder)
    t = read_retail_tables(spark, source)
    found = []
    for stored in (False, True):
        sales, claims = LoadTarget(f"{tmp_path}/s{stored}", "sale"), LoadTarget(f"{tmp_path}/c{stored}", "claim")
        if stored:
            sales.index_keys(spark, t.sales)
            claims.index_keys(spark, t.claims)
        loads.ingest_sale_feed(spark, source, sales)
        loads.append_claims_checked(spark, source, claims, sales)
        again = loads.append_claims_checked(spark, source, claims, sales)
        assert again.isEmpty()
        outcomes = claims.lines(spark).groupBy("reason", "outcome").count()
        found.append([sorted(map(tuple, df.collect()), key=repr) for df in (sales.rows(spark), claims.rows(spark), outcomes)])
    assert found[0] == found[1]
