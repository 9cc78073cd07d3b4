"""Clustered copies of the sales: current after loads, few slices rewritten, few opened by reads."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.plans import facts, loads
from shopfloor.plans.clustered import COPIES, PRODUCT, STORE_DATE, ClusteredSales, _key, refresh_clustered_sales
from shopfloor.plans.loads import LoadTarget
from shopfloor.schema import STORE_SALES
from shopfloor.sources.tables import read_retail_tables
from tests.helpers import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_copies_follow_loads(spark, tmp_path):
    folder = data_dir("sf0.001")
    t = read_retail_tables(spark, folder)
    clustered, target = ClusteredSales(f"{tmp_path}/copies"), LoadTarget(f"{tmp_path}/loads", "sale")
    clustered.build(spark, t.sales, n_slices=40)
    before = clustered.log.latest(spark)[1]["copies"]
    assert all(len(slices) > 30 for slices in before.values())
    assert rows(clustered.read(spark, PRODUCT)) == rows(t.sales)

    result = refresh_clustered_sales(spark, folder, clustered, target)
    expected = rows(t.sales.unionByName(target.rows(spark)))
    assert len(expected) > t.sales.count()
    assert rows(result) == rows(clustered.read(spark, PRODUCT)) == expected
    version = clustered.log.latest(spark)
    for copy, slices in version[1]["copies"].items():
        keys = [bound for part in slices for bound in (part["low"], part["high"])]
        assert keys == sorted(keys), "slices overlap"
    refresh_clustered_sales(spark, folder, clustered, target)
    assert [version[1]["copies"], version[1]["loads"][0]] == [
        clustered.log.latest(spark)[1]["copies"], clustered.log.latest(spark)[1]["loads"][0]
    ]

    everything = clustered.read(spark, STORE_DATE)
    # The most sold product fills several slices; reads of others skip nearly all.
    assert len(clustered.slices(spark, PRODUCT, ("PR-00001",), ("PR-00001",))) > 2
    assert len(clustered.slices(spark, PRODUCT, ("PR-00009",), ("PR-00009",))) <= 4
    for product in ("PR-00001", "PR-00009", "none"):
        assert rows(facts.read_product_sales(spark, clustered, product)) == rows(everything.where(F.col("product_id") == product))
    start, end = dt.date(2023, 1, 1), dt.date(2023, 3, 1)
    found = facts.read_store_date_range(spark, clustered, "ST002", start, end)
    assert len(found.inputFiles()) <= len(version[1]["copies"][STORE_DATE]) // 4
    wanted = everything.where(F.col("store_id") == "ST002").where(F.col("sale_date").between(start, dt.date(2023, 2, 28)))
    assert rows(found) == rows(wanted)


def test_a_load_rewrites_only_slices_it_touches(spark, tmp_path):
    # Sales made up for the test; one store and one product hold a third of them, and ids may be missing.
    sales = spark.range(3000).select(
        F.format_string("A%05d", "id").alias("sale_id"),
        F.expr("if(id % 50 = 0, null, date'2024-01-01' + cast(id % 300 as int))").alias("sale_date"),
        F.expr("case when id % 3 = 0 then 'S1' when id % 71 = 0 then null else 'S' || (id % 40 + 2) end").alias("store_id"),
        F.expr("if(id % 3 = 1, 'P1', 'P' || (id % 30))").alias("product_id"),
        F.lit(1).alias("quantity"),
    )
    clustered, target = ClusteredSales(f"{tmp_path}/copies"), LoadTarget(f"{tmp_path}/loads", "sale")
    clustered.build(spark, sales, n_slices=20)
    before = clustered.log.latest(spark)[1]["copies"]
    one = spark.createDataFrame([("B1", dt.date(2024, 5, 5), "S7", "P9", 2), ("B0", None, None, None, None)], STORE_SALES.schema)
    lines = one.select(
        F.lit(1).cast("long").alias("batch_id"), F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz").alias("received_at"),
        *(F.col(name).cast("string") for name in one.columns),
    )
    parents = {"stores": "store_id", "products": "product_id"}
    t = read_retail_tables(spark, data_dir("odd"))
    for table, key in parents.items():
        known = getattr(t, table).limit(1).withColumn(key, F.lit({"store_id": "S7", "product_id": "P9"}[key]))
        setattr(t, table, known)
    loads.load_sale_lines(spark, t, lines, target)
    assert clustered.refresh(spark, target) == 1
    after = clustered.log.latest(spark)[1]["copies"]
    for copy in COPIES:
        kept = {part["path"] for part in before[copy]} & {part["path"] for part in after[copy]}
        assert len(kept) >= len(before[copy]) - 2
        assert rows(clustered.read(spark, copy)) == rows(sales.unionByName(one))
    assert clustered.refresh(spark, target) == 0


def test_slices_of_several_runs_keep_their_numbers(spark, tmp_path):
    # Sales made up for the test.
    sales = spark.range(400).selectExpr(
        "cast(id as string) sale_id", "date'2024-01-01' sale_date", "concat('S', id % 9) store_id", "'P1' product_id", "1 quantity"
    )
    clustered = ClusteredSales(f"{tmp_path}/copies")
    paths = []
    for part in (sales.where("store_id < 'S4'"), sales.where("store_id >= 'S4'")):
        clustered.build(spark, part, n_slices=4)
        paths += [found["path"] for found in clustered.slices(spark, STORE_DATE)]
    assert len({path.split("/")[0] for path in paths}) == 2
    numbered = clustered._numbered(spark, STORE_DATE, dict(enumerate(paths)))
    expected = [(*row, i) for i, path in enumerate(paths) for row in rows(clustered._read(spark, STORE_DATE, [{"path": path}]))]
    assert rows(numbered) == sorted(expected, key=repr) and len(expected) == 400
    # Taking the number from the path of each row would dominate a merge.
    assert "file_path" not in numbered._jdf.queryExecution().toString()


class HeldLoads:
    """Loads by name, each with the sales it brought."""

    def __init__(self):
        self.held = {}

    def loads(self, spark):
        return list(self.held)

    def rows(self, spark, names):
        return reduce(DataFrame.unionByName, (self.held[name] for name in names))


def made_up_sales(spark, n, prefix):
    """Sales made up for the test: some have no store, date or product, and each id occurs twice."""
    return spark.range(n).select(
        F.format_string(f"{prefix}%05d", F.expr("id div 2")).alias("sale_id"),
        F.expr("if(id % 50 = 0, null, date'2024-01-01' + cast(id % 300 as int))").alias("sale_date"),
        F.expr("if(id % 71 = 0, null, concat('S', id % 40))").alias("store_id"),
        F.expr("if(id % 31 = 0, null, concat('P', id % 30))").alias("product_id"),
        F.lit(1).alias("quantity"),
    )


def test_small_loads_do_not_split_slices(spark, tmp_path):
    clustered, target = ClusteredSales(f"{tmp_path}/copies"), HeldLoads()
    expected = made_up_sales(spark, 4000, "A")
    clustered.build(spark, expected, n_slices=10)
    n_slices = {copy: len(clustered.slices(spark, copy)) for copy in COPIES}

    def refresh(name, n):
        nonlocal expected
        target.held[name] = made_up_sales(spark, n, name)
        expected = expected.unionByName(target.held[name])
        assert clustered.refresh(spark, target) == 1
        for copy, columns in COPIES.items():
            slices = clustered.slices(spark, copy)
            assert rows(clustered.read(spark, copy)) == rows(expected)
            bounds = [bound for part in slices for bound in (part["low"], part["high"])]
            assert bounds == sorted(bounds), "slices overlap"
            part = slices[len(slices) // 2]
            keys = sorted(_key(row) for row in clustered._read(spark, copy, [part]).select(*columns).collect())
            assert (part["low"], part["high"]) == (keys[0], keys[-1])
        return {copy: len(clustered.slices(spark, copy)) for copy in COPIES}

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert refresh("B", 100) == n_slices
        # Beyond their room, slices are cut anew, and so are those of versions that note no room.
        grown = refresh("C", 2000)
        assert all(grown[copy] > n_slices[copy] for copy in COPIES)
        version, state = clustered.log.latest(spark)
        for part in (part for slices in state["copies"].values() for part in slices):
            del part["room"]
        clustered.log.commit(spark, version + 1, state)
        refresh("D", 10)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
