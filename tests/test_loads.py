"""Loads: reruns append nothing, rejects are quarantined with a reason, migrations refuse bad rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import loads
from shopfloor.plans.loads import LoadTarget
from shopfloor.schema import CLAIM_FEED, SALE_FEED
from tests.edge_fixture import CLAIMS, edge_tables
from tests.helpers import data_dir


def test_sale_load_rerun_appends_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    target = LoadTarget(str(tmp_path / "sales"), "sale")
    first = loads.ingest_sale_feed(spark, folder, target)
    n_first = first.count()
    assert n_first > 0
    again = loads.ingest_sale_feed(spark, folder, target)
    assert again.count() == 0
    assert target.rows(spark).count() == n_first
    reasons = {r["reason"] for r in spark.read.parquet(target.part("quarantine")).select("reason").distinct().collect()}
    assert "type" in reasons and None not in reasons


def test_claims_checked_and_unchecked_on_edge_fixture(spark, tmp_path):
    # Made-up landing claims: every fixture claim arrives in one hourly load.
    t = edge_tables(spark, warranty_claims=[])
    received = dt.datetime(2024, 6, 1, 10, 0)
    feed = spark.createDataFrame(
        [(2024060110, received, c[0], c[1], c[2], c[3]) for c in CLAIMS], CLAIM_FEED.schema
    )
    checked = LoadTarget(str(tmp_path / "checked"), "claim")
    load = loads.load_claim_lines(spark, t, feed, checked, loads.parent_sales(spark, t, None))
    assert sorted(r["claim_id"] for r in checked.load_rows(spark, load).collect()) == ["K1", "K2", "K3", "K4", "K5", "K7"]
    quarantined = spark.read.parquet(checked.part("quarantine")).collect()
    assert [(r["claim_id"], r["reason"]) for r in quarantined] == [("K6", "unknown_sale")]
    unchecked = LoadTarget(str(tmp_path / "unchecked"), "claim")
    load = loads.load_claim_lines(spark, t, feed, unchecked, None)
    assert unchecked.load_rows(spark, load).count() == 7


def test_first_arrival_wins_within_a_load(spark, tmp_path):
    # Made-up sale lines: the same new sale id sent three times.
    t = edge_tables(spark)
    early, late = dt.datetime(2025, 1, 1, 1), dt.datetime(2025, 1, 1, 2)
    lines = [
        (2025010102, late, "NEW1", "2025-01-01", "S1", "P1", "9"),
        (2025010101, early, "NEW1", "2025-01-01", "S1", "P1", "5"),
        (2025010101, early, "NEW1", "2025-01-01", "S1", "P1", "3"),
        (2025010101, early, "X1", "2025-01-01", "S1", "P1", "1"),  # already exported
        (2025010101, early, "BAD", "2025-02-30", "S1", "P1", "1"),  # impossible date
        (2025010101, early, "ORPHAN", "2025-01-01", "S9", "P1", "1"),  # unknown store
    ]
    feed = spark.createDataFrame(lines, SALE_FEED.schema)
    target = LoadTarget(str(tmp_path / "sales"), "sale")
    load = loads.load_sale_lines(spark, t, feed, target)
    assert [tuple(r) for r in target.load_rows(spark, load).collect()] == [("NEW1", dt.date(2025, 1, 1), "S1", "P1", 3)]
    outcomes = {(r["sale_id"], r["outcome"]) for r in target.lines(spark).collect()}
    assert outcomes == {
        ("NEW1", "appended"), ("NEW1", "known"), ("X1", "known"), ("BAD", "rejected"), ("ORPHAN", "rejected")
    }


def test_migration_refuses_then_accepts(spark, tmp_path):
    long_status = [("K7", dt.date(2024, 1, 10), "X5", "x" * 51)]
    bad = edge_tables(spark, warranty_claims=long_status)
    with pytest.raises(loads.DeclarationViolation):
        loads.migrate_widen_columns(spark, bad, location=str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()
    good = edge_tables(spark, warranty_claims=[("K7", dt.date(2024, 1, 10), "X5", "x" * 20)])
    out = loads.migrate_widen_columns(spark, good, location=str(tmp_path / "good"))
    assert [tuple(r) for r in out.collect()] == [("K7", dt.date(2024, 1, 10), "X5", "x" * 20)]
    assert out.schema["repair_status"].metadata.get("max_length") == 50


def test_load_retail_tables_rerun_replaces(spark):
    folder = data_dir("sf0.001")
    first = {r["table_name"]: r["n_rows"] for r in loads.load_retail_tables(spark, folder, namespace="retail_test").collect()}
    second = {r["table_name"]: r["n_rows"] for r in loads.load_retail_tables(spark, folder, namespace="retail_test").collect()}
    assert first == second and first["store_sales"] > 0
    assert spark.table("retail_test.stores").schema["store_id"].metadata.get("max_length") == 5


def test_replace_table_never_touches_a_managed_table(spark, tmp_path):
    from shopfloor.storage import replace_table

    spark.sql("CREATE NAMESPACE IF NOT EXISTS managed_test")
    spark.range(3).write.mode("overwrite").saveAsTable("managed_test.kept")
    with pytest.raises(ValueError):
        replace_table(spark, spark.range(1), "managed_test.kept", str(tmp_path / "elsewhere"))
    assert spark.table("managed_test.kept").count() == 3


def test_conform_quarantine_is_a_table(spark):
    folder = data_dir("sf0.001")
    typed = loads.conform_sale_feed(spark, folder, quarantine_table="quarantine_test.type_rejects")
    rejected = spark.table("quarantine_test.type_rejects")
    assert rejected.count() == typed.where("NOT accepted").count() > 0
    assert {"sale_date_text", "quantity_text", "reason"} <= set(rejected.columns)


def test_failed_write_keeps_the_table(spark, tmp_path):
    from shopfloor.storage import replace_table

    replace_table(spark, spark.range(3), "replace_test.numbers", str(tmp_path / "first"))
    broken = spark.range(5).withColumn("id", F.when(F.col("id") < 9, F.raise_error(F.lit("made up for the test"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up for the test"):
        replace_table(spark, broken.select(F.col("id").cast("long")), "replace_test.numbers", str(tmp_path / "second"))
    assert spark.table("replace_test.numbers").count() == 3
    replace_table(spark, spark.range(7), "replace_test.numbers", str(tmp_path / "third"))
    assert spark.table("replace_test.numbers").count() == 7
    replace_table(spark, spark.range(2).withColumn("more", F.lit("x")), "replace_test.numbers", str(tmp_path / "fourth"))
    assert spark.table("replace_test.numbers").columns == ["id", "more"]
