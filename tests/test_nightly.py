"""Nightly jobs and the constrained load on hand-made rows, expected rows worked out by hand."""

import datetime as dt

import pytest

from shopfloor.plans import constrained, durability, nightly
from shopfloor.plans.loads import LoadTarget
from shopfloor.schema import CLAIM_FEED, SALE_FEED, SPECS, STORE_SALES
from tests.edge_fixture import CATEGORIES, CLAIMS, PRODUCTS, SALES, STORES, edge_tables
from tests.helpers import assert_matches_sql, data_dir

D = dt.date


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def at(hour):
    return dt.datetime(2025, 1, 1, hour)


@pytest.fixture
def export(spark, tmp_path):
    """The edge tables as an export, with feeds made up for the tests."""
    tables = {"stores": STORES, "categories": CATEGORIES, "products": PRODUCTS, "store_sales": SALES, "warranty_claims": CLAIMS}
    for name, data in tables.items():
        spark.createDataFrame(data, SPECS[name].schema).write.parquet(f"{tmp_path}/{name}.parquet")
    sales = [
        (1, at(1), "N1", "2023-12-05", "S2", "P1", "2"),
        (1, at(1), "N2", "2024-03-01", None, "P1", None),
        (1, at(1), " N3 ", "2024-03-01", "s1", " p2\t", "1,000"),  # recoverable
        (1, at(1), "N4", "05/03/2024", "S1", "P1", "2.0"),  # recoverable
        (1, at(2), "N4", "06/03/2024", "S1", "P1", "3"),  # the earlier line of N4 wins
        (1, at(1), "N5", "31/02/2024", "S1", "P1", "1"),  # no such day
        (1, at(1), "N6", "2024-03-01", "S1", "P1", "1,00"),  # not grouped by three
        (1, at(1), "N7", "2024-03-01", "S1", "P1", ""),
        (1, at(1), "N1", "01/01/2024", "S1", "P1", "1"),  # loaded already
    ]
    claims = [(1, at(1), "M1", D(2024, 1, 2), "X1", "Covered"), (1, at(1), "M2", None, "N1", None), (1, at(1), "M3", None, "gone", None)]
    spark.createDataFrame(sales, SALE_FEED.schema).write.parquet(f"{tmp_path}/sale_feed.parquet")
    spark.createDataFrame(claims, CLAIM_FEED.schema).write.parquet(f"{tmp_path}/claim_feed.parquet")
    return str(tmp_path)


def test_restated_months_and_rerun(spark, export, tmp_path):
    sales, claims = LoadTarget(f"{tmp_path}/s", "sale"), LoadTarget(f"{tmp_path}/c", "claim")
    assert rows(nightly.nightly_load_restatement(spark, export, sales, claims)) == [
        ("S1", D(2023, 1, 1), 2, 2, 2000.0, 2000.0, 2, 3),
        ("S2", D(2023, 12, 1), 5, 7, 6502.0, 8502.0, 2, 3),
        (None, D(2024, 3, 1), 0, 0, 0.0, 0.0, 0, 0),
    ]
    assert rows(nightly.nightly_load_restatement(spark, export, sales, claims)) == []


def test_respelt_sales_are_recovered_once(spark, export, tmp_path):
    target = LoadTarget(f"{tmp_path}/s", "sale")
    nightly.nightly_load_restatement(spark, export, target, LoadTarget(f"{tmp_path}/c", "claim"))
    assert rows(nightly.recover_rejected_sales(spark, export, target)) == [
        ("N3", D(2024, 3, 1), "S1", "P2", 1000),
        ("N4", D(2024, 3, 5), "S1", "P1", 2),
    ]
    failed = target.lines(spark).where("load like 'respelt-%' and outcome = 'rejected'")
    assert rows(failed.select("sale_id", "reason")) == [("N5", "type"), ("N6", "type"), ("N7", "type")]
    assert rows(nightly.recover_rejected_sales(spark, export, target)) == []
    assert failed.count() == target.lines(spark).where("load like 'respelt-%' and outcome = 'rejected'").count()


def test_recovery_loads_the_feed_first(spark, export):
    assert [row[0] for row in rows(nightly.recover_rejected_sales(spark, export))] == ["N3", "N4"]


def test_constrained_load_cascades(spark):
    products = [*PRODUCTS, ("P6", "Lost", "C9", None, 1.0), ("P1", "One", "C1", None, 1.0), (None, "x", None, None, None)]
    sales = [*SALES, SALES[0], ("Y1", None, "S1", "P6", 1), ("Y2", None, None, None, None), ("Y3", None, "S12345", None, 1)]
    claims = [*CLAIMS, ("K8", None, "Y1", None), ("K9", None, "Y2", "x" * 51), ("K9", None, "Y2", None)]
    t = edge_tables(spark, products=products, store_sales=sales, warranty_claims=claims)
    assert rows(constrained.load_constrained_tables(spark, t, "bounded")) == [
        ("categories", 3, 0, 0, 3),
        ("products", 8, 2, 1, 5),
        ("store_sales", 12, 2, 1, 9),
        ("stores", 4, 0, 0, 4),
        ("warranty_claims", 10, 3, 0, 7),
    ]
    assert rows(spark.table("bounded.products").where("product_id = 'P1'")) == [("P1", "One", "C1", None, 1.0)]
    reasons = spark.table("bounded.store_sales_quarantine").select("sale_id", "reason", "copies")
    assert rows(reasons) == [("X1", "repeated_key", 1), ("Y1", "unknown_product_id", 1), ("Y3", "store_id_too_long", 1)]
    assert rows(spark.table("bounded.warranty_claims_quarantine").select("claim_id", "reason")) == [
        ("K6", "unknown_sale_id"),
        ("K8", "unknown_sale_id"),
        ("K9", "repair_status_too_long"),
    ]


def test_only_rows_that_may_share_a_key_are_compared(spark, tmp_path):
    checked = spark.createDataFrame([("A", 1), ("B", 1), ("B", 2), ("B", None), ("C", None)], "key string, value int")
    single, rivals = constrained.split_rivals(checked, "key", f"{tmp_path}/rivals")
    assert rows(single) == [("A", 1), ("C", None)]
    assert rows(rivals) == [("B", 1), ("B", 2), ("B", None)]
    # Whole rows stay where they are.
    for part in (single, rivals):
        assert "Exchange hashpartitioning" not in part._jdf.queryExecution().executedPlan().toString()


def test_many_shared_keys_are_marked_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(constrained, "fits_broadcast", lambda *_: False)
    checked = spark.createDataFrame([("A", 1), ("B", 1), ("B", 1), (None, 2), (None, None)], "key string, value int")
    single, rivals = constrained.split_rivals(checked, "key", f"{tmp_path}/rivals")
    assert rows(single) == [("A", 1)]
    assert rows(rivals) == [("B", 1), ("B", 1), (None, 2), (None, None)]
    assert all("Join" not in part._jdf.queryExecution().executedPlan().toString() for part in (single, rivals))


def test_only_rows_that_may_share_a_key_are_grouped(spark):
    # Sales made up for the test: exact copies, conflicting versions and missing ids, some of them rejected.
    sales = [
        *[("A", None, "S1", "P1", 1)] * 3, *[("B", None, "S1", "P1", 1)] * 2, ("B", None, None, None, 2), ("C", None, None, None, None),
        *[("D", None, "gone", None, 1)] * 2, ("D", None, "S1", None, 1), ("E", None, "gone", None, 1), *[(None, None, None, None, 1)] * 2,
    ]
    t = edge_tables(spark, store_sales=sales, warranty_claims=[])
    outcome = constrained.load_constrained_tables(spark, t, "grouped").where("table_name = 'store_sales'")
    assert rows(outcome) == [("store_sales", 13, 5, 4, 4)]
    assert rows(spark.table("grouped.store_sales").select("sale_id", "quantity")) == [("A", 1), ("B", 2), ("C", None), ("D", 1)]
    assert rows(spark.table("grouped.store_sales_quarantine").select("sale_id", "quantity", "reason", "copies")) == [
        ("A", 1, "repeated_key", 2),
        ("B", 1, "repeated_key", 2),
        ("D", 1, "unknown_store_id", 2),
        ("E", 1, "unknown_store_id", 1),
        (None, 1, "missing_sale_id", 2),
    ]
    checked = constrained.check_rows(t.sales, STORE_SALES, {"stores": t.stores, "products": t.products})
    assert "Aggregate" not in checked._jdf.queryExecution().optimizedPlan().toString()


def test_repeat_claim_sales(spark):
    t = edge_tables(spark, store_sales=[*SALES, SALES[0]], warranty_claims=[*CLAIMS, CLAIMS[0], ("K9", None, None, None)])
    assert rows(durability.repeat_claim_sales(spark, t)) == [("P1", "One", 1, 1, 1.0, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeat_claim_sales_equals_sql(spark, folder):
    source = data_dir(folder)
    assert_matches_sql(durability.repeat_claim_sales(spark, source), source, durability.REPEAT_CLAIM_SALES_SQL)


def test_claim_development_fills_months(spark):
    found = rows(durability.claim_development(spark, edge_tables(spark)))
    expected = [("Phone", 2023, age, 0, 0, 9, 0.0) for age in range(6)] + [("Phone", 2023, 6, 2, 2, 9, 200 / 9)]
    expected += [("Laptop", 2020, age, 0, 0, 1, 0.0) for age in range(9)] + [("Laptop", 2020, 9, 1, 1, 1, 100.0)]
    assert found == sorted([*expected, ("Laptop", 2024, 0, 1, 1, 4, 25.0)], key=repr)


def test_claim_development_keeps_nameless_categories_together(spark):
    t = edge_tables(spark, categories=[("C1", None), ("C2", None)])
    found = rows(durability.claim_development(spark, t))
    assert [row for row in found if row[1] == 2023 and row[2] == 6] == [(None, 2023, 6, 2, 2, 10, 20.0)]


def test_repeated_products_change_nothing(spark):
    plain, repeated = edge_tables(spark), edge_tables(spark, products=[*PRODUCTS, *PRODUCTS])
    new_sales = spark.createDataFrame([("X90", D(2024, 1, 9), "S2", "P5", 3)], plain.sales.schema)
    new_claims = spark.createDataFrame([("K1", None, "X1", None), ("K2", None, "X1", None)], plain.claims.schema)
    for report in (lambda t: nightly.restated_months(t, new_sales, new_claims), lambda t: durability.repeat_claim_sales(spark, t)):
        assert rows(report(plain)) == rows(report(repeated)) != []
