"""Keys added to loaded tables: which are refused, and what later appends are checked for."""

import datetime as dt

import pytest

from shopfloor.plans.keys import Key, KeyedTables, KeyViolation, add_table_keys, append_rows
from shopfloor.schema import SPECS
from tests.edge_fixture import CLAIMS, PRODUCTS, SALES, edge_tables

DAY = dt.date(2024, 1, 1)


def test_all_nine_keys(spark):
    # Made up to break some keys: a repeated and two missing products, a sale of an unknown store.
    products = [*PRODUCTS, PRODUCTS[0], (None, "a", None, None, 1.0), (None, "b", "c1", None, 1.0)]
    sales = [*SALES, ("X9", DAY, "S1 ", "P1", 1), ("X10", DAY, None, None, 1)]
    report = add_table_keys(spark, edge_tables(spark, products=products, store_sales=sales))
    assert {tuple(row) for row in report.collect()} == {
        ("stores", "store_id", "primary", None, 0, True),
        ("categories", "category_id", "primary", None, 0, True),
        ("products", "product_id", "primary", None, 4, False),
        ("store_sales", "sale_id", "primary", None, 0, True),
        ("warranty_claims", "claim_id", "primary", None, 0, True),
        ("products", "category_id", "foreign", "categories", 1, False),
        ("store_sales", "store_id", "foreign", "stores", 1, False),
        # Every product exists, but their key was refused.
        ("store_sales", "product_id", "foreign", "products", 0, False),
        ("warranty_claims", "sale_id", "foreign", "store_sales", 1, False),
    }


def test_appends_follow_the_recorded_keys(spark, tmp_path):
    t = edge_tables(spark, warranty_claims=CLAIMS[:5])
    keyed = KeyedTables(str(tmp_path))

    def append(table, *rows):
        append_rows(spark, t, keyed, table, spark.createDataFrame(rows, SPECS[table].schema))

    append("store_sales", ("X1", DAY, "S1", "P1", 1))
    assert [key.name for key in keyed.keys(spark)] == []
    refused = {row.column_name for row in add_table_keys(spark, t, keyed).where("not added").collect()}
    assert refused == {"sale_id"}, "the appended row repeats a sale, so its key and references to it are refused"
    keys = (Key("warranty_claims", "claim_id"), Key("store_sales", "store_id", "stores"))
    assert add_table_keys(spark, t, keyed, keys).where("added").count() == 2
    assert len(keyed.keys(spark)) == 7

    for rows in ([("X20", DAY, "S9", "P1", 1)], [("X20", DAY, "S1", "P1", 1), ("X21", DAY, "S1", "p1", 1)]):
        with pytest.raises(KeyViolation):
            append("store_sales", *rows)
    append("store_sales", ("X20", DAY, None, "P1", 1))
    for rows in ([CLAIMS[0]], [("K9", None, "X1", None)] * 2, [(None, None, "X1", None)]):
        with pytest.raises(KeyViolation):
            append("warranty_claims", *rows)
    append("warranty_claims", ("K9", None, "X1", None))
    with pytest.raises(KeyViolation):
        append("warranty_claims", ("K9", None, "X1", None))
    assert keyed.with_appends(spark, t).claims.count() == 6

    keyed.drop_key(spark, "warranty_claims", "claim_id")
    append("warranty_claims", ("K9", None, "X1", None))
    assert keyed.with_appends(spark, t).claims.count() == 7
    assert keyed.with_appends(spark, t).sales.count() == len(SALES) + 2
    with pytest.raises(ValueError):
        keyed.drop_key(spark, "warranty_claims", "claim_id")
