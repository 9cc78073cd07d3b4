"""Properties that hold for any tables, checked on generated ones (all rows made up)."""

import datetime as dt
from dataclasses import replace

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopfloor.plans import  warranty
from shopfloor.schema import SPECS
from shopfloor.sources.tables import RetailTables

STORE_IDS = ["S1", "S2", "S3"]
PRODUCT_IDS = ["P1", "P2", "P3"]

sale_rows = st.lists(
    st.tuples(
        st.sampled_from(["X1", "X2", "X3", "X4", "X5", "X6"]),  # repeated sale ids on purpose
        st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2024, 12, 31))),
        st.one_of(st.none(), st.sampled_from(STORE_IDS + ["S9"])),  # S9 is an orphan store id
        st.one_of(st.none(), st.sampled_from(PRODUCT_IDS + ["P9"])),
        st.one_of(st.none(), st.integers(-1, 20)),
    ),
    min_size=1,
    max_size=30,
)
claim_rows = st.lists(
    st.tuples(
        st.sampled_from(["K1", "K2", "K3", "K4"]),
        st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2025, 6, 30))),
        st.one_of(st.none(), st.sampled_from(["X1", "X2", "X3", "X7"])),
        st.one_of(st.none(), st.sampled_from(["Paid Repaired", "Warranty Void", "paid repaired"])),
    ),
    max_size=15,
)


def make_tables(spark, sales, claims):
    frames = {
        "stores": [("S1", "A", "c", "USA"), ("S2", "B", "c", "USA"), ("S3", "C", None, None)],
        "categories": [("C1", "Phone")],
        "products": [("P1", "One", "C1", dt.date(2019, 1, 1), 10.0), ("P2", "Two", "C1", None, 2.5), ("P3", "Three", None, dt.date(2021, 5, 31), None)],
        "store_sales": sales,
        "warranty_claims": claims,
    }
    df = {n: spark.createDataFrame(rows, SPECS[n].schema) for n, rows in frames.items()}
    return RetailTables(df["stores"], df["categories"], df["products"], df["store_sales"], df["warranty_claims"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(sales=sale_rows, claims=claim_rows)
def test_status_counts_add_up_to_all_claims(spark, sales, claims):
    t = make_tables(spark, sales, claims)
    assert sum(r["claim_count"] for r in warranty.claims_per_status(spark, t).collect()) == len(claims)
