"""Expected rows on the edge fixture, worked out by hand from the business rules."""

import datetime as dt
from decimal import Decimal

import pytest

from shopfloor.plans import  warranty
from tests.edge_fixture import AS_OF, edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(df, expected):
    got = rows(df)
    assert sorted(got, key=repr) == sorted(expected, key=repr), got


def test_stores_without_claims(t, spark):
    same(warranty.stores_without_claims(spark, t), [("S3", "Gamma", "Leeds", "UK"), ("S4", "Delta", "Lyon", "France")])
    assert rows(warranty.stores_without_claims_count(spark, t)) == [(2,)]


def test_claim_status_share(t, spark):
    assert rows(warranty.claim_status_share(spark, t)) == [(Decimal("33.33"),)]


def test_claims_in_year(t, spark):
    assert rows(warranty.claims_in_year(spark, t)) == [(1,)]


def test_claims_within_days_counts_claims_before_the_sale(t, spark):
    assert rows(warranty.claims_within_days(spark, t)) == [(3,)]
    assert rows(warranty.claims_within_days_after_sale(spark, t)) == [(2,)]


def test_claims_on_recent_launches(t, spark):
    same(warranty.claims_on_recent_launches(spark, t, as_of=AS_OF), [(2, "One"), (1, "Book Pro"), (1, "Mid")])


def test_claims_per_category(t, spark):
    same(warranty.claims_per_category(spark, t, as_of=AS_OF), [(3, "Phone"), (1, "Laptop")])
    same(warranty.top_category_by_claims(spark, t, as_of=AS_OF), [(3, "Phone")])


def test_claim_rate_per_country(t, spark):
    assert rows(warranty.claim_rate_per_country(spark, t)) == [(14, 6, "USA", Decimal("42.86"))]


def test_claims_per_price_band_keeps_the_gap_band(t, spark):
    same(
        warranty.claims_per_price_band(spark, t, as_of=AS_OF),
        [(2, "low-price"), (1, "medium-price"), (1, "high-price"), (2, None)],
    )


def test_top_store_by_status(t, spark):
    assert rows(warranty.top_store_by_status(spark, t)) == [("S1", 3, 1, Decimal("0.33"))]


def test_claims_per_status(t, spark):
    same(warranty.claims_per_status(spark, t), [("Covered", 3), ("Paid Repaired", 2), ("Warranty Void", 2)])


def test_date_order_audit(t, spark):
    from shopfloor.plans import quality

    same(quality.date_order_audit(spark, t), [("claim_before_sale", 1), ("sale_before_launch", 1)])
