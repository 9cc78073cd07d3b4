"""Column helpers: exact rounding, calendar arithmetic."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopfloor.functions.dates import add_months_to, month_diff
from shopfloor.functions.numeric import half_up_ratio


def expected_ratio(n, d, factor=100):
    if d == 0:
        return None
    q = Fraction(factor * n, d)
    sign = -1 if q < 0 else 1
    value = sign * (Decimal(abs(q.numerator)) / Decimal(q.denominator)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 8 else None  # outside decimal(10,2)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**7, 10**7)), min_size=1, max_size=40))
def test_half_up_ratio_is_exact(spark, pairs):
    # Include values that sit exactly on a rounding half.
    pairs = pairs + [(1, 200), (1, 8), (-1, 8), (200005, 2 * 10**6), (0, 5), (3, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [expected_ratio(n, d) for n, d in pairs]


def test_add_months_matches_spark(spark):
    days = [dt.date(2020, 2, 29), dt.date(2024, 1, 31), dt.date(2023, 3, 31), dt.date(2025, 1, 1), dt.date(2019, 12, 15)]
    for shift in (-60, -48, -36, -24, -12, -1, 1, 13):
        df = spark.createDataFrame([(d,) for d in days], "d date")
        got = [r[0] for r in df.select(F.add_months("d", shift)).collect()]
        assert got == [add_months_to(d, shift) for d in days]


def test_month_diff_counts_boundaries(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 31), dt.date(2023, 8, 1))], "a date, b date")
    assert df.select(month_diff(F.col("a"), F.col("b"))).first()[0] == 7


def test_scale_settings_grow_with_volume():
    from shopfloor.session import scale_settings

    small = scale_settings(50 * 1024**2, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 102400
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
