"""New sales and their claims, read by one stream: equal to a batch whichever feed runs ahead."""
from shopfloor.streaming import matches
from tests.helpers import assert_matches_sql, data_dir


def test_registered_stream_on_odd_rows(spark):
    folder = data_dir("odd")
    assert_matches_sql(matches.stream_sales_with_claims(spark, folder), folder, matches.STREAM_SALES_WITH_CLAIMS_SQL)
