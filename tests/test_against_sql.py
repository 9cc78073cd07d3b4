"""Each analysis against its DuckDB reference SQL, on a scale-factor data set and the odd one."""

import pytest

from shopfloor.plans import loads, quality, warranty
from shopfloor.sources import tables
from tests.helpers import data_dir, duckdb_rows


def test_duckdb_reads_tables():
    _, rows = duckdb_rows(data_dir("sf0.001"), "SELECT COUNT(*) FROM store_sales")
    assert rows[0][0] > 0


@pytest.fixture()
def no_broadcast(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture(scope="module")
def paired_tables(spark, tmp_path_factory):
    from shopfloor.sources.tables import read_retail_tables

    folder = data_dir("odd")
    location = str(tmp_path_factory.mktemp("pairs") / "claim_sales")
    return warranty.with_claim_sales(spark, read_retail_tables(spark, folder), location)
