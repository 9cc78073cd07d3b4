"""Queries without an exact SQL statement: checked against brute force or held-out data."""

import datetime as dt
from collections import defaultdict

import duckdb

from shopfloor.plans import forecast, warranty
from tests.helpers import data_dir, duckdb_rows

EXACT_DISTINCT = """
SELECT st.country, CAST(year(s.sale_date) AS INTEGER) AS year_sold, COUNT(DISTINCT s.product_id) AS n
FROM store_sales s JOIN stores st ON s.store_id = st.store_id
GROUP BY st.country, year(s.sale_date)
"""


DELAYS = """
SELECT c.category_name, date_diff('day', s.sale_date, w.claim_date) AS delay
FROM warranty_claims w JOIN store_sales s ON w.sale_id = s.sale_id
JOIN products p ON s.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id
WHERE w.claim_date IS NOT NULL AND s.sale_date IS NOT NULL
"""


def test_claim_delay_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    _, rows = duckdb_rows(folder, DELAYS)
    groups = defaultdict(list)
    for name, delay in rows:
        groups[name].append(delay)
    got = warranty.claim_delay_quantiles(spark, folder).collect()
    assert {r["category_name"] for r in got} == set(groups)
    for r in got:
        delays = sorted(groups[r["category_name"]])
        n = len(delays)
        assert r["n_pairs"] == n
        for value, q in ((r["p50_days"], 0.5), (r["p90_days"], 0.9)):
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks, "a returned quantile must be a delay of the group"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_forecast_beats_flat_level_on_held_out_year(spark):
    folder = data_dir("sf0.1")
    until = dt.date(2024, 1, 1)
    predicted = forecast.category_demand_forecast(spark, folder, horizon=12, until=until).collect()
    assert predicted
    con = duckdb.connect()
    for t in ("store_sales", "products", "categories"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    actual = {
        (cid, m): u
        for cid, m, u in con.execute(
            """SELECT c.category_id, date_trunc('month', s.sale_date)::DATE, SUM(s.quantity)
               FROM store_sales s JOIN products p USING (product_id) JOIN categories c ON p.category_id = c.category_id
               WHERE s.sale_date >= DATE '2024-01-01' AND s.sale_date < DATE '2025-01-01' GROUP BY ALL"""
        ).fetchall()
    }
    seasonal = flat = 0.0
    for r in predicted:
        truth = actual.get((r["category_id"], r["forecast_month"]), 0)
        seasonal += abs(r["forecast_units"] - truth)
        flat += abs(r["level"] - truth)
    assert seasonal < flat
