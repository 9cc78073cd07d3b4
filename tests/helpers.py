"""Comparison helpers: a Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "stores",
    "categories",
    "products",
    "store_sales",
    "warranty_claims",
    "sale_feed",
    "claim_feed",
)


def data_dir(name: str) -> str:
    """Folder of one test data set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal(1).scaleb(-min(digits, 6)))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def close_multisets(a: list[tuple], b: list[tuple], rel: float = 1e-9) -> bool:
    """Multiset equality where doubles may differ by a relative ``rel``."""
    if len(a) != len(b):
        return False

    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, str(v)) for v in r)

    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=1e-9):
                    return False
            elif u != v:
                return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark result equals the SQL result (same columns, same multiset)."""
    cols, got = spark_rows(df)
    names, want = duckdb_rows(folder, sql)
    assert cols == names, f"columns differ: {cols} vs {names}"
    if not close_multisets(got, want, rel):
        a, b = as_multiset(got, 4), as_multiset(want, 4)
        raise AssertionError(
            f"results differ: {len(got)} vs {len(want)} rows; only spark: {list((a - b).items())[:5]}; "
            f"only sql: {list((b - a).items())[:5]}"
        )
    return len(got)
