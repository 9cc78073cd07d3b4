"""A small hand-built retail data set whose rows sit on the boundaries the analyses test.

Every row is made up for the tests. ``as_of`` is 2024-06-15.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shopfloor.schema import SPECS
from shopfloor.sources.tables import RetailTables

D = dt.date
AS_OF = D(2024, 6, 15)

STORES = [
    ("S1", "Alpha", "Austin", "USA"),  # no sales in 2022
    ("S2", "Beta", "Boston", "USA"),  # ties with S1 on the top-store questions
    ("S3", "Gamma", "Leeds", "UK"),  # sales but no claims
    ("S4", "Delta", "Lyon", "France"),  # no sales
]
CATEGORIES = [("C1", "Phone"), ("C2", "Laptop"), ("C3", "Audio")]  # C3 has no products
PRODUCTS = [
    ("P1", "One", "C1", D(2023, 1, 31), 1000.0),  # top of the low band; month-end launch
    ("P2", "One", "C1", D(2022, 6, 15), 1000.5),  # shared name; price gap; launched on the cutoff
    ("P3", "Book", "C2", D(2019, 1, 1), 2001.0),  # price gap
    ("P4", "Book Pro", "C2", D(2022, 6, 16), 2500.0),  # launched one day inside the cutoff
    ("P5", "Mid", "C2", D(2022, 12, 1), 1001.0),  # bottom of the medium band
]
SALES = [
    ("X1", D(2023, 1, 31), "S1", "P1", 2),  # launch day; two claims
    ("X2", D(2023, 8, 1), "S1", "P1", 3),  # 7 month boundaries, 6 full months
    ("X3", D(2023, 12, 1), "S2", "P2", 4),  # first day of the December range
    ("X4", D(2023, 12, 31), "S2", "P4", 1),  # last day of the December range
    ("X5", D(2024, 1, 1), "S2", "P5", 4),  # just outside the range; weekday tie with X3
    ("X6", D(2020, 3, 2), "S1", "P3", 1),  # inside 5 years, outside 4
    ("X7", D(2022, 6, 1), "S3", "P4", 2),  # before launch
    ("X8", D(2021, 6, 15), "S1", "P3", 1),  # beyond 18 months
]
CLAIMS = [
    ("K1", D(2023, 7, 30), "X1", "Paid Repaired"),  # day 180
    ("K2", D(2023, 7, 31), "X1", "Warranty Void"),  # day 181
    ("K3", D(2023, 11, 30), "X3", "Paid Repaired"),  # the day before its sale
    ("K4", D(2020, 12, 31), "X6", "Covered"),  # last day of 2020
    ("K5", None, "X4", "Warranty Void"),  # in the status share's numerator only
    ("K6", D(2024, 2, 1), "X99", "Covered"),  # orphan
    ("K7", D(2024, 1, 10), "X5", "Covered"),  # ordinary
]


def edge_tables(spark: SparkSession, **overrides) -> RetailTables:
    rows = {
        "stores": STORES,
        "categories": CATEGORIES,
        "products": PRODUCTS,
        "store_sales": SALES,
        "warranty_claims": CLAIMS,
    }
    rows.update(overrides)
    frames = {name: spark.createDataFrame(data, SPECS[name].schema) for name, data in rows.items()}
    return RetailTables(
        stores=frames["stores"],
        categories=frames["categories"],
        products=frames["products"],
        sales=frames["store_sales"],
        claims=frames["warranty_claims"],
    )
