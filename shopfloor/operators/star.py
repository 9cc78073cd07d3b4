"""Sales joined to their dimensions, at whichever grain keeps the shuffle small.

Downstream code always sums ``units`` (and ``n_rows``) and multiplies by dimension
attributes such as ``price``; this works the same on every shape returned here:

* dimensions proven small are joined to sale rows map-side, by broadcast (``units`` is
  then the row's quantity and ``n_rows`` is 1);
* when some dimension is too large to broadcast, sales (already carrying the broadcast
  attributes) are first summed to the requested keys, those attributes and the large
  dimension's join key, which a map-side partial aggregate does before the shuffle; only
  those sums meet the large dimension in a shuffled join.

When every dimension is broadcast, the only shuffle is the caller's own aggregate at its
coarse output grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import RetailTables

JOIN_KEYS = {"stores": "store_id", "products": "product_id", "categories": "category_id"}
MEASURES = ("units", "n_rows")


def sales_at_grain(
    t: RetailTables,
    keys: list[Column],
    dims: dict[str, tuple[list[str], str]],
    sales: DataFrame | None = None,
    after: frozenset[str] = frozenset(),
) -> DataFrame:
    """Sales with ``keys``, ``units``, ``n_rows`` and the requested dimension attributes.

    ``keys`` are named fact-level expressions (``F.col(...)`` or aliased expressions) and
    are the only fact columns guaranteed in the result; ``dims`` maps a dimension name to
    (attribute columns, join type). ``categories`` joins on the product's
    ``category_id``, so ``products`` must then supply that column. Dimensions in
    ``after`` are always joined after the pre-aggregation: use it when their attributes
    are about as many as their keys (a product's name), so a per-row look-up would not
    make the aggregate any smaller.
    """
    sales = t.sales if sales is None else sales
    small = [d for d in dims if t.dim_is_broadcast(d) and d not in after]
    if "categories" in small and "products" in dims and "products" not in small:
        small.remove("categories")
    large = [d for d in dims if d not in small]
    fact_keys = [JOIN_KEYS[d] for d in dims if d != "categories"]
    base = sales.select(
        *keys,
        *fact_keys,
        F.col("quantity").cast("long").alias("units"),
        F.lit(1).cast("long").alias("n_rows"),
    )
    key_names = base.columns[: len(keys)]

    def attach(df: DataFrame, name: str) -> DataFrame:
        columns, how = dims[name]
        key = JOIN_KEYS[name]
        return df.join(t.dim(name).select(key, *[c for c in columns if c != key]), key, how)

    for name in small:
        base = attach(base, name)
    if not large:
        return base
    small_attrs = [c for d in small for c in dims[d][0] if c not in key_names]
    large_keys = [JOIN_KEYS[d] for d in large if d != "categories" or "products" not in large]
    grain = list(dict.fromkeys(key_names + small_attrs + large_keys))
    summed = base.groupBy(*grain).agg(F.sum("units").alias("units"), F.sum("n_rows").alias("n_rows"))
    for name in large:
        summed = attach(summed, name)
    return summed
