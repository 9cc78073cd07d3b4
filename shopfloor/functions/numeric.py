"""Exact ratios and revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def revenue(quantity: Column, price: Column) -> Column:
    """Revenue of a sale line: units times list price (NULL if either is NULL)."""
    return quantity.cast("double") * price


def half_up_ratio(numerator: Column, denominator: Column, factor: int = 100, scale: int = 2) -> Column:
    """``factor * numerator / denominator`` for integer columns, rounded half away from zero.

    The result is a ``decimal(10, scale)``; it is NULL when the denominator is 0 or NULL,
    and when the ratio does not fit that type (one absurd group must not abort a run).
    The rounding is done in whole numbers, so it is exact for any count: with
    ``a = 2 * |n| * factor * 10**scale + |d|`` and ``b = 2 * |d|``, the rounded value in
    units of ``10**-scale`` is ``floor(a / b)``, computed as ``(a - a mod b) / b``.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    units = factor * 10**scale
    a = F.lit(2) * F.abs(n) * F.lit(units) + F.abs(d)
    b = F.lit(2) * F.abs(d)
    whole = (a - F.pmod(a, b)).cast(T.DecimalType(38, 0)) / b.cast(T.DecimalType(38, 0))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -whole).otherwise(whole)
    scaled = signed / F.lit(10**scale).cast(T.DecimalType(38, 0))
    return F.when(d != 0, scaled.try_cast(T.DecimalType(10, scale)))


def half_up_sql(numerator: str, denominator: str, factor: int = 100, scale: int = 2) -> str:
    """The same exact rounding as :func:`half_up_ratio`, as a DuckDB SQL expression.

    Used by the reference SQL that states what an analysis returns.
    """
    units = factor * 10**scale
    n, d = f"({numerator})", f"({denominator})"
    return (
        f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((2 * {units} * abs({n}) + abs({d})) // (2 * abs({d}))) / {10**scale} AS DECIMAL(10,{scale})) END"
    )
