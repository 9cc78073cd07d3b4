"""Broadcasts behind a measured size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import DEFAULT_BROADCAST_MAX_ROWS, fits_broadcast


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its count and size prove it small; otherwise leave it to a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def keys_present(
    big: DataFrame,
    candidates: DataFrame,
    key: str,
    max_rows: int = DEFAULT_BROADCAST_MAX_ROWS,
    small: bool | None = None,
) -> DataFrame:
    """The distinct candidate keys that also occur in ``big``.

    Used by loads to look up a small batch of new ids in a large table: when the
    candidate set is proven small it is broadcast, so the large table is filtered where
    it is read instead of being shuffled. ``small`` passes a proof made by the caller
    (for instance a count of the rows the candidates come from); None counts here.
    """
    wanted = candidates.select(key).where(F.col(key).isNotNull()).distinct()
    if small is None:
        wanted = broadcast_if_bounded(wanted, max_rows)
    elif small:
        wanted = F.broadcast(wanted)
    return big.select(key).join(wanted, key, "left_semi").distinct()
