"""Joins of a large table with a lookup table of bounded, checked size.

Dimension and reference tables (products, sales people, calendar days,
associate-years) do not grow with the order data, but nothing guarantees an
upper bound in advance.  ``lookup_join`` counts the lookup side (cheap: it is
small and usually already materialised) and broadcasts it only below a row
limit; above it, the join stays a shuffle join, where adaptive execution can
still split skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT_CONF = "salesmart.lookup.broadcastRowLimit"
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_row_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROW_LIMIT_CONF, str(DEFAULT_BROADCAST_ROW_LIMIT)))


def bounded(lookup: DataFrame, row_limit: int | None = None) -> DataFrame:
    """``lookup`` marked for broadcast when its row count is within the limit."""
    limit = broadcast_row_limit(lookup) if row_limit is None else row_limit
    if lookup.limit(limit + 1).count() <= limit:
        return F.broadcast(lookup)
    return lookup


def lookup_join(
    large: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    row_limit: int | None = None,
) -> DataFrame:
    """Join ``large`` with ``lookup``, broadcasting ``lookup`` only when its size is proven small."""
    return large.join(bounded(lookup, row_limit), on, how)
