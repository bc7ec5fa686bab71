"""Item-set cleaning and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_item_set(items: Column | str) -> Column:
    """Turn a raw item list into a transaction: a sorted set.

    Null lists become empty, null elements and repeats are dropped, and the
    rest is sorted ascending in binary string order. Codes are compared
    exactly, so case and white-space variants stay distinct items.
    """
    items = F.col(items) if isinstance(items, str) else items
    safe = F.coalesce(items, F.array())
    return F.sort_array(F.array_distinct(F.array_compact(safe)))


def itemset_key(items: Column | str) -> Column:
    """Comma-joined itemset, handy as a flat display key."""
    items = F.col(items) if isinstance(items, str) else items
    return F.array_join(items, ",")
