"""Frequent itemsets of every size by pattern growth.

The threshold is the exact decimal ``ceil(min_support * m)``. Transactions are
cleaned into sets first; null and empty ones count towards ``m``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fimkit.functions.itemsets import clean_item_set
from fimkit.functions.thresholds import min_count as exact_min_count
from fimkit.operators.patterngrowth import pattern_growth


def fp_growth(
    tx: DataFrame,
    min_support: float | None = None,
    m: int | None = None,
    min_count: int | None = None,
    items_col: str = "items",
    max_k: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Frequent itemsets of every size as ``(items, k, freq)``, items sorted.

    Give ``min_support`` (the threshold is then exact ``ceil(min_support * m)``)
    or an explicit ``min_count``. ``m`` is the transaction count; it is
    computed when not given. ``max_k`` limits the size of the itemsets.
    """
    clean = tx.select(clean_item_set(items_col).alias("items"))
    if min_count is None:
        if min_support is None:
            raise ValueError("give min_support or min_count")
        min_count = exact_min_count(min_support, clean.count() if m is None else m)
    return pattern_growth(clean, int(min_count), max_k, num_partitions=num_partitions)
