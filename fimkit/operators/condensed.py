"""Condensed representations of frequent itemsets: closed and maximal ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def immediate_subsets(itemsets: DataFrame) -> DataFrame:
    """For every itemset of size >= 2, its subsets with one item removed: ``(sub, sup_freq)``."""
    big = itemsets.where(F.col("k") >= 2)
    subs = F.transform(
        F.sequence(F.lit(0), F.col("k") - 1),
        lambda i: F.filter("items", lambda x, j: j != i),
    )
    return big.select(F.explode(subs).alias("sub"), F.col("freq").alias("sup_freq"))


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets with no frequent proper superset of the same count.

    Checking immediate supersets suffices: if some superset has equal count,
    every set between them does too, including a one-item extension.
    """
    subs = immediate_subsets(itemsets)
    equal = subs.join(itemsets.select(F.col("items").alias("sub"), "freq"), "sub").where(
        F.col("freq") == F.col("sup_freq")
    )
    return itemsets.join(equal.select(F.col("sub").alias("items")).distinct(), "items", "left_anti")


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent itemsets contained in no larger frequent itemset (immediate supersets suffice)."""
    subs = immediate_subsets(itemsets).select(F.col("sub").alias("items")).distinct()
    return itemsets.join(subs, "items", "left_anti")
