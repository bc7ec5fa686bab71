"""Shape of transaction tables and of raw numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transaction_profile(tx: DataFrame, items_col: str = "items") -> DataFrame:
    """One row ``(m, n, avg_len, max_len)``.

    ``m`` counts all rows, ``n`` distinct items (exact), ``avg_len`` the mean
    array size (a null array counts as 0), ``max_len`` the largest. Empty
    input gives ``m = 0, n = 0`` and null length statistics. ``n`` comes
    from a separate grouped distinct (partial aggregation per task) joined
    back as a scalar subquery, not from a ``count(distinct)`` that would
    funnel every item through one task.
    """
    size = F.coalesce(F.size(items_col), F.lit(0))
    sized = tx.select(F.when(F.col(items_col).isNull(), F.lit(0)).otherwise(size).alias("_len"))
    n = tx.select(F.explode(items_col).alias("_item")).where(F.col("_item").isNotNull()).distinct()
    n_col = n.select(F.count(F.lit(1))).scalar()
    return sized.agg(
        F.count(F.lit(1)).cast("bigint").alias("m"),
        n_col.cast("bigint").alias("n"),
        F.avg("_len").cast("double").alias("avg_len"),
        F.max("_len").cast("int").alias("max_len"),
    )


def candidate_load(tx: DataFrame, items_col: str = "items") -> DataFrame:
    """Transactions and item-plus-pair candidates per set size: ``(length, transactions, candidates)``."""
    lens = tx.select(F.size(items_col).cast("int").alias("length"))
    g = lens.groupBy("length").agg(F.count(F.lit(1)).alias("transactions"))
    L = F.col("length").cast("bigint")
    return g.select("length", "transactions", (F.col("transactions") * L * (L + 1) / 2).cast("bigint").alias("candidates"))


def feature_quality(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: rows, nulls, NaN, distinct valid values, min and max.

    Two aggregation levels instead of 28 ``count(distinct)`` (which Spark
    would plan as an ``Expand`` replicating every row per feature): first
    group by ``(feature, value)`` with map-side combining, then per feature.
    Grouping normalises -0.0 to 0.0 and NaN to one key.
    """
    wide = df.select(*[F.col(f).cast("double").alias(f) for f in features])
    long = wide.unpivot([], list(features), "feature", "x")
    per_value = long.groupBy("feature", "x").agg(F.count(F.lit(1)).alias("c"))
    valid = F.col("x").isNotNull() & ~F.isnan("x")
    out = per_value.groupBy("feature").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("x").isNull(), F.col("c")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.isnan("x"), F.col("c")).otherwise(0)).cast("bigint").alias("nans"),
        F.count_if(valid).cast("bigint").alias("distinct_values"),
        F.min(F.when(valid, F.col("x"))).alias("min_value"),
        F.max(F.when(valid, F.col("x"))).alias("max_value"),
    )
    return out
