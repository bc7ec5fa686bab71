"""Result analysis: support sweeps, size counts, top-k, sweep joins and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fimkit.functions.thresholds import check_support, min_count, min_count_col
from fimkit.operators.counting import default_spread
from fimkit.operators.patterngrowth import pattern_growth

DEFAULT_SUPPORTS = (0.001, 0.002, 0.003, 0.004, 0.005)


def support_sweep(counts: DataFrame, m: Column, supports: Sequence[float] = DEFAULT_SUPPORTS) -> DataFrame:
    """One summary row per support from **one** set of counts.

    ``counts`` is an unfiltered itemset table; ``m`` the transaction count
    (a scalar-subquery column). A single aggregation evaluates every
    threshold with ``count_if``, and ``inline`` turns the one result row into
    one row per support, so every support gets a row even when nothing is
    frequent or the input is empty.
    Returns ``(min_sup, m_rows, min_count, frequent_itemsets)``.
    """
    for s in supports:
        check_support(s)
    m = m.cast("bigint")
    aggs = [F.count_if(F.col("freq") >= min_count_col(s, m)).alias(f"_n{j}") for j, s in enumerate(supports)]
    one = counts.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(s)).alias("min_sup"),
                m.alias("m_rows"),
                min_count_col(s, m).alias("min_count"),
                F.col(f"_n{j}").cast("bigint").alias("frequent_itemsets"),
            )
            for j, s in enumerate(supports)
        ]
    )
    return one.select(F.inline(rows))


def grown_sweep(codes: DataFrame, m: int, max_k: int, supports: Sequence[float] = DEFAULT_SUPPORTS, items_col: str = "codes") -> DataFrame:
    """The same summary from pattern growth: one search at the lowest support, for itemsets of at most ``max_k`` items."""
    found = pattern_growth(codes, min_count(min(supports), m), max_k, items_col, default_spread(codes))
    return support_sweep(found, F.lit(m), supports)


def count_by_size(itemsets: DataFrame) -> DataFrame:
    """Itemsets per size plus a total row (``k`` null), as ``(k, itemsets)``.

    The total row is always present, 0 for an empty input.
    """
    per_size = itemsets.groupBy("k").agg(F.count(F.lit(1)).alias("itemsets"))
    total = itemsets.agg(F.count(F.lit(1)).alias("itemsets")).select(F.lit(None).cast("int").alias("k"), "itemsets")
    return per_size.select(F.col("k").cast("int"), F.col("itemsets").cast("bigint")).unionByName(total)


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent itemsets, sizes mixed; ties by ``k`` then ``items``.

    Global top-k: Spark plans ``orderBy + limit`` as ``TakeOrderedAndProject``,
    a per-task heap of ``n`` rows merged at the end, never a full sort.
    """
    top = itemsets.orderBy(F.desc("freq"), F.asc("k"), F.asc("items")).limit(n)
    w = Window.orderBy(F.desc("freq"), F.asc("k"), F.asc("items"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "items", "k", "freq")


def top_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of each group in ``order``, with a 1-based rank column.

    ``row_number() <= n`` over a group window: Spark plans it with a
    group-limit that trims each group to ``n`` rows before the shuffle
    (``WindowGroupLimit``), so a hot group costs ``n`` rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def top_per_support(counts: DataFrame, m: Column, supports: Sequence[float] = DEFAULT_SUPPORTS, n: int = 10) -> DataFrame:
    """The ``n`` most frequent itemsets at each support: ``(min_sup, rank, items, k, freq)``. They are ranked once."""
    at = F.explode(F.array(*(F.struct(F.lit(float(s)).alias("min_sup"), min_count_col(s, m).alias("least")) for s in supports)))
    reached = top_itemsets(counts, n).select("*", at.alias("at")).where(F.col("freq") >= F.col("at.least"))
    return reached.select("at.min_sup", "rank", "items", "k", "freq")


def top_itemsets_per_size(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` per size: ``(k, rank, items, freq)``, ties by ``items``."""
    ranked = top_per_group(itemsets, ["k"], [F.desc("freq"), F.asc("items")], n)
    return ranked.select("k", "rank", "items", "freq")


def first_by(df: DataFrame, n: int, key: str) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, which must not be null; equal keys must mean equal rows.

    The last key is found from that column alone and then filters the scan, so
    that only the chosen rows are read in full and encoded.
    """
    last = df.select(key).orderBy(key).limit(n).agg(F.max(key)).scalar()
    return first_n(df.where(F.col(key) <= last), n, [key])


def first_n(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """A deterministic sample: the first ``n`` rows by an explicit key.

    Planned as ``TakeOrderedAndProject`` (a per-task heap of ``n`` rows), so
    only ``n`` rows per task cross the network. A key is required: scan
    order depends on file layout and is not a stable "first".
    """
    if not order_by:
        raise ValueError("first_n needs an ordering key")
    return df.orderBy(*order_by).limit(n)


def compare_sweeps(left: DataFrame, right: DataFrame, metric: str = "frequent_itemsets") -> DataFrame:
    """Inner-join two sweeps on ``(min_sup, min_count)`` with ``ratio = right / left``.

    ``ratio`` is null when the left metric is 0 or either side is null.
    """
    l = left.select("min_sup", "min_count", "m_rows", F.col(metric).alias("left_itemsets"))
    r = right.select("min_sup", "min_count", F.col(metric).alias("right_itemsets"))
    joined = l.join(r, ["min_sup", "min_count"], "inner")
    ratio = F.when(F.col("left_itemsets") != 0, F.col("right_itemsets") / F.col("left_itemsets"))
    return joined.select(
        "min_sup", "min_count", "m_rows", "left_itemsets", "right_itemsets", ratio.cast("double").alias("ratio")
    )


def reconcile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Label every itemset found by either miner: match, count_differs, left_only, right_only."""
    l = left.select("items", F.col("k").alias("_lk"), F.col("freq").alias("left_freq"))
    r = right.select("items", F.col("k").alias("_rk"), F.col("freq").alias("right_freq"))
    j = l.join(r, "items", "full_outer")
    status = (
        F.when(F.col("left_freq").isNull(), F.lit("right_only"))
        .when(F.col("right_freq").isNull(), F.lit("left_only"))
        .when(F.col("left_freq") == F.col("right_freq"), F.lit("match"))
        .otherwise(F.lit("count_differs"))
    )
    return j.select(
        "items",
        F.coalesce("_lk", "_rk").cast("int").alias("k"),
        "left_freq",
        "right_freq",
        status.alias("status"),
    )


def differences(left: DataFrame, right: DataFrame, buckets: int = 1024) -> DataFrame:
    """Itemsets on which two miners disagree, as :func:`reconcile` lists them.

    Each side is reduced to one digest per bucket of itemsets, which doesn't
    depend on their order. Only buckets whose digests differ are compared
    itemset by itemset, so equal results cost one small join.
    """
    place = F.pmod(F.xxhash64("items"), F.lit(buckets)).alias("bucket")

    def digests(found: DataFrame) -> DataFrame:
        row = F.xxhash64("items", F.col("k").cast("int"), F.col("freq").cast("long")).cast("decimal(38,0)")
        return found.groupBy(place).agg(F.struct(F.count("*"), F.sum(row)).alias("digest"))

    both = digests(left).withColumnRenamed("digest", "l").join(digests(right).withColumnRenamed("digest", "r"), "bucket", "full_outer")
    unequal = both.where(~F.col("l").eqNullSafe(F.col("r"))).select(F.collect_list("bucket")).scalar()
    inside = F.array_contains(unequal, F.pmod(F.xxhash64("items"), F.lit(buckets)))
    return reconcile(left.where(inside), right.where(inside)).where("status <> 'match'")
