"""One-pass itemset counting and support filters.

The itemset table used by every miner is ``(items array, k int, freq bigint)``
with ``items`` sorted ascending (binary string order for labels).

:func:`itemset_counts` is the single-scan counter: every transaction emits
its items and its unordered pairs of distinct items with two generators
(``posexplode`` then ``explode(slice(...))``), and one hash aggregation
counts both sizes. The partial (map-side) aggregation collapses hot items
and pairs inside each task before the shuffle, so a key held by a third of
all transactions costs one row per task, not one row per transaction.
A transaction of ``L`` items emits ``L(L+1)/2`` rows, which is why
:func:`spread` can rebalance input before the generators: input splits
are sized by bytes, not by this quadratic fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimkit.functions.bins import decode_item
from fimkit.functions.itemsets import clean_item_set
from fimkit.functions.thresholds import min_count_col
from fimkit.operators import pairmatrix

ITEMSET_COLUMNS = ("items", "k", "freq")


def spread(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Round-robin ``df`` over ``num_partitions`` tasks when it has fewer.

    Used before the quadratic generators. Input that already has at least
    that many splits (a large table) is left alone, so no shuffle is added
    where the scan already parallelises.
    """
    if not num_partitions or num_partitions <= 1:
        return df
    if df.rdd.getNumPartitions() >= num_partitions:
        return df
    return df.repartition(num_partitions)


def default_spread(df: DataFrame) -> int:
    """A sensible task count for counting: twice the cluster's default parallelism."""
    return 2 * df.sparkSession.sparkContext.defaultParallelism


def normalize(tx: DataFrame, items_col: str = "items", keep: Sequence[str] = ()) -> DataFrame:
    """Transactions as sorted sets: nulls become empty, null items and repeats go."""
    return tx.select(*keep, clean_item_set(items_col).alias(items_col))


def candidate_pairs(df: DataFrame, items_col: str, by: Sequence[str], with_self: bool) -> DataFrame:
    """Rows ``(by..., a, b)`` for ``a <= b`` (``with_self``) or ``a < b`` drawn from one sorted set."""
    offset = 1 if with_self else 2
    exploded = df.select(*by, items_col, F.posexplode(items_col).alias("_pos", "a"))
    rest = F.slice(items_col, F.col("_pos") + offset, F.size(items_col))
    return exploded.select(*by, "a", F.explode(rest).alias("b"))


def itemset_counts(
    tx: DataFrame,
    items_col: str = "items",
    by: Sequence[str] = (),
    clean: bool = True,
    num_partitions: int | None = None,
    n_items: int | None = None,
) -> DataFrame:
    """Count every item (k = 1) and every unordered pair of distinct items (k = 2).

    One scan, two generators, one aggregation. ``by`` keeps grouping columns
    (a run, a class, a day, a customer) so one pass counts per group.
    With ``clean=False`` the items must already be sorted sets (encoded
    transactions are: one item per feature). If items are whole numbers below
    ``n_items``, pairs are counted as matrix products and none is written out.
    Returns ``(*by, items, k, freq)``.
    """
    items = clean_item_set(items_col) if clean else F.col(items_col)
    base = spread(tx.select(*by, items.alias("_items")), num_partitions)
    if n_items is None:
        pairs = candidate_pairs(base, "_items", by, with_self=True)
        counts = pairs.groupBy(*by, "a", "b").agg(F.count(F.lit(1)).alias("freq"))
    else:
        counts = pairmatrix.pair_counts(base, "_items", by, n_items)
    single = F.col("a") == F.col("b")
    return counts.select(
        *by,
        F.when(single, F.array("a")).otherwise(F.array("a", "b")).alias("items"),
        F.when(single, F.lit(1)).otherwise(F.lit(2)).alias("k"),
        "freq",
    )


def item_counts(tx: DataFrame, items_col: str = "items", by: Sequence[str] = (), clean: bool = True) -> DataFrame:
    """Transactions containing each item (a repeated scan counts once): ``(*by, items, k=1, freq)``."""
    items = clean_item_set(items_col) if clean else F.col(items_col)
    ex = tx.select(*by, F.explode(items).alias("a"))
    return ex.groupBy(*by, "a").agg(F.count(F.lit(1)).alias("freq")).select(
        *by, F.array("a").alias("items"), F.lit(1).alias("k"), "freq"
    )


def pair_counts(
    tx: DataFrame,
    items_col: str = "items",
    by: Sequence[str] = (),
    clean: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Transactions containing each unordered pair of distinct items: ``(*by, items, k=2, freq)``.

    Transactions with fewer than two items emit nothing (``slice`` past the
    end is empty), so they raise no error.
    """
    items = clean_item_set(items_col) if clean else F.col(items_col)
    base = spread(tx.select(*by, items.alias("_items")), num_partitions)
    pairs = candidate_pairs(base, "_items", by, with_self=False)
    return pairs.groupBy(*by, "a", "b").agg(F.count(F.lit(1)).alias("freq")).select(
        *by, F.array("a", "b").alias("items"), F.lit(2).alias("k"), "freq"
    )


def keep_frequent(tx: DataFrame, min_count: int | Column, items_col: str = "items") -> DataFrame:
    """Transactions without the items that are in fewer than ``min_count`` of them.

    ``items_col`` must hold sorted sets. No pair with such an item can be
    frequent, so dropping them first keeps those pairs out of the shuffle. The
    list of kept items reaches every task as a constant; it is no longer than
    the mean transaction divided by the support, whatever the table's size.
    """
    kept = filter_support(item_counts(tx, items_col, clean=False), min_count).agg(F.collect_list(F.col("items")[0])).scalar()
    return tx.withColumn(items_col, F.array_intersect(items_col, kept))


def transaction_count(tx: DataFrame) -> Column:
    """``m`` as a scalar-subquery column (evaluated lazily inside the consuming plan)."""
    return tx.select(F.count(F.lit(1))).scalar()


def support_threshold(tx: DataFrame, min_support: float) -> Column:
    """Exact ``ceil(min_support * m)`` as a scalar-subquery column."""
    return tx.select(min_count_col(min_support, F.count(F.lit(1)))).scalar()


def filter_support(itemsets: DataFrame, min_count: int | Column) -> DataFrame:
    """Keep itemsets with ``freq >= min_count`` (inclusive)."""
    mc = min_count if isinstance(min_count, Column) else F.lit(int(min_count))
    return itemsets.where(F.col("freq") >= mc)


def filter_size(itemsets: DataFrame, max_k: int) -> DataFrame:
    """Keep itemsets of at most ``max_k`` items."""
    return itemsets.where(F.col("k") <= max_k)


def frequent_itemsets(
    tx: DataFrame,
    min_support: float,
    items_col: str = "items",
    clean: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Frequent items and pairs: one-pass counts filtered at ``ceil(min_support * m)``.

    ``m`` counts every row of ``tx`` (null and empty transactions included).
    """
    counts = itemset_counts(tx, items_col, clean=clean, num_partitions=num_partitions)
    return filter_support(counts, support_threshold(tx, min_support))


def grouped_threshold(tx: DataFrame, by: Sequence[str], min_support: float, rows_col: str) -> DataFrame:
    """Per-group transaction count and exact minimum count: ``(*by, rows_col, min_count)``."""
    return tx.groupBy(*by).agg(F.count(F.lit(1)).alias(rows_col)).select(
        *by, rows_col, min_count_col(min_support, F.col(rows_col)).alias("min_count")
    )


def decode_itemsets(itemsets: DataFrame, features: Sequence[str], stride: int) -> DataFrame:
    """Turn integer item ids back into ``<feature>_q<bin>`` labels, re-sorted as strings."""
    decoded = F.sort_array(F.transform("items", lambda c: decode_item(c, features, stride)))
    return itemsets.withColumn("items", decoded)
