"""Count items and pairs of encoded transactions as matrix products.

With a 0/1 matrix ``X`` that has a row for each transaction and a column for
each item, ``X' X`` holds the number of transactions of every pair, and on its
diagonal that of every item. Tasks add these up over their transactions, so only counts are
shuffled, never pairs of single transactions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 8192
GROUP_ROWS = 100_000


def _add_product(lists: pa.ListArray, totals: np.ndarray) -> None:
    """Add the counts of some transactions to ``totals`` (items x items)."""
    for at in range(0, len(lists), ROWS):
        part = lists.slice(at, ROWS)
        owner, item = part.value_parent_indices().to_numpy(), part.flatten().to_numpy()
        seen, column = np.unique(item, return_inverse=True)
        held = np.zeros((len(part), len(seen)), np.float32)
        held[owner, column] = 1
        totals[np.ix_(seen, seen)] += (held.T @ held).astype(np.int64)


def _rows(totals: np.ndarray) -> list[pa.Array]:
    a, b = np.nonzero(np.triu(totals))
    return [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(totals[a, b])]


def pair_counts(tx: DataFrame, items_col: str, by: Sequence[str], n_items: int) -> DataFrame:
    """Counts ``(*by, a, b, freq)`` of pairs with ``a < b``, and of items as ``a = b``.

    Items are whole numbers from 0 to ``n_items - 1``, once in a transaction. With
    ``by``, each group's transactions are brought together, in several pieces where there are many.
    """
    counts = "a int, b int, freq long"
    if not by:

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((n_items, n_items), np.int64)
            for batch in batches:
                _add_product(batch.column(0), totals)
            yield pa.RecordBatch.from_arrays(_rows(totals), ["a", "b", "freq"])

        return tx.select(items_col).mapInArrow(count, counts).groupBy("a", "b").agg(F.sum("freq").alias("freq"))

    large = tx.groupBy(*(F.col(c).alias(f"_{c}") for c in by)).agg(F.count("*").alias("_rows")).where(F.col("_rows") > GROUP_ROWS)
    same = reduce(lambda x, y: x & y, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by))
    pieces = F.ceil(F.coalesce("_rows", F.lit(1)) / GROUP_ROWS)
    piece = F.pmod(F.xxhash64(items_col, F.spark_partition_id()), pieces).alias("_piece")
    dealt = tx.select(*by, items_col).join(F.broadcast(large), same, "left").select(*by, items_col, piece)

    def count_group(key: tuple, group: pa.Table) -> pa.Table:
        totals = np.zeros((n_items, n_items), np.int64)
        for lists in group[items_col].chunks:
            _add_product(lists, totals)
        found = _rows(totals)
        return pa.Table.from_arrays([*(pa.repeat(value, len(found[0])) for value in key[: len(by)]), *found], [*by, "a", "b", "freq"])

    types = "".join(f"`{c}` {tx.schema[c].dataType.simpleString()}, " for c in by)
    return dealt.groupBy(*by, "_piece").applyInArrow(count_group, types + counts).groupBy(*by, "a", "b").agg(F.sum("freq").alias("freq"))
