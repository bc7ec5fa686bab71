"""Transactions as bitmaps: count many itemsets of one size in one pass.

A block of transactions holds one row of bits for each item, with a bit for
each transaction. The transactions that hold a set are the bits that all of
its items share. Tasks count blocks and add their counts up, so what is
shuffled depends on the number of itemsets, not of transactions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 4 << 20
PART = 8192


def blocks(tx: DataFrame, items_col: str, values: pa.Array) -> DataFrame:
    """Bitmaps of the items ``values`` (4 MB each, or one batch of transactions): one binary column ``bits``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in batches:
            lists = batch.column(0)
            item = pc.index_in(lists.flatten(), value_set=values)
            known = pc.is_valid(item)
            held = np.zeros((len(values), -(-len(batch) // 64) * 64), bool)
            held[item.filter(known).to_numpy(), pc.list_parent_indices(lists).filter(known).to_numpy()] = True
            parts.append(np.packbits(held, axis=1))
            if sum(part.size for part in parts) >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pydict({"bits": [np.hstack(parts).tobytes()]})
                parts = []
        if parts:
            yield pa.RecordBatch.from_pydict({"bits": [np.hstack(parts).tobytes()]})

    return tx.select(items_col).mapInArrow(pack, "bits binary")


def _later(found: np.ndarray) -> np.ndarray:
    """For each of the sorted itemsets, how many after it differ from it in the last item only."""
    begins = np.flatnonzero(np.r_[True, np.any(found[1:, :-1] != found[:-1, :-1], axis=1)])
    ends = np.r_[begins[1:], len(found)]
    return np.repeat(ends, ends - begins) - np.arange(len(found)) - 1


def _count(bits: np.ndarray, found: np.ndarray, later: np.ndarray, totals: np.ndarray) -> None:
    """Add to ``totals`` how many transactions of a block hold each itemset with the last item of each later one."""
    held = np.unpackbits(bits, axis=1).view(bool)
    at = np.cumsum(later) - later
    firsts = np.flatnonzero(np.r_[True, found[1:, 0] != found[:-1, 0]])
    for begin, end in zip(firsts, np.r_[firsts[1:], len(found)], strict=True):
        # Only the transactions with the first item matter to the sets that begin with it.
        inside = np.flatnonzero(held[found[begin, 0]])
        if not len(inside):
            continue
        short = np.zeros((len(held), -(-len(inside) // 64) * 64), bool)
        np.take(held, inside, axis=1, out=short[:, : len(inside)])
        words = np.packbits(short, axis=1).view(np.uint64)
        for i in begin + np.flatnonzero(later[begin:end]):
            both = words[found[i + 1 : i + 1 + later[i], -1]]
            for item in found[i, 1:]:
                both &= words[item]
            totals[at[i] : at[i] + later[i]] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)


def grow(packed: DataFrame, found: np.ndarray, values: pa.Array, min_count: int, item_type: str) -> DataFrame:
    """Itemsets with one item more than those in ``found``, in at least ``min_count`` transactions: ``(places, items, freq)``.

    ``found`` has a sorted row for each frequent itemset of the size before,
    as places in ``values``. Two that differ in the last item only are joined.
    """
    later = _later(found)
    up_to = np.cumsum(later)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(up_to[-1], np.int64)
        for batch in batches:
            for bits in batch.column(0):
                _count(np.frombuffer(bits.as_buffer(), np.uint8).reshape(len(values), -1), found, later, totals)
        for at in range(0, len(totals), PART):
            if totals[at : at + PART].any():
                yield pa.RecordBatch.from_pydict({"part": [at], "counts": [totals[at : at + PART].tobytes()]})

    def add_up(table: pa.Table) -> pa.Table:
        totals = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in table["counts"])
        hits = np.flatnonzero(totals >= min_count)
        place = hits + table["part"][0].as_py()
        first = np.searchsorted(up_to, place, side="right")
        last = found[first + 1 + place - (up_to - later)[first], -1]
        places = pa.array(np.column_stack([found[first], last]).ravel(), pa.int32())
        offsets = pa.array(np.arange(len(hits) + 1) * (found.shape[1] + 1), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, places), pa.ListArray.from_arrays(offsets, values.take(places))]
        return pa.Table.from_arrays([*lists, pa.array(totals[hits])], ["places", "items", "freq"])

    counted = packed.mapInArrow(count, "part long, counts binary")
    return counted.groupBy("part").applyInArrow(add_up, f"places array<int>, items array<{item_type}>, freq long")
