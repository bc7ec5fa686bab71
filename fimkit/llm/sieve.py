"""Find the keys that occur in more than one place of a table, in packed form.

Text is dealt into blocks. Every block sends its distinct keys, packed into one
binary value per bucket of the key space, so a key costs four or eight bytes of
shuffle instead of a row. Each bucket answers every block with one bit per key:
whether another block has it as well. Keys within one block are compared there.
A key that a third of all rows share is sent once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fimkit.llm.worker_memory import released

PACKED = "level int, bucket int, block int, keys binary"
ANSWER = "level int, bucket int, block int, shared binary"


def block_count(texts: DataFrame, column: str, block_mb: int = 8) -> int:
    """Number of blocks of about ``block_mb`` MB of text, at least two per core."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(2 * texts.sparkSession.sparkContext.defaultParallelism, math.ceil(size / (block_mb << 20)))


def _compared(keys: np.ndarray, buckets: int, wide: bool) -> np.ndarray:
    """What keys are compared by: a narrow key keeps 32 bits beside its bucket, enough to rule most keys out."""
    return keys if wide else (_bucket(keys, buckets) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def distinct(keys: np.ndarray, buckets: int, wide: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order of bucket, the index of each input key among them, how often each occurs."""
    keys = _compared(keys, buckets, wide)
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    return ordered[firsts], at, np.diff(np.append(firsts, len(keys)))


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _edges(found: np.ndarray, buckets: int, wide: bool) -> np.ndarray:
    of = _bucket(found, buckets) if wide else found >> np.uint64(32)
    return np.searchsorted(of, np.arange(buckets + 1, dtype=np.uint64))


def pack(level: int, block: int, keys: np.ndarray, buckets: int, wide: bool) -> pa.Table:
    """One row per bucket with the distinct keys of a block."""
    # Sorting the keys themselves is far quicker than finding their order.
    ordered = np.sort(_compared(keys, buckets, wide))
    found = ordered[np.diff(ordered, prepend=~ordered[:1]) != 0]
    edges = _edges(found, buckets, wide)
    packed = found if wide else found.astype("<u4")
    full = np.flatnonzero(np.diff(edges))
    return pa.table(
        {
            "level": pa.array(np.full(len(full), level, np.int32)),
            "bucket": pa.array(full.astype(np.int32)),
            "block": pa.array(np.full(len(full), block, np.int32)),
            "keys": pa.array([packed[edges[b] : edges[b + 1]].tobytes() for b in full], pa.binary()),
        }
    )


def answers(packed: DataFrame, wide: bool) -> DataFrame:
    """For each packed value of each block, one bit per key: whether another block sent it too."""
    kind = np.dtype("<u8" if wide else "<u4")

    def answer(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_buffer(), kind) for x in table["keys"]]
        keys = np.concatenate(sent)
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        shared = np.zeros(len(keys), bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        parts = np.split(shared, np.cumsum([len(x) for x in sent])[:-1])
        bits = pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())
        return table.select(["level", "bucket", "block"]).append_column("shared", bits)

    return packed.groupBy("bucket").applyInArrow(lambda table: released(answer(table)), ANSWER)


def repeated(level: int, keys: np.ndarray, replies: pa.Table, buckets: int, wide: bool) -> np.ndarray:
    """Which of a block's keys occur more than once in the whole table."""
    found, at, times = distinct(keys, buckets, wide)
    edges = _edges(found, buckets, wide)
    hits = times > 1
    levels = np.asarray(replies["level"])
    of, shared = np.asarray(replies["bucket"]), replies["shared"]
    for i in np.flatnonzero(levels == level):
        a, b = edges[of[i]], edges[of[i] + 1]
        hits[a:b] |= np.unpackbits(np.frombuffer(shared[int(i)].as_buffer(), np.uint8), count=b - a).astype(bool)
    return hits[at]


def in_blocks(texts: DataFrame, blocks: int, *by: str) -> DataFrame:
    """Deal rows into blocks by the values of ``by``; the same rows always meet in the same block."""
    return texts.withColumn("block", F.pmod(F.xxhash64(*by), F.lit(blocks)).cast("int"))


def per_block(blocks: DataFrame, replies: DataFrame | None, work: Callable, schema: str) -> DataFrame:
    """Run ``work(block, rows, replies)`` for every block of text."""
    if replies is None:
        return blocks.groupBy("block").applyInArrow(lambda key, rows: released(work(key[0].as_py(), rows, None)), schema)
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(lambda key, rows, said: released(work(key[0].as_py(), rows, said)), schema)
    )
