"""Remove passages that occur more than once in a corpus."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fimkit.llm import sieve
from fimkit.llm.words import prefix_sums, run_hashes, word_hashes

RESULT = "id long, text string, n_words long, n_removed long"


def window_lengths(window: int, shortest: int = 18) -> list[int]:
    """Lengths to test, each at most twice the one before, ending at ``window``."""
    lengths = [window]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35, block_mb: int = 8
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts elsewhere.

    "Elsewhere" is any other position of any text, the same one included, and
    all runs are judged on the input, so every copy of a repeated passage goes.
    The search works level by level: short runs are tested first, and only
    where two overlapping or adjacent runs of one length both repeat is the run
    of up to twice that length tested. All copies of a run get the same answer,
    which makes the result independent of row order and partitioning.

    Returns one row per input row: ``id``, ``text`` (the kept words joined by
    one space), ``n_words`` and ``n_removed``. A null or empty text has no
    words and gives an empty text; repeated rows are copies of each other and
    lose their long passages; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    count = sieve.block_count(texts, "text", block_mb)
    blocks = sieve.in_blocks(texts, count, "id", "text")
    lengths = window_lengths(window)

    def surviving(words: np.ndarray, first: np.ndarray, said: pa.Table | None, levels: int) -> tuple:
        """Starts and keys of the runs at level ``levels`` whose parts repeat at all levels before."""
        prefix = prefix_sums(words)
        last = np.repeat(first[1:], np.diff(first))
        alive = None
        for level in range(levels + 1):
            length = lengths[level]
            fits = np.arange(len(words)) + length <= last
            if alive is not None:
                step = length - lengths[level - 1]
                shifted = np.zeros(len(words), bool)
                shifted[: max(len(words) - step, 0)] = alive[step:]
                fits &= alive & shifted
            starts = np.flatnonzero(fits)
            keys = run_hashes(prefix, starts, length)
            if level < levels:
                alive = np.zeros(len(words), bool)
                alive[starts] = sieve.repeated(level, keys, said, count, wide=False)
        return starts, keys

    def sender(level: int):
        def send(block: int, rows: pa.Table, said: pa.Table | None) -> pa.Table:
            words, first = word_hashes(rows["text"])
            keys = surviving(words, first, said, level)[1]
            return sieve.pack(level, block, keys, count, wide=level == len(lengths) - 1)

        return send

    replies = None
    for level in range(len(lengths)):
        packed = sieve.per_block(blocks, replies, sender(level), sieve.PACKED)
        said = sieve.answers(packed, wide=level == len(lengths) - 1)
        replies = said if replies is None else replies.unionByName(said)

    def cut(block: int, rows: pa.Table, said: pa.Table) -> pa.Table:
        words, first = word_hashes(rows["text"])
        starts, keys = surviving(words, first, said, len(lengths) - 1)
        starts = starts[sieve.repeated(len(lengths) - 1, keys, said, count, wide=True)]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        keep = np.cumsum(change[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[first]
        texts = []
        for i, text in enumerate(rows["text"]):
            parts = (text.as_py() or "").encode().split()
            if kept[i + 1] - kept[i] < len(parts):
                parts = compress(parts, keep[first[i] : first[i + 1]].tolist())
            texts.append(b" ".join(parts).decode())
        n = np.diff(first)
        return pa.table({"id": rows["id"], "text": pa.array(texts, pa.string()), "n_words": n, "n_removed": n - np.diff(kept)})

    return sieve.per_block(blocks, replies, cut, RESULT)
