"""Approximate counting in bounded memory.

* Distinct items: HyperLogLog (``approx_count_distinct``), JVM-side.
* Heavy hitters and frequent pairs: a Misra-Gries summary per partition
  with ``k`` counters, merged by summing counters per key. A partition that
  summarises ``N_p`` elements (item occurrences or pairs) under-counts by at
  most ``N_p / (k + 1)``, so the merged estimate satisfies
  ``true - N / (k + 1) <= est <= true``; :func:`counters_for` sizes ``k``
  from ``N / m`` so that this stays within ``error * m``. A task never holds
  more than ``k`` counters plus one Arrow batch, and the shuffle carries at
  most ``k`` rows per task.
* Sampling: Bernoulli sample of transactions, counts scaled back up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def approx_distinct(values: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row ``distinct``: HyperLogLog estimate of distinct non-null values (0 for none)."""
    return values.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias("distinct"))


def _misra_gries(k: int, key_cols: list[str]):
    """Per-partition Misra-Gries summary over Arrow batches (vectorised with pandas)."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: pd.Series | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf[key_cols].value_counts()
            summary = counts if summary is None else summary.add(counts, fill_value=0)
            if len(summary) > k:
                cutoff = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cutoff
                summary = summary[summary > 0]
        if summary is not None and len(summary):
            out = summary.astype("int64").rename("count").reset_index()
            yield out[[*key_cols, "count"]]

    return summarize


def misra_gries_counts(df: DataFrame, key_cols: list[str], k: int) -> DataFrame:
    """Merged Misra-Gries estimates ``(*key_cols, est_freq)`` with ``k`` counters per partition."""
    fields = [f for f in df.schema.fields if f.name in key_cols]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", count bigint"
    parts = df.select(*key_cols).mapInPandas(_misra_gries(k, key_cols), schema)
    return parts.groupBy(*key_cols).agg(F.sum("count").cast("bigint").alias("est_freq"))


def counters_for(n_elements: int, m: int, error: float) -> int:
    """Counters per partition so the merged under-count stays within ``error * m``.

    A Misra-Gries summary with ``k`` counters under-counts by at most
    ``N / (k + 1)`` where ``N`` is the number of summarised elements (item
    occurrences or pairs, not transactions), so ``k + 1 >= N / (error * m)``.
    ``N / m`` is a mean per transaction, so ``k`` does not grow with the table.
    """
    if m <= 0 or n_elements <= 0:
        return 1
    return max(1, math.ceil(n_elements / (error * m)))


def heavy_hitters(values: DataFrame, col: str, m: int, n_elements: int, support: float, error: float) -> DataFrame:
    """Values in at least ``support * m`` rows, estimated within ``error * m``.

    ``values`` holds one row per occurrence (``n_elements`` rows in total);
    every value at ``support`` is reported and none below ``support - error``.
    """
    k = counters_for(n_elements, m, error)
    est = misra_gries_counts(values.where(F.col(col).isNotNull()), [col], k)
    return est.where(F.col("est_freq") >= F.lit((support - error) * m))


def approx_pair_counts(pairs: DataFrame, m: int, n_pairs: int, min_support: float, error: float) -> DataFrame:
    """Pairs ``(a, b)`` estimated within ``error * m``, kept from ``ceil(min_support * m) - error * m`` up."""
    from fimkit.functions.thresholds import min_count

    k = counters_for(n_pairs, m, error)
    est = misra_gries_counts(pairs, ["a", "b"], k)
    return est.where(F.col("est_freq") >= F.lit(min_count(min_support, m) - error * m))
