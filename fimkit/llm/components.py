"""Connected components of links between rows, inside a task and across a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links between them, the smallest node that each one reaches."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        open_links = root[left] != root[right]
        left, right = left[open_links], right[open_links]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id that every id of ``links`` (``a``, ``b``: long) reaches: ``id``, ``component``.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Every link
    then joins an id to the smallest of its component. Each step is written to
    the session's checkpoint folder, so a lost executor costs one step. Links
    with a null end or between an id and itself are ignored.
    """
    def written(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.where("a <> b").distinct().checkpoint()
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).dropna())
    while state[0]:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        stars = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stars.where("a <> b").distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        small = stars.join(low, "a").select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
        now, after = written(small.unionByName(low.select("a", F.col("low").alias("b"))))
        if after == state:
            break
        state = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        now.select("b", F.col("b").alias("component")).distinct().toDF("id", "component")
    )
