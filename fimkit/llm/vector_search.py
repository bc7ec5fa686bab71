"""Exact top-k search by inner product, through distributed histogram selection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PACKED = "dim int, part int, ids binary, vectors binary"
_BITS = 8
_RANGES = 1 << _BITS


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = F.forall(vector, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _packed(rows: DataFrame, parts: Column) -> DataFrame:
    """Vectors of one length in parts of bounded size, each part one row of two binary values."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        flat = np.asarray(table["vector"].combine_chunks().flatten(), np.int64)
        ids = np.asarray(table["id"], np.int64)
        return pa.table(
            {
                "dim": pa.array([key[0].as_py()], pa.int32()),
                "part": pa.array([key[1].as_py()], pa.int32()),
                "ids": pa.array([ids.tobytes()], pa.binary()),
                "vectors": pa.array([flat.tobytes()], pa.binary()),
            }
        )

    dealt = rows.withColumns({"dim": F.size("vector"), "part": F.pmod(F.xxhash64("id"), parts).cast("int")})
    return dealt.groupBy("dim", "part").applyInArrow(pack, PACKED)


def _scores(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact integer inner products; in floating point where every sum is exact there."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(others).max(initial=0)) * queries.shape[1]
    if bound < 2.0**53:
        return (queries.astype(np.float64) @ others.astype(np.float64).T).astype(np.int64)
    return queries @ others.T


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 64,
    part_size: int = 8192,
    query_size: int = 1024,
) -> DataFrame:
    """The ``k`` highest integer inner products of every query row with all other rows.

    Components become ``floor(scale * x)``. Queries and candidates meet in
    blocks. Each round scores everything and counts, for every query, how many
    scores fall into each of 256 equal ranges; the range that holds the k-th
    score is split again in the next round, until it is one value. Only scores
    from that value up are then returned, equal ones by smaller id, so a
    thousand equal vectors cost no more than ``k`` rows for each block.

    Returns ``query_id``, ``rank`` (from 1), ``id``, ``score``; fewer than ``k``
    rows where there are fewer candidates. Rows with a null id, with a null or
    empty vector or with a null or non-finite component take no part, and
    vectors are only compared with others of their length. Rows that
    repeat an id count once, with the smallest of their vectors. Scores must
    fit 64 bits.
    """
    x = F.col("vector")
    rows = (
        vectors.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        )
        .where(F.col("id").isNotNull() & usable(x))
        .withColumn("vector", F.transform(x, lambda v: F.floor(v * scale).cast("long")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    count, asked, reach = rows.agg(F.count("*"), F.count_if("asks"), F.max(squares)).first()
    queries = rows.where("asks")
    candidates = _packed(rows, F.lit(max(1, -(-count // part_size)))).checkpoint()
    asking = _packed(queries, F.lit(max(1, -(-asked // query_size)))).select(
        "dim", F.col("part").alias("query_part"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")
    ).checkpoint()

    digits = min(62, int(2 * (reach or 0) + 2).bit_length())
    digits += -digits % _BITS
    start = -(1 << (digits - 1))
    states = queries.select(F.col("id").alias("query_id"), F.lit(start).cast("long").alias("low"), F.lit(k).cast("long").alias("need"))

    def with_states(state: DataFrame) -> DataFrame:
        """Queries in blocks again, each block with the ranges of its queries."""
        parts = F.lit(max(1, -(-asked // query_size)))
        dealt = state.groupBy(F.pmod(F.xxhash64("query_id"), parts).cast("int").alias("query_part")).agg(
            F.sort_array(F.collect_list(F.struct("query_id", "low", "need"))).alias("states")
        )
        return asking.join(dealt, "query_part")

    def tiles(state: DataFrame) -> DataFrame:
        return candidates.join(with_states(state), "dim").repartition("dim", "part", "query_part")

    def prepared(row: dict) -> tuple:
        of = {s["query_id"]: s for s in row["states"]}
        dim = row["dim"]
        query_ids = np.frombuffer(row["query_ids"], np.int64)
        ids = np.frombuffer(row["ids"], np.int64)
        low = np.array([of[q]["low"] for q in query_ids.tolist()], np.int64)
        scores = _scores(
            np.frombuffer(row["queries"], np.int64).reshape(-1, dim), np.frombuffer(row["vectors"], np.int64).reshape(-1, dim)
        )
        return query_ids, ids, low, scores, query_ids[:, None] == ids[None, :]

    def counting(width: int):
        def count_ranges(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    query_ids, _, low, scores, own = prepared(row)
                    ranges = (scores - low[:, None]) >> width
                    inside = (ranges >= 0) & (ranges < _RANGES) & ~own
                    at = ranges + np.arange(len(query_ids))[:, None] * _RANGES
                    counts = np.bincount(at[inside], minlength=len(query_ids) * _RANGES)
                    full = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[full // _RANGES]), pa.array((full % _RANGES).astype(np.int32)), pa.array(counts[full])],
                        ["query_id", "range", "count"],
                    )

        return count_ranges

    for width in range(digits - _BITS, -1, -_BITS):
        counts = tiles(states).mapInArrow(counting(width), "query_id long, range int, count long")
        totals = counts.groupBy("query_id", "range").agg(F.sum("count").alias("n"))
        listed = totals.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct(F.col("range").alias("r"), "n")), False).alias("ranges"))
        joined = states.join(listed, "query_id", "left")
        step = F.aggregate(
            "ranges",
            F.struct(F.col("need").alias("need"), F.lit(-1).alias("r")),
            lambda s, x: F.when(s["r"] >= 0, s)
            .when(x["n"] >= s["need"], F.struct(s["need"].alias("need"), x["r"].alias("r")))
            .otherwise(F.struct((s["need"] - x["n"]).alias("need"), F.lit(-1).alias("r"))),
        )
        states = joined.withColumn("step", step).select(
            "query_id",
            (F.col("low") + F.greatest(F.coalesce("step.r", F.lit(0)), F.lit(0)) * F.lit(1 << width)).alias("low"),
            F.when(F.col("step.r") >= 0, F.col("step.need")).otherwise(F.lit(1 << 62)).cast("long").alias("need"),
        ).checkpoint()

    def winners(batches):
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids, low, scores, own = prepared(row)
                of, at = np.nonzero((scores >= low[:, None]) & ~own)
                values = scores[of, at]
                order = np.lexsort((ids[at], -values, of))
                of, at, values = of[order], at[order], values[order]
                place = np.arange(len(of)) - np.searchsorted(of, of)
                best = place < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[of[best]]), pa.array(ids[at[best]]), pa.array(values[best])], ["query_id", "id", "score"]
                )

    ranked = tiles(states).mapInArrow(winners, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
