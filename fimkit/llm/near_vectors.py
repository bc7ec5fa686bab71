"""Near-duplicate vectors by cosine, through 8-bit products with proven error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fimkit.llm.components import connected_components, roots
from fimkit.llm.vector_search import usable

BLOCK = "label string, dim int, part int, parts int, ids binary, copies binary, exact binary, small binary, scale binary, slack binary"


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of unit vectors, their scales, and the length of what the codes leave out."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def possible_pairs(
    left: tuple[np.ndarray, np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray, np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs whose cosine may reach ``threshold``; no pair that does reach it is left out.

    With x = x' + e and y = y' + f, the product xy differs from x'y' by at most
    |e||y| + |x'||f|, and |x'| is at most 1 + |e|. Integer products of up to
    about a thousand components are exact in single precision; longer ones
    round by far less than the allowance of 1e-5.
    """
    (a, s, e), (b, t, f) = left, right
    near = (a.astype(np.float32) @ b.astype(np.float32).T) * s[:, None].astype(np.float32) * t[None, :].astype(np.float32)
    slack = e[:, None] + (1 + e[:, None]) * f[None, :] + 1e-5
    return np.nonzero(near + slack >= threshold)


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = 0.98,
    part_size: int = 2048,
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Equal vectors of a label continue as one. The vectors of a label are dealt
    into parts, and every two parts meet in a tile. A tile multiplies 8-bit
    codes first; each vector's quantisation error bounds how far the product
    can be off, and only pairs that may reach the threshold are computed in
    double precision. Tiles return link counts and at most one link per vector
    instead of all pairs.

    Returns one row per input row: ``id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own). Rows with a null label, a
    null id, or a null, empty or zero vector, or one with a null or non-finite
    component, are linked with nothing. Other columns are ignored.
    """
    named = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.col(label_column).cast("string").alias("label"),
    )
    rows = named.where("label is not null and id is not null").where(
        usable(F.col("vector")) & F.exists("vector", lambda v: v != 0)
    )
    classes = rows.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    sizes = classes.groupBy("label").agg(F.ceil(F.count("*") / part_size).cast("int").alias("parts"))
    dealt = classes.join(sizes, "label").withColumns(
        {"dim": F.size("vector"), "part": F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")}
    )

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        dim = key[1].as_py()
        exact = np.asarray(table["vector"].combine_chunks().flatten(), np.float64).reshape(-1, dim)
        largest = np.abs(exact).max(axis=1, keepdims=True)
        unit = exact / largest
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        codes, scale, slack = quantised(unit)
        values = {
            "ids": np.asarray(table["rep"], np.int64), "copies": np.asarray(table["copies"], np.int64), "exact": unit,
            "small": codes, "scale": scale, "slack": slack,
        }
        plain = {"label": pa.string(), "dim": pa.int32(), "part": pa.int32(), "parts": pa.int32()}
        return pa.table(
            {name: pa.array([k.as_py()], kind) for k, (name, kind) in zip(key, plain.items(), strict=True)}
            | {name: pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for name, x in values.items()}
        )

    blocks = dealt.groupBy("label", "dim", "part", "parts").applyInArrow(pack, BLOCK)
    meets = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")),
    )
    tiles = blocks.withColumn("tile", F.explode(meets)).select("*", "tile.low", "tile.high").drop("tile", "parts")

    def compare(table: pa.Table) -> pa.Table:
        sides = []
        for row in sorted(table.to_pylist(), key=lambda r: r["part"]):
            read = lambda name, kind, row=row: np.frombuffer(row[name], kind)
            shape = (-1, row["dim"])
            codes = (read("small", np.int8).reshape(shape), read("scale", np.float64), read("slack", np.float64))
            sides.append((read("ids", np.int64), read("copies", np.int64), read("exact", np.float64).reshape(shape), codes))
        left, right = sides[0], sides[-1]
        a, b = possible_pairs(left[3], right[3], threshold)
        if len(sides) == 1:
            a, b = a[a < b], b[a < b]
        cosine = np.concatenate(
            [np.zeros(0), *(np.einsum("ij,ij->i", left[2][a[i : i + 50_000]], right[2][b[i : i + 50_000]]) for i in range(0, len(a), 50_000))]
        )
        a, b = a[cosine >= threshold], b[cosine >= threshold]
        second = 0 if len(sides) == 1 else len(left[0])
        ids = left[0] if len(sides) == 1 else np.concatenate([left[0], right[0]])
        links = np.bincount(a, weights=right[1][b], minlength=len(ids)).astype(np.int64)
        links += np.bincount(b + second, weights=left[1][a], minlength=len(ids)).astype(np.int64)
        root = roots(len(ids), a, b + second)
        linked = np.flatnonzero(links)
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "links": links[linked]})

    found = tiles.groupBy("label", "dim", "low", "high").applyInArrow(compare, "a long, b long, links long").checkpoint()
    totals = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "rep")
    groups = connected_components(found.select("a", "b")).withColumnRenamed("id", "rep")
    known = (
        classes.join(totals, "rep", "left")
        .join(groups, "rep", "left")
        .select("label", "vector", "copies", "links", F.coalesce("component", "rep").alias("component"))
    )
    linked = F.col("id").isNotNull() & F.col("component").isNotNull()
    return (
        named.join(known, ["label", "vector"], "left")
        .select(
            "id",
            F.when(linked, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
            F.when(linked, F.col("component")).otherwise(F.col("id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )
