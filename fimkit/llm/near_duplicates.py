"""Near-duplicate documents by the similarity of their word-shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimkit.llm.components import connected_components, roots
from fimkit.llm.words import mix, powers, word_hashes
from fimkit.llm.worker_memory import released, tidy_batches

SIGNATURE = "id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>"
SKETCH_BITS = 256
_SEEDS = np.random.Generator(np.random.PCG64(11))
_FACTORS = _SEEDS.integers(0, 2**32, 1024, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words, and where each text's set begins.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    words, first = word_hashes(texts, fold_case=True)
    runs = np.zeros(len(words), np.uint64)
    for k in range(size):
        step = words[k:] * powers(size)[0][k]
        runs[: len(step)] += step
    runs = mix(runs + np.uint64(size))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            one = np.sort(runs[a : b - size + 1])
            new = np.ones(len(one), bool)
            np.not_equal(one[1:], one[:-1], out=new[1:])
            sets.append(one[new])
        elif b > a:
            weighted = words[a:b] * powers(b - a)[0]
            sets.append(mix(np.array([weighted.sum(dtype=np.uint64) + np.uint64(b - a)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def odd_sketch(samples: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Fold each row of MinHash samples into a bitmap of parities, packed into bytes."""
    n, k = samples.shape
    at = mix(samples.astype(np.uint64) + (np.arange(1, k + 1, dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    flat = np.arange(n)[:, None] * bits + at.astype(np.int64)
    return np.packbits((np.bincount(flat.ravel(), minlength=n * bits) & 1).reshape(n, bits).astype(np.uint8), axis=1)


def sketch_distance(similarity: float, samples: int, bits: int = SKETCH_BITS) -> float:
    """Expected number of differing bits of two odd sketches of sets with this similarity."""
    return bits / 2 * (1 - np.exp(-4 * samples * (1 - similarity) / bits))


def _signatures(bands: int, rows: int, size: int):
    samples = bands * rows

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield _sign(batch.slice(at, 500))

    def _sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        items, first = shingle_sets(batch["text"], size)
        n = np.diff(first)
        full = np.flatnonzero(n)
        low = np.zeros((len(n), samples), np.uint32)
        begins, short = first[full], (items >> np.uint64(32)).astype(np.uint32)
        keys = np.zeros((2, len(n)), np.uint64)
        if len(full):
            for j in range(samples):
                low[full, j] = np.minimum.reduceat(short * _FACTORS[j], begins)
            keys[0, full] = np.add.reduceat(mix(items), begins)
            keys[1, full] = np.bitwise_xor.reduceat(mix(items ^ np.uint64(0x5851F42D4C957F2D)), begins)
        weighted = low.reshape(len(n), bands, rows).astype(np.uint64) + np.uint64(1)
        keyed = mix((mix(weighted) * powers(rows)[0]).sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
        offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands)
        return pa.RecordBatch.from_arrays(
            [
                batch["id"],
                pa.array(n),
                *(pa.array(k.view(np.int64)) for k in keys),
                pa.array([x.tobytes() for x in odd_sketch(low)], pa.binary()),
                pa.ListArray.from_arrays(offsets, pa.array(keyed.ravel().view(np.int64))),
            ],
            ["id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
        )

    return sign


def in_tiles(members: DataFrame, group: str, member: str, most: int, tasks: int) -> DataFrame:
    """Deal the members of each group into tiles so that any two members meet in one.

    A group of up to ``most`` members is one tile; a larger one is dealt into
    parts, with one tile for each pair of parts. ``work`` numbers the pieces of
    work that tiles are spread over.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / most).cast("int")
    own = F.pmod(F.xxhash64(member), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other),
    )
    tiles = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_distinct(F.filter(pairs, lambda t: (t % F.col("parts")) != F.floor(t / F.col("parts"))))
    )
    return (
        members.join(sizes, group)
        .withColumn("parts", parts)
        .withColumn("tile", F.explode(tiles))
        .withColumn("work", F.pmod(F.xxhash64(group, "tile"), F.lit(tasks)).cast("int"))
        .drop("size", "parts")
    )


def tile_rows(table: pa.Table, group: str) -> Iterator[np.ndarray]:
    """Row numbers of each tile of a group."""
    keys, tiles = np.asarray(table[group]), np.asarray(table["tile"])
    order = np.lexsort((tiles, keys))
    new = (np.diff(keys[order]) != 0) | (np.diff(tiles[order]) != 0)
    return (x for x in np.split(order, np.flatnonzero(new) + 1) if len(x) > 1)


def _alike_in_buckets(cut: float):
    def link(table: pa.Table) -> pa.Table:
        ids = np.asarray(table["rep"])
        bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        left, right = [ids[:0]], [ids[:0]]
        for rows in tile_rows(table, "band"):
            a, b = _near(bits[rows], cut)
            root = roots(len(rows), a, b)
            joined = np.flatnonzero(root != np.arange(len(rows)))
            left.append(ids[rows[joined]])
            right.append(ids[rows[root[joined]]])
        links = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return lambda table: released(link(table))


def _near(bits: np.ndarray, cut: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sketches that differ in at most ``cut`` bits, a few rows at a time."""
    n, found = len(bits), []
    step = max(1, (1 << 20) // n)
    for at in range(0, n, step):
        apart = np.bitwise_count(bits[at : at + step, None, :] ^ bits[None, :, :]).sum(axis=2, dtype=np.int32)
        a, b = np.nonzero(apart <= cut)
        keep = a + at < b
        found.append((a[keep] + at, b[keep]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _alike_by_sets(percent: int):
    def link(table: pa.Table) -> pa.Table:
        ids, left, right = np.asarray(table["id"]), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows in tile_rows(table, "component"):
            sets = [np.frombuffer(table["items"][int(i)].as_buffer(), np.uint64) for i in rows]
            n = np.array([len(x) for x in sets])
            both = common_items(sets)
            a, b = np.nonzero(np.triu(100 * both >= percent * (n[:, None] + n[None, :] - both), 1))
            root = roots(len(rows), a, b)
            joined = np.flatnonzero(root != np.arange(len(rows)))
            left.append(ids[rows[joined]])
            right.append(ids[rows[root[joined]]])
        return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})

    return lambda table: released(link(table))


def common_items(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """Size of the intersection of every two sets, through products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[at]
    owner, at = owner[keep], number[at[keep]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    total = int(at[-1]) + 1 if len(at) else 0
    for low in range(0, total, columns):
        a, b = np.searchsorted(at, [low, low + columns])
        held = np.zeros((len(sets), min(columns, total - low)), np.float32)
        held[owner[a:b], at[a:b] - low] = 1
        both += (held @ held.T).astype(np.int64)
    return both


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 5,
    percent: int = 80,
    bands: int = 30,
    rows: int = 5,
    tile: int = 1024,
) -> DataFrame:
    """Group documents whose sets of word shingles overlap by at least ``percent`` % (Jaccard).

    1. Every text becomes a set of shingle hashes, MinHash samples, and an odd
       sketch of the samples: a bitmap of parities. Equal sets continue as one.
    2. Sets that agree on a band of samples meet in a bucket. Sketches whose
       distance rules out the similarity, with room for five standard
       deviations, are not joined; the rest form provisional groups.
    3. Inside each provisional group, every pair is compared on its full sets.

    Large buckets and groups are dealt into tiles of at most two times ``tile``
    members, so no group has to fit into one task, and tasks return at most one
    link per member instead of all pairs. A pair at ``percent`` is missed with a
    probability under 1 in 100,000; values for which ``bands`` and ``rows`` or the
    sketch can't hold that are refused. The defaults cover 80 % and more.

    Returns one row per input row: ``id``, ``n_shingles``, ``component_id``
    (the smallest id reachable through links, its own included) and ``kept``
    (whether that is its own). ASCII letters are compared without case. A text
    with fewer words than a shingle is one shingle; a null text, or one without
    words, is linked with nothing. A row with a null id is kept as it is. Other
    columns are ignored.
    """
    samples = bands * rows
    cut = sketch_distance(percent / 100, samples) + 5 * np.sqrt(SKETCH_BITS) / 2
    if (1 - (percent / 100) ** rows) ** bands > 1e-5 or cut > SKETCH_BITS * 0.4:
        raise ValueError(f"{bands} bands of {rows} rows can't find all pairs that are {percent} % alike")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = texts.mapInArrow(tidy_batches(_signatures(bands, rows, shingle)), SIGNATURE).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    reps = (
        signed.where("n_shingles > 0 and id is not null")
        .groupBy(*same)
        .agg(F.min("id").alias("rep"), F.any_value("sketch").alias("sketch"), F.any_value("bands").alias("bands"))
        .checkpoint()
    )
    tasks = max(8 * docs.sparkSession.sparkContext.defaultParallelism, reps.count() // 1000)

    banded = reps.select("rep", "sketch", F.explode("bands").alias("band"))
    provisional = (
        in_tiles(banded, "band", "rep", tile, tasks)
        .groupBy("work")
        .applyInArrow(_alike_in_buckets(cut), "a long, b long")
    )
    members = in_tiles(connected_components(provisional), "component", "id", tile, tasks)

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, first = shingle_sets(batch["text"], shingle)
            sets = [items[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "component", "tile", "work")), pa.array(sets, pa.binary())], ["id", "component", "tile", "work", "items"])

    links = (
        texts.join(members, "id")
        .select("id", "component", "tile", "work", "text")
        .mapInArrow(tidy_batches(with_sets), "id long, component long, tile long, work int, items binary")
        .groupBy("work")
        .applyInArrow(_alike_by_sets(percent), "a long, b long")
    )
    found = connected_components(links).withColumnRenamed("id", "rep")
    classes = reps.select(*same, "rep").join(found, "rep", "left")
    component: Column = F.coalesce("component", "rep", "id")
    return (
        signed.select("id", *same)
        .join(classes, same, "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
    )
