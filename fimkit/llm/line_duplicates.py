"""Remove lines that repeat an earlier line, up to a tenth of their words or a typo in a short line."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from fimkit.llm import sieve
from fimkit.llm.steps import written
from fimkit.llm.words import mix, powers, prefix_sums, run_hashes, word_hashes
from fimkit.llm.worker_memory import released, tidy_batches

_LAST = 2**63 - 1
_PLACE = ["id", "copy", "line"]
_DROPPED = -1
_RUN = 6
_COUNTERS = 4096
_SHORT, _MIDDLE = 8, 18
_LONG, _WORDS, _LETTERS = range(3)
_PARITIES = [f"parity_{i}" for i in range(2)]


class Lines(NamedTuple):
    """The lines of a block: their texts, the text and place each comes from, and their words."""

    texts: pa.Array
    owner: np.ndarray
    number: np.ndarray
    id: np.ndarray
    copy: np.ndarray
    words: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def _lines(rows: pa.Table) -> Lines:
    texts = rows["text"].combine_chunks()
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    if isinstance(split, pa.ChunkedArray):
        split = pa.concat_arrays(split.chunks)
    counts = np.asarray(pc.list_value_length(split))
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    lines = split.flatten()
    words, first = word_hashes(lines)
    prefix, n = prefix_sums(words), np.diff(first)
    whole = mix((prefix[first[1:]] - prefix[first[:-1]]) * powers(len(prefix))[1][first[:-1]] + n.astype(np.uint64))
    ids = np.asarray(pc.fill_null(rows["id"], _LAST))
    return Lines(lines, owner, number, ids[owner], np.asarray(rows["copy"])[owner], words, first, whole)


def _alive(lines: Lines, said: pa.Table | None) -> np.ndarray:
    """Lines with words that no equal or reported earlier line replaces."""
    order = np.lexsort((lines.number, lines.copy, lines.id, lines.hash))
    new = np.ones(len(order), bool)
    new[1:] = lines.hash[order[1:]] != lines.hash[order[:-1]]
    alive = np.zeros(len(order), bool)
    alive[order[new]] = True
    alive &= np.diff(lines.first) > 0
    if said is not None and len(said):
        gone = np.asarray(said["line_hash"])[np.asarray(said["level"]) == _DROPPED]
        alive &= ~np.isin(lines.hash.view(np.int64), gone)
    return alive


class Keys(NamedTuple):
    """What lines are compared by: the line of each entry, its units, and the keys that near lines share.

    Lines that may differ in one unit have a key for their text without each of
    its units: words for lines of up to 18 words, characters for up to eight.
    Longer lines have a key for each run of six words.
    """

    line: np.ndarray
    kind: int
    units: list[np.ndarray]
    keys: np.ndarray
    owner: np.ndarray


def _edits(n: np.ndarray) -> np.ndarray:
    """How many words two lines may differ by, when the longer one has ``n``."""
    return (n + 1) // 10


def _most_edits(n: np.ndarray) -> np.ndarray:
    """The same for a line of ``n`` words and the longest line that can be near it."""
    return _edits((10 * n + 1) // 9)


def _run_keys(units: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of six words, and the entry that each is from."""
    sizes = np.array([len(x) for x in units], np.int64)
    n = np.maximum(sizes - _RUN + 1, 0)
    owner = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(owner)) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(n) + n, n)
    return run_hashes(prefix_sums(np.concatenate([np.zeros(0, np.uint64), *units])), at, _RUN), owner


def _variant_keys(units: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the entries without each one of their units, and of the whole entries.

    Taking either of two equal neighbours out leaves the same text, so it counts once.
    """
    sizes = np.array([len(x) for x in units], np.int64)
    flat = np.concatenate([np.zeros(0, np.uint64), *units])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    end = np.cumsum(sizes)
    begin, at = (end - sizes)[owner], np.arange(len(flat))
    prefix, inverse = prefix_sums(mix(flat + np.uint64(1))), powers(len(flat) + 2)[1]
    left = (prefix[at] - prefix[begin]) * inverse[begin]
    right = (prefix[end[owner]] - prefix[at + 1]) * inverse[begin + 1]
    new = at == begin
    new[1:] |= flat[1:] != flat[:-1]
    whole = (prefix[end] - prefix[end - sizes]) * inverse[end - sizes] + sizes.astype(np.uint64)
    keys = left + right + (sizes[owner] - 1).astype(np.uint64)
    return mix(np.concatenate([keys[new], whole])), np.concatenate([owner[new], np.arange(len(sizes))])


def _keys(lines: Lines, alive: np.ndarray) -> tuple[Keys, Keys, Keys]:
    """Entries by kind. Lines whose near lines may be of the next kind have entries of both."""
    n = np.diff(lines.first)
    words = lambda chosen: [lines.words[lines.first[i] : lines.first[i + 1]] for i in chosen]
    long, middle = np.flatnonzero(alive & (_most_edits(n) > 1)), np.flatnonzero(alive & (n >= _SHORT) & (n <= _MIDDLE))
    short = np.flatnonzero(alive & (n <= _SHORT))
    texts = pc.utf8_trim(pc.replace_substring_regex(lines.texts.take(pa.array(short)), "[ \\t-\\r]+", " "), " ")
    size = np.asarray(pc.utf8_length(texts)).astype(np.int64)
    flat = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    letters = np.split(flat, np.cumsum(size)[:-1]) if len(size) else []
    wide = np.flatnonzero(_most_edits(size) > 0)
    letters, long_words, middle_words = [letters[i] for i in wide], words(long), words(middle)
    return (
        Keys(long, _LONG, long_words, *_run_keys(long_words)),
        Keys(middle, _WORDS, middle_words, *_variant_keys(middle_words)),
        Keys(short[wide], _LETTERS, letters, *_variant_keys(letters)),
    )


def _packed(units: np.ndarray, kind: int) -> bytes:
    """Four bytes for each character, or for the hash of each word."""
    return (units if kind == _LETTERS else units >> np.uint64(32)).astype(np.uint32).tobytes()


def _parities(units: list[np.ndarray]) -> np.ndarray:
    """For each entry 128 bits, in two values: whether the units that hash to a bit are odd in number.

    The first, second and further one of equal units hash to different bits, so
    that lines which repeat a phrase differ by how often they hold each word.
    """
    if not units:
        return np.zeros((len(_PARITIES), 0), np.uint64)
    sizes = np.array([len(x) for x in units])
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    ordered = np.sort(owner << np.uint64(32) | mix(np.concatenate(units) + np.uint64(1)) >> np.uint64(32))
    at = np.arange(len(ordered))
    first = np.r_[True, ordered[1:] != ordered[:-1]]
    earlier = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    place = mix(earlier << np.uint64(32) | ordered & np.uint64(0xFFFFFFFF))
    bit, part = np.uint64(1) << (place & np.uint64(63)), place >> np.uint64(6) & np.uint64(len(_PARITIES) - 1)
    begin = np.cumsum(sizes) - sizes
    return np.stack([np.bitwise_xor.reduceat(np.where(part == i, bit, np.uint64(0)), begin) for i in range(len(_PARITIES))])


def _candidates(block: int, lines: Lines, kind: Keys, shared: np.ndarray) -> pa.Table:
    """The entries that may have a near line elsewhere, with the keys through which they meet it."""
    alone = np.bincount(kind.owner[~shared], minlength=len(kind.line))
    order = np.flatnonzero(shared)
    order = order[np.lexsort((kind.keys[order], kind.owner[order]))]
    keys, owner = kind.keys[order], kind.owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[new], owner[new]
    n = np.bincount(owner, minlength=len(kind.line))
    if kind.kind == _LONG:
        spare = _RUN * _most_edits(np.diff(lines.first)[kind.line]) - alone
        place = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
        keep = place <= spare[owner]
        keys, owner = keys[keep], owner[keep]
        n = np.bincount(owner, minlength=len(kind.line))
    chosen = np.flatnonzero(n)
    line = kind.line[chosen]
    hashes = lines.hash[line]
    parity = _parities([kind.units[i] for i in chosen])
    return pa.table(
        {
            "block": pa.array(np.full(len(line), block, np.int32)),
            "line_hash": hashes.view(np.int64),
            "entry": mix(hashes + np.uint64(kind.kind)).view(np.int64),
            "kind": pa.array(np.full(len(line), kind.kind, np.int32)),
            "id": lines.id[line],
            "copy": lines.copy[line],
            "line": lines.number[line].astype(np.int32),
            "size": pa.array([len(kind.units[i]) for i in chosen], pa.int32()),
            **{name: bits.view(np.int64) for name, bits in zip(_PARITIES, parity, strict=True)},
            "units": pa.array([_packed(kind.units[i], kind.kind) for i in chosen], pa.binary()),
            "meets": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n[chosen])]).astype(np.int32)), pa.array(keys.view(np.int64))),
        }
    )


def _distance(a: np.ndarray, b: np.ndarray) -> int:
    """How many units have to be added, removed or replaced to turn ``a`` into ``b``.

    Each unit of ``b`` updates a whole column of the table of distances at once,
    kept as two integers with a bit for each unit of ``a``: where the distance
    grows from one row to the next, and where it falls.
    """
    for _ in range(2):
        n = min(len(a), len(b))
        other = np.flatnonzero(a[:n] != b[:n])
        same = int(other[0]) if len(other) else n
        a, b = a[same:][::-1], b[same:][::-1]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    places: dict[int, int] = {}
    for i, unit in enumerate(a.tolist()):
        places[unit] = places.get(unit, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    grows, falls, distance = every, 0, len(a)
    for unit in b.tolist():
        found = places.get(unit, 0)
        equal = (((found & grows) + grows) ^ grows | found | falls) & every
        up, down = falls | every & ~(equal | grows), grows & equal
        distance += bool(up & last) - bool(down & last)
        up = (up << 1 | 1) & every
        grows, falls = (down << 1 | ~(equal | up)) & every, up & equal
    return distance


def _digits(text: np.ndarray) -> list[int]:
    return text[(text >= ord("0")) & (text <= ord("9"))].tolist()


def _units(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint32).astype(np.uint64) for x in packed]


def _is_near(a: np.ndarray, b: np.ndarray, kind: int) -> bool:
    """Whether two entries are near; counts of their units rule most others out (see :func:`_may_be_near`)."""
    most = int(_edits(np.int64(max(len(a), len(b)))))
    if kind != _LONG:
        most = min(most, 1)
    if abs(len(a) - len(b)) > most or kind == _LETTERS and _digits(a) != _digits(b):
        return False
    counts = [np.bincount((x & np.uint64(_COUNTERS - 1)).astype(np.int64), minlength=_COUNTERS) for x in (a, b)]
    return int(np.abs(counts[0] - counts[1]).sum()) <= 2 * most - abs(len(a) - len(b)) and _distance(a, b) <= most


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The later lines of those pairs that are near each other."""
    for batch in batches:
        pairs = zip(_units(batch["earlier"]), _units(batch["units"]), batch["kind"].to_pylist(), strict=True)
        near = pa.array([_is_near(a, b, kind) for a, b, kind in pairs], pa.bool_())
        yield batch.select(["entry", "block", "line_hash"]).filter(near)


def _may_be_near(a: str, b: str) -> str:
    """Condition on the sizes and parities of two entries that every pair of near lines meets.

    Replacing a unit changes the counts of two, so two parity bits; adding or
    removing one changes a single count, and at least as many edits do that as
    the sizes differ by.
    """
    most = f"greatest(1, (greatest({a}.size, {b}.size) + 1) div 10)"
    bits = " + ".join(f"bit_count({a}.{name} ^ {b}.{name})" for name in _PARITIES)
    return f"{a}.entry <> {b}.entry and abs({a}.size - {b}.size) <= {most} and {bits} <= 2 * {most} - abs({a}.size - {b}.size)"


def _near_lines(met: DataFrame) -> DataFrame:
    """Lines near an earlier one: ``block``, ``line_hash``.

    Every line is first compared with the earliest line of each of its keys,
    which settles most near copies at a cost that grows with the number of
    keys. Only lines that are still open are compared with all earlier lines
    that share a key, each pair at the first of a row of keys that both have.
    """
    entries = met.select("entry", "block", "line_hash", "kind", "units", F.struct(*_PLACE).alias("place"))
    marks = ["entry", "id", "size", *_PARITIES]
    with_last = F.transform("meets", lambda key, i: F.struct(key.alias("key"), F.get("meets", i - 1).alias("last")))
    keys = met.select(F.explode(with_last).alias("meets"), *marks).select("meets.*", *marks)

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(entries.select(F.col("entry").alias("a"), F.struct("*").alias("x")), "a")
        both = both.join(entries.select(F.col("entry").alias("b"), F.struct("*").alias("y")), "b").where("x.kind = y.kind")
        swapped = F.col("x.place") > F.col("y.place")
        later, earlier = F.when(swapped, F.col("x")).otherwise(F.col("y")), F.when(swapped, F.col("y.units")).otherwise(F.col("x.units"))
        both = both.select(later.alias("later"), earlier.alias("earlier")).select("later.*", "earlier").drop("place")
        return written(both.mapInArrow(tidy_batches(_near_pairs), "entry long, block int, line_hash long").distinct())

    first = keys.groupBy("key").agg(F.min(F.struct("id", *(c for c in marks if c != "id"))).alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").select("key", "first.*")
    near = compared(keys.alias("k").join(first.alias("f"), "key").where(_may_be_near("f", "k")).selectExpr("f.entry a", "k.entry b"))
    still_open = keys.join(near, "entry", "left_anti")
    others = still_open.alias("o").join(keys.alias("k"), "key").where("k.id <= o.id and coalesce(k.last <> o.last, true) and " + _may_be_near("k", "o"))
    return near.unionByName(compared(others.selectExpr("k.entry a", "o.entry b"))).select("block", "line_hash")


def remove_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_mb: int = 8
) -> DataFrame:
    """Remove every line that equals an earlier line or is a near copy of one.

    Lines are compared as sequences of words. Of two lines, the longer with 9 to
    18 words, one word may be added, missing or replaced; with 19 to 28 words
    two, and so on: about a tenth. Lines of up to eight words may differ in one
    character other than a digit, if the longer has at least nine characters.
    Lines are ordered by id, then line number, and are judged on the input: a
    line goes if any earlier line is that close.

    Equal lines are settled first. Lines that may differ in one word meet
    through their variants with one word left out, short ones through those
    with one character left out. For more edits the number of variants grows
    too fast: longer lines meet through runs of six words, of which an edit
    changes six at most, so a line with more runs that no other line has is
    near none. This leaves few lines: keys are sieved in packed form, and of the
    runs that a remaining line shares, it needs only the first few in order of
    their hashes to meet every near line. Pairs of lines that share a key, and
    whose lengths and words allow it, are decided by their edit distance.

    Returns the input columns with the new text, plus ``n_lines`` and
    ``n_removed`` (which replace input columns of those names). Lines without
    words stay. A null text stays null; rows with a null id come last in the
    order; of identical rows one keeps its lines.
    """
    rest = [f for f in docs.schema.fields if f.name not in (text_column, "n_lines", "n_removed")]
    texts = docs.select(
        F.struct(*(F.col(f"`{f.name}`") for f in rest)).alias("rest"),
        F.col(id_column).cast("long").alias("id"),
        F.xxhash64(text_column).alias("copy"),
        F.col(text_column).alias("text"),
    )
    count = sieve.block_count(texts, "text", block_mb)
    blocks = sieve.in_blocks(texts, count, "id", "copy")

    def places(block: int, rows: pa.Table, said: pa.Table | None) -> pa.Table:
        lines = _lines(rows)
        keep = np.flatnonzero(_alive(lines, None))
        return pa.table(
            {
                "block": pa.array(np.full(len(keep), block, np.int32)),
                "line_hash": lines.hash[keep].view(np.int64),
                "id": lines.id[keep],
                "copy": lines.copy[keep],
                "line": lines.number[keep].astype(np.int32),
            }
        )

    seen = sieve.per_block(blocks, None, places, "block int, line_hash long, id long, copy long, line int")
    earliest = seen.groupBy("line_hash").agg(F.min(F.struct(*_PLACE)).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    equal = seen.join(earliest, "line_hash").where(F.struct(*_PLACE) != F.col("earliest")).select("block", "line_hash")

    def replies(dropped: DataFrame, answers: DataFrame | None = None) -> DataFrame:
        said = dropped.select(
            F.lit(_DROPPED).alias("level"), F.lit(0).alias("bucket"), "block", F.lit(None).cast("binary").alias("shared"), "line_hash"
        )
        return said if answers is None else said.unionByName(answers.withColumn("line_hash", F.lit(None).cast("long")))

    def send(block: int, rows: pa.Table, said: pa.Table) -> pa.Table:
        lines = _lines(rows)
        return sieve.pack(0, block, np.concatenate([k.keys for k in _keys(lines, _alive(lines, said))]), count, wide=False)

    def survivors(block: int, rows: pa.Table, said: pa.Table) -> pa.Table:
        lines = _lines(rows)
        kinds = _keys(lines, _alive(lines, said))
        hits = sieve.repeated(0, np.concatenate([k.keys for k in kinds]), said, count, wide=False)
        found = [_candidates(block, lines, k, h) for k, h in zip(kinds, np.split(hits, np.cumsum([len(k.keys) for k in kinds])[:-1]), strict=True)]
        gone = said["line_hash"].filter(pc.equal(said["level"], _DROPPED))
        known = {"block": pa.array(np.full(len(gone), block, np.int32)), "line_hash": gone}
        equals = pa.table([known.get(f.name, pa.nulls(len(gone), f.type)) for f in found[0].schema], schema=found[0].schema)
        return pa.concat_tables([*found, equals])

    answers = sieve.answers(sieve.per_block(blocks, replies(equal), send, sieve.PACKED), wide=False)
    met = sieve.per_block(
        blocks,
        replies(equal, answers),
        survivors,
        "block int, line_hash long, entry long, kind int, id long, copy long, line int, size int, "
        f"{' long, '.join(_PARITIES)} long, units binary, meets array<long>",
    )
    met = written(met)
    equal, met = met.where("entry is null").select("block", "line_hash"), met.where("entry is not null")
    near = _near_lines(met)

    def cut(block: int, rows: pa.Table, said: pa.Table) -> pa.Table:
        lines = _lines(rows)
        keep = _alive(lines, said) | (np.diff(lines.first) == 0)
        n = np.bincount(lines.owner, minlength=len(rows))
        kept = np.bincount(lines.owner[keep], minlength=len(rows))
        offsets = pa.array(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32))
        text = pc.binary_join(pa.ListArray.from_arrays(offsets, lines.texts.filter(pa.array(keep))), "\n")
        text = pc.if_else(pc.is_null(rows["text"].combine_chunks()), pa.scalar(None, pa.string()), text)
        return pa.table({"rest": rows["rest"], "text": text, "n_lines": n.astype(np.int32), "n_removed": (n - kept).astype(np.int32)})

    result = StructType(
        [
            StructField("rest", StructType(rest)),
            StructField("text", StringType()),
            StructField("n_lines", IntegerType()),
            StructField("n_removed", IntegerType()),
        ]
    )
    done = sieve.per_block(blocks, replies(equal.unionByName(near).distinct()), cut, result)
    columns = [F.col("text").alias(f.name) if f.name == text_column else F.col("rest")[f.name].alias(f.name) for f in docs.schema.fields if f.name not in ("n_lines", "n_removed")]
    return done.select(*columns, "n_lines", "n_removed")
