"""How far the sources of a language differ in the words they use, and by which words."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fimkit.llm import transducer
from fimkit.llm.remembered import slices
from fimkit.llm.shared_files import open_file, write_table
from fimkit.llm.worker_memory import released, tidy_batches

_BYTES = np.arange(256, dtype=np.uint8)
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = np.where(_CAPITAL, _BYTES + 32, _BYTES).astype(np.uint8)
_LETTER = (_BYTES >= 128) | ((_LOWER >= ord("a")) & (_LOWER <= ord("z")))
_SCALE = 1000
_RANGE = 4096


class Terms(NamedTuple):
    """The terms of a batch of texts: the distinct ones, and the number and the text of each occurrence."""

    distinct: pa.Array
    number: np.ndarray
    text: np.ndarray


def terms_of(texts: pa.Array) -> Terms:
    """Runs of letters and of all characters beyond ASCII, with A to Z in lower case."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    begins = offsets[:-1] - offsets[0]
    inside = _LETTER[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at = begins[begins < len(data)]
    first[at] = inside[at]
    start = np.flatnonzero(first)
    size = np.cumsum(inside, dtype=np.int32)
    ends = np.append(size[start] - 1, size[-1] if len(size) else 0).astype(np.int32)
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
    return Terms(words.dictionary, words.indices.to_numpy().astype(np.int64), np.searchsorted(begins, start, "right") - 1)


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _texts_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2000):
        terms, (lang, langs) = terms_of(batch["text"]), _codes(batch["lang"])
        n = max(1, len(terms.distinct))
        seen = np.unique(terms.text * n + terms.number)
        pairs, texts = np.unique(lang[seen // n] * n + seen % n, return_counts=True)
        yield pa.record_batch({"lang": langs.take(pa.array(pairs // n)), "term": terms.distinct.take(pa.array(pairs % n)), "texts": texts})


class Part(NamedTuple):
    """A range of a language's terms: the transducer's file, its first term, and the terms before it."""

    file: str
    first: bytes
    before: int
    size: int


class Vocabulary:
    """The kept terms of every language, numbered in the order of their UTF-8 bytes; holds two transducers at a time."""

    def __init__(self, folder: str, parts: dict[str, list[Part]]):
        self.parts = parts
        self.opened = lru_cache(maxsize=2)(lambda file: transducer.Transducer(open_file(f"{folder}/{file}").read_all()))

    def places(self, lang: str, terms: pa.Array) -> np.ndarray:
        """The number of every term, or -1 where the language doesn't keep it."""
        found = np.full(len(terms), -1)
        parts = self.parts.get(lang, [])
        above = [np.asarray(pc.greater_equal(terms.cast(pa.binary()), pa.scalar(part.first, pa.binary()))) for part in parts]
        for i, part in enumerate(parts):
            rows = np.flatnonzero(above[i] & ~above[i + 1] if i + 1 < len(parts) else above[i])
            if len(rows):
                at = self.opened(part.file).places(terms.take(pa.array(rows)))
                found[rows] = np.where(at < 0, -1, at + part.before)
        return found

    def term(self, lang: str, place: int) -> str:
        part = next(p for p in reversed(self.parts[lang]) if p.before <= place)
        return self.opened(part.file).term(place - part.before).decode()


def build_vocabulary(kept: DataFrame, folder: str, part_terms: int = 200_000) -> dict[str, list[Part]]:
    """Build transducers of the terms of each language (``lang``, ``term``) as files in ``folder``, and list these.

    The terms are sorted across the cluster, and every task builds the
    transducers of its range, about ``part_terms`` terms. Only a line for each
    file comes back to the driver.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema({"lang": pa.string(), "term": pa.string()}))
        langs = table["lang"].to_pylist()
        starts = [i for i, lang in enumerate(langs) if i == 0 or lang != langs[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(langs)], strict=True):
            terms = table["term"].slice(start, end - start).cast(pa.binary()).to_pylist()
            name = f"terms-{uuid.uuid4().hex}.arrow"
            write_table(transducer.build(terms), folder, name)
            yield pa.record_batch({"lang": [langs[start]], "first": [terms[0]], "file": [name], "size": [len(terms)]})

    ranges = kept.select("lang", "term").repartitionByRange(1 + kept.count() // part_terms, "lang", "term").sortWithinPartitions("lang", "term")
    parts: dict[str, list[Part]] = {}
    for lang, first, file, size in sorted(map(tuple, ranges.mapInArrow(build, "lang string, first binary, file string, size long").collect())):
        known = parts.setdefault(lang, [])
        known.append(Part(file, bytes(first), known[-1].before + known[-1].size if known else 0, size))
    return parts


def _recount(folder: str, parts: dict[str, list[Part]]):
    """Stream texts through the transducers and count what they accept, by language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(folder, parts)
        for batch in slices(batches, 2000):
            terms, (lang, langs), (source, sources) = terms_of(batch["text"]), _codes(batch["lang"]), _codes(batch["source"])
            n = max(1, len(terms.distinct))
            for i, name in enumerate(langs.to_pylist()):
                rows = lang[terms.text] == i
                groups, counts = np.unique(source[terms.text[rows]] * n + terms.number[rows], return_counts=True)
                used, at = np.unique(groups % n, return_inverse=True)
                place = vocabulary.places(name, terms.distinct.take(pa.array(used)))[at]
                kept = place >= 0
                yield pa.record_batch(
                    {
                        "lang": pa.array([name] * int(kept.sum()), pa.string()),
                        "source": sources.take(pa.array(groups[kept] // n)),
                        "place": place[kept],
                        "n": counts[kept],
                    }
                )

    return count


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (counts + 1) / total), by long division so that nothing overflows below 9e15."""
    left, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        left = left * _SCALE
        share = share * _SCALE + left // total
        left = left % total
    return share + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare(top: int):
    """Compare all sources of a language over one range of its terms."""

    def compare(counts: pa.Table, groups: pa.Table) -> pa.Table:
        names = groups["source"].combine_chunks()
        lang, first = groups["lang"][0].as_py(), groups["range"][0].as_py() * _RANGE
        kept, total = groups["kept"][0].as_py(), groups["total"].to_numpy()
        rows = min(_RANGE, kept - first)
        n = np.zeros((len(names), rows), np.int64)
        if len(counts):
            n[pc.index_in(counts["source"], names).to_numpy(), counts["place"].to_numpy() - first] = counts["n"].to_numpy()
        p = _shares(n, total[:, None] + kept) if rows else n
        q = _shares(n.sum(axis=0), groups["lang_total"][0].as_py() + kept) if rows else n[0]
        found = []
        for i in range(len(names)):
            others = np.delete(np.arange(len(names)), i)
            sums = np.array([int(_divergence(p[i], p[j]).sum()) for j in others], np.int64)
            own = np.flatnonzero((n[i] > 0) & (p[i] > q))
            value = _divergence(p[i, own], q[own])
            best = np.lexsort((own, -value))[:top]
            for part, other, place, values in (("pair", others, others * 0, sums), ("term", None, own[best] + first, value[best])):
                found.append(
                    pa.table(
                        {
                            "lang": pa.array([lang] * len(values), pa.string()),
                            "source": pa.array([names[i].as_py()] * len(values), pa.string()),
                            "part": pa.array([part] * len(values), pa.string()),
                            "other": pa.nulls(len(values), pa.string()) if other is None else names.take(pa.array(other, pa.int64())),
                            "place": pa.array(place, pa.int64()),
                            "value": values,
                        }
                    )
                )
        return released(pa.concat_tables(found))

    return compare


def source_divergence(docs: DataFrame, folder: str, least_texts: int = 3, top: int = 200) -> DataFrame:
    """Compare the word use of the sources of every language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Reads ``text``, ``lang`` and ``source``; a null counts as an empty string.
    A term is a run of letters or of characters beyond ASCII. Each language
    keeps the terms in at least ``least_texts`` of its texts. Every source has
    for each kept term a smoothed share ``p`` in billionths, and its distance
    from another share ``q`` is floor((p - q)**2 / q), in integers throughout.

    Rows of part ``pair`` give the distance of a source from each other source
    of the language over all kept terms. Rows of part ``term`` give the
    ``top`` terms that a source uses more than its language does. Ranks are by
    descending value, then by the UTF-8 bytes of the item.

    The kept terms become minimal acyclic transducers in ``folder``, a new
    folder that all executors share. Texts are streamed through them to count
    again, by source, with the place of a term in place of its spelling; ties
    are settled by place. Counts are added up inside tasks before they are
    shuffled, so a source or term with a third of all rows makes no large
    task, and sources are compared in ranges of 4,096 terms.

    Sources without kept terms are compared too; with no kept terms at all,
    distances are 0. Repeated rows count each time; an empty table gives no
    rows; other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = (
        texts.select("lang", "text")
        .mapInArrow(tidy_batches(_texts_per_term), "lang string, term string, texts long")
        .groupBy("lang", "term")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= least_texts)
        .select("lang", "term")
        .checkpoint()
    )
    parts = build_vocabulary(kept, folder)
    counts = (
        texts.mapInArrow(tidy_batches(_recount(folder, parts)), "lang string, source string, place long, n long")
        .groupBy("lang", "source", "place")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )

    def or_none(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).alias(column)

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    groups = groups.join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").select("lang", "source", or_none("total"), or_none("kept"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    last = F.floor(F.greatest(F.col("kept") - 1, F.lit(0)) / _RANGE)
    groups = groups.join(lang_totals, "lang").withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    compared = (
        counts.withColumn("range", F.floor(F.col("place") / _RANGE))
        .groupBy("lang", "range")
        .cogroup(groups.groupBy("lang", "range"))
        .applyInArrow(_compare(top), "lang string, source string, part string, other string, place long, value long")
        .groupBy("lang", "source", "part", "other", "place")
        .agg(F.sum("value").alias("value"))
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "place", "other")
    ranked = compared.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(folder, parts)
        for batch in batches:
            items = [
                other if part == "pair" else vocabulary.term(lang, place)
                for lang, part, other, place in zip(*(batch[c].to_pylist() for c in ("lang", "part", "other", "place")), strict=True)
            ]
            columns = [batch["lang"], batch["source"], batch["part"], pa.array(items, pa.string()), batch["value"], batch["rank"]]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value", "rank"])

    return ranked.mapInArrow(spell, "lang string, source string, part string, item string, value long, rank int")
