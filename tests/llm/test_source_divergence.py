"""Word use by source against a plain version. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from fimkit.llm import transducer
from fimkit.llm.jobs import source_differences
from fimkit.llm.source_divergence import Vocabulary, build_vocabulary, source_divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def _expected(rows, top=200) -> set[tuple]:
    texts, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        terms = TERM.findall(text.translate(LOWER))
        texts[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = sorted((t for t, n in texts[lang].items() if n >= 3), key=str.encode)
        shares = {}
        for name in [*names, None]:
            total = sum(counts[lang, name][t] for t in kept) + len(kept)
            shares[name] = [1 + 10**9 * (counts[lang, name][t] + 1) // total for t in kept]
        for name in names:
            pairs = [(sum((p - q) ** 2 // q for p, q in zip(shares[name], shares[other])), other) for other in names - {name}]
            terms = [((p - q) ** 2 // q, t) for p, q, t in zip(shares[name], shares[None], kept) if p > q and counts[lang, name][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, name, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1) if part == "pair" or rank <= top}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(4)
    words = ["sun", "Sun", "über", "ÜBER", "漢字", "sea", "re2sea", "x", "rain", "wind-mill", "été", "ﬁ"] + [f"w{'abcdefghij'[i % 10]}{'klmnop'[i % 6]}" for i in range(40)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "é", None]), text(pick.randint(0, 30))) for _ in range(80)]
    return [*rows, ("en", "a", None), ("en", "only numbers", "12 34"), ("no terms", "a", "once"), ("no terms", "b", ""), ("en", "b", "sea " * 50_000)]


def test_against_plain_version(spark, rows, scratch_dir):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, place int, kept string")
    found = source_divergence(docs, f"{scratch_dir}/terms").collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == _expected(rows)


def test_job_reads_whole_table(spark, rows, scratch_dir):
    spark.createDataFrame(rows, "lang string, source string, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert set(map(tuple, source_differences(spark, scratch_dir).collect())) == _expected(rows)


def test_empty_table(spark, scratch_dir):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string"), scratch_dir).count() == 0


def test_vocabulary_in_several_parts(spark, scratch_dir):
    pick = random.Random(6)
    terms = sorted({"".join(pick.choice("abcé") for _ in range(pick.randint(1, 7))) for _ in range(3000)}, key=str.encode)
    kept = spark.createDataFrame([(lang, t) for lang in ("x", "y") for t in terms], "lang string, term string")
    parts = build_vocabulary(kept, scratch_dir, part_terms=500)
    vocabulary = Vocabulary(scratch_dir, parts)
    assert len(parts["x"]) > 2
    assert vocabulary.places("x", pa.array(terms)).tolist() == list(range(len(terms)))
    assert vocabulary.places("y", pa.array(["", "zz", "abcabcabcabc", terms[7]])).tolist() == [-1, -1, -1, 7]
    assert [vocabulary.term("y", i) for i in range(len(terms))] == terms


def test_transducer_is_minimal():
    edges = transducer.build([b"tap", b"taps", b"top", b"tops"])
    assert edges.num_rows == 5
