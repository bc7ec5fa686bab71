"""Every operator against a plain version on small rows, odd rows included. All texts are made up."""

from __future__ import annotations

import gc
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fimkit.llm import byte_bpe, language_id, sieve, token_files
from fimkit.llm.components import connected_components
from fimkit.llm.jobs import MIX_WEIGHTS, source_tree
from fimkit.llm.line_duplicates import _parities, remove_repeated_lines
from fimkit.llm.mixing import mix_sources
from fimkit.llm.near_duplicates import near_duplicates
from fimkit.llm.near_vectors import near_duplicate_vectors, possible_pairs, quantised
from fimkit.llm.passages import remove_repeated_passages
from fimkit.llm.preferences import preference_examples
from fimkit.llm.vector_search import top_k
from fimkit.llm.words import _powers_of, powers

DOCS = "doc_id long, text string, block string, level int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Texts with copies, near copies, shared lines and passages, and odd rows."""
    pick = random.Random(3)
    line = lambda n: " ".join(pick.choice(["sun", "Moon", "star,", "sky", "é", "漢", "rain", "wind", "sea", "x"]) + str(pick.randint(0, 30)) for _ in range(n))
    shared, base = line(45), line(80)
    rows = [base, base, base.replace(" ", "  ", 3), shared, f"{line(9)}\n{shared} {line(3)}", f"{line(12)} {shared}\n{line(4)}"]
    for _ in range(6):
        words = base.split()
        words[pick.randrange(80)] = "changed"
        rows.append(" ".join(words))
    nine = line(9)
    rows += [nine, nine.replace(" ", " extra ", 1), nine + "\n\n" + line(3), " ".join(nine.split()[:-1]), line(40_000)]
    rows += ["", None, " \n\t ", "one", "one", "one two", "ONE TWO", "a b \x1c c"]
    return [(i, t, "x", 1) for i, t in enumerate(rows)]


def _components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 3), (20, 21), (5, 5), (None, 4)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 9: 1, 20: 20, 21: 20}


def test_repeated_passages(spark, texts):
    found = {r["id"]: r for r in remove_repeated_passages(spark.createDataFrame(texts, DOCS)).collect()}
    words = {i: WORD.findall(t or "") for i, t, *_ in texts}
    windows = [tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34)]
    twice = {w for w, n in zip(*np.unique(np.array([hash(w) for w in windows]), return_counts=True)) if n > 1}
    for i, w in words.items():
        keep = [True] * len(w)
        for at in range(len(w) - 34):
            if hash(tuple(w[at : at + 35])) in twice:
                keep[at : at + 35] = [False] * 35
        assert found[i]["text"] == " ".join(itertools.compress(w, keep))
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), keep.count(False))


def _distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _near_lines(a: list, b: list) -> bool:
    longer = max(len(a), len(b))
    if a == b or longer > 8:
        return a == b or _distance(a, b) <= (longer + 1) // 10
    a, b = " ".join(a), " ".join(b)
    return max(len(a), len(b)) >= 9 and re.findall("[0-9]", a) == re.findall("[0-9]", b) and _distance(a, b) <= 1


def test_repeated_lines(spark, texts):
    rows = [t for t in texts if t[1] is None or len(t[1]) < 10_000]
    found = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    seen: list[list[str]] = []
    for i, text, *_ in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = WORD.findall(line)
            if not words or not any(_near_lines(other, words) for other in seen):
                kept.append(line)
            if words:
                seen.append(words)
        assert found[i]["text"] == (None if text is None else "\n".join(kept))
    assert found[0]["block"] == "x" and found[0]["level"] == 1


def test_edits_grow_with_the_line(spark):
    pick = random.Random(5)
    rows, repeated = [], []
    for n in (9, 18, 19, 28, 29, 60, 99, 200):
        base = [f"w{pick.randint(0, 10**6)}" for _ in range(n)]
        for edits in ((n + 1) // 10, (n + 1) // 10 + 1):
            words = list(base)
            for k in range(edits):
                words[k * n // edits] = f"x{len(rows)}{k}"
            rows += [" ".join(base), " ".join(words)] if words[0] != base[0] and edits == (n + 1) // 10 else [" ".join(words)]
            repeated += [False, True] if edits == (n + 1) // 10 else [None]
    short = ["see you tomorrow", "see you tomorow", "part 11 of this", "part 12 of this", "we sat on the red mat", "we sat on the old mat"]
    rows, repeated = rows + short, repeated + [False, True, False, False, False, False]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["n_removed"] == 1 for r in remove_repeated_lines(docs).collect()}
    assert found == {i: any(_near_lines(x.split(), row.split()) for x in rows[:i]) for i, row in enumerate(rows)}
    assert all(found[i] == r for i, r in enumerate(repeated) if r is not None)


def test_lines_near_a_later_copy_only(spark):
    pick = random.Random(8)
    changed = lambda words, edits: [f"y{pick.randint(0, 10**6)}" if i in edits else w for i, w in enumerate(words)]
    rows, passage = [], [f"p{i}" for i in range(25)]
    for n in (12, 40, 70):
        words = [f"w{pick.randint(0, 50)}" for _ in range(n)]
        for _ in range(6):
            rows.append(words)
            words = changed(words, pick.sample(range(n), (n + 1) // 10))
        rows += [changed(rows[-6], pick.sample(range(n), pick.randint(1, n // 5))) for _ in range(25)]
        rows += [words[:n // 2] + passage + words[n // 2 :], passage + words]
    lines = [(i // 4, i % 4, row) for i, row in enumerate(rows)]
    texts = ["\n".join(" ".join(row) for doc, _, row in lines if doc == d) for d in range(lines[-1][0] + 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [" ".join(row) for i, row in enumerate(rows) if not any(_near_lines(x, row) for x in rows[:i])]
    found = "\n".join(r["text"] for r in remove_repeated_lines(docs).orderBy("doc_id").collect() if r["text"])
    assert found.split("\n") == kept and any(not _near_lines(rows[0], row) for row in rows[1:6])


def test_parities_tell_repeated_phrases_apart():
    one, other = np.arange(6, dtype=np.uint64), np.arange(6, 12, dtype=np.uint64)
    lines = [np.tile(one, 40), np.tile(other, 40), np.r_[np.tile(one, 40), other[:1]], np.tile(one, 44)]
    bits = _parities(lines)
    differ = [int(np.bitwise_count(bits[:, 0] ^ bits[:, i]).sum()) for i in range(len(lines))]
    assert differ[0] == 0 and differ[1] > 2 * 24 and differ[2] == 1 and 0 < differ[3] <= 24


@pytest.mark.parametrize("wide", [False, True])
def test_keys_are_packed_without_finding_their_order(monkeypatch, wide):
    keys = np.random.default_rng(3).integers(0, 2**64, 5000, dtype=np.uint64, endpoint=False).repeat(2)
    found = sieve.distinct(keys, 7, wide)[0]
    monkeypatch.setattr(np, "argsort", None)
    packed = sieve.pack(0, 1, keys, 7, wide)
    assert b"".join(packed["keys"].to_pylist()) == found.astype("<u8" if wide else "<u4").tobytes()
    assert packed["bucket"].to_pylist() == list(range(7))
    assert len(sieve.pack(0, 1, keys[:0], 7, wide)) == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(spark, texts, size):
    found = {r["id"]: r for r in near_duplicates(spark.createDataFrame(texts, DOCS), shingle=size, tile=4).collect()}
    sets = {}
    for i, text, *_ in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = _components(sets, links)
    assert {i: (r["component_id"], r["n_shingles"], r["kept"]) for i, r in found.items()} == {i: (root[i], len(s), root[i] == i) for i, s in sets.items()}


def test_near_duplicates_refuse_what_bands_would_miss(spark, texts):
    with pytest.raises(ValueError, match="60 %"):
        near_duplicates(spark.createDataFrame(texts, DOCS), percent=60)


def test_a_shared_id_does_not_remove_a_unique_text(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (2, f"{text} more"), (2, "a text that nothing else is like"), (3, None), (4, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())) == [rows[0], rows[2], rows[3]]


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    random_ = np.random.default_rng(5)
    base = random_.standard_normal((40, 16))
    rows = np.concatenate([base, base[:9] + 0.12 * random_.standard_normal((9, 16)), base[:3], base[:1] * 2]).tolist()
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    return [(i, v, i % 2 if i % 7 else None) for i, v in enumerate(rows)]


def _plain(v) -> bool:
    return bool(v) and all(x is not None and np.isfinite(x) for x in v)


def test_top_k(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    found = {tuple(r) for r in top_k(table, F.col("vec_id") % 5 == 0, k=6, part_size=8, query_size=4).collect()}
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v, _ in vectors if _plain(v)}
    expected = set()
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:6]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert found == expected


def test_near_vectors(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    found = {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_duplicate_vectors(table, part_size=5).collect()}
    unit = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in vectors if _plain(v) and any(v) and label is not None}
    links = [(a, b) for a, b in itertools.combinations(unit, 2) if unit[a][1] == unit[b][1] and unit[a][0] @ unit[b][0] >= 0.98]
    root = _components([v[0] for v in vectors], links)
    assert links
    assert found == {i: (sum(i in pair for pair in links), root[i], root[i] == i) for i in root}


def test_quantisation_bound_misses_no_pair():
    x = np.random.default_rng(1).standard_normal((300, 24))
    x[150:] = x[:150] + 0.2 * x[150:]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = set(zip(*possible_pairs(quantised(x), quantised(x), 0.98), strict=True))
    assert set(zip(*np.nonzero(x @ x.T >= 0.98), strict=True)) <= near


def test_byte_bpe_equals_the_reference_library(spark, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(path))}
    known = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r["id"]: r for r in byte_bpe.decode(byte_bpe.encode(spark.createDataFrame(texts, DOCS), path), path).collect()}
    for i, text, *_ in texts:
        assert found[i]["ids"] == known.encode_ordinary(text or "")
        assert bytes(found[i]["data"]) == (text or "").encode()


def test_encoding_never_searches_for_cycles():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    text = " ".join("".join(x) for x in itertools.product("abcdefgh", repeat=5))
    searches = []
    note = lambda phase, info: searches.append(phase)
    gc.callbacks.append(note)
    try:
        found = encoder([text, text[:5]])
    finally:
        gc.callbacks.remove(note)
    assert not searches and gc.isenabled()
    whole = [encoder.whole.encode(t, add_special_tokens=False).ids for t in (text, text[:5])]
    assert [np.frombuffer(x, encoder.kind).tolist() for x in found] == whole


def test_byte_encoding_never_searches_for_cycles():
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    codec = byte_bpe.Codec(tokens)
    texts = ["".join(x) for x in itertools.product("abcdefgh", repeat=5)]
    searches = []
    note = lambda phase, info: searches.append(phase)
    gc.callbacks.append(note)
    try:
        found = codec.encode(texts)
    finally:
        gc.callbacks.remove(note)
    assert not searches and gc.isenabled()
    assert byte_bpe.joined(found, pa.array(tokens, pa.binary())).to_pylist() == [t.encode() for t in texts]


def test_decoding_makes_no_encoder(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    functions = []
    encoded = spark.createDataFrame([(1, [0, 5]), (2, None)], "id long, ids array<int>")
    monkeypatch.setattr(type(encoded), "mapInArrow", lambda df, run, schema: functions.append(run))
    monkeypatch.setattr(byte_bpe, "Codec", None)
    byte_bpe.decode(encoded, path)
    powers(1)
    found = list(functions[0](iter(encoded.toArrow().to_batches())))
    assert pa.Table.from_batches(found)["data"].to_pylist() == [tokens[0] + tokens[5], b""]
    assert _powers_of.cache_info().currsize == 0


def test_token_files(spark, texts, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    token_files.write_token_files(spark.createDataFrame(texts, DOCS), f"{scratch_dir}/files", path, end_id=1, length=64)
    at = 0
    for row in sorted(token_files.read_token_files(spark, f"{scratch_dir}/files").collect()):
        ids = [*known.encode(texts[row["id"]][1] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (at, len(ids), ids)
        at += len(ids)


def test_language_gradients_and_held_out_accuracy(spark, data_root):
    tagger = language_id.ByteTagger(["a", "b"], hidden=3)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    data, truth = np.random.default_rng(0).integers(0, 256, (6, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1])
    _, grads = tagger.gradients(data, truth)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        value, losses = weight[at], []
        for shift in (1e-3, -1e-3):
            weight[at] = value + shift
            losses.append(tagger.gradients(data, truth)[0])
        weight[at] = value
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=1e-2)

    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    test = F.col("doc_id") % 3 == 1
    found = language_id.identify(docs.where(test), language_id.train(docs.where(~test), rounds=150))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r["lang_pred"], r["score"]) for r in language_id.identify(odd, tagger).collect()} == {("und", 0.0)}


def test_language_stage_relabels_and_rejects(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("n_chars > 300")
    unlabelled = (F.col("lang") == "es") | (F.col("doc_id") % 5 == 0)
    given = docs.withColumn("lang", F.when(~unlabelled, F.col("lang")))
    found = corpus_pipeline.keep_known_languages(spark, given, data_root).select("doc_id", F.col("lang").alias("found"))
    shares = docs.join(found, "doc_id", "left").groupBy((F.col("lang") == "es").alias("unknown")).agg(
        F.avg(F.col("found").isNotNull().cast("int")).alias("kept"), F.avg(F.coalesce(F.col("found") == F.col("lang"), F.lit(False)).cast("int")).alias("right")
    )
    known, unknown = shares.orderBy("unknown").collect()
    assert known["kept"] > 0.97 and known["right"] > 0.96 and unknown["kept"] < 0.2
    no_labels = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, no_labels, data_root).count() == docs.count()


def test_mixing_fills_siblings_first(spark):
    rows = [(i, "w " * 10, d, s) for i, (d, s) in enumerate([("a", "x")] * 10 + [("a", "y")] * 100 + [("b", "z")] * 200 + [(None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    mixed = mix_sources(docs, {"domain": F.col("domain"), "source": F.col("source")}, {"unknown": 0.001}, share=0.5)
    counts = {(r["domain"], r["source"]): r["count"] for r in mixed.groupBy("domain", "source").count().collect()}
    assert counts[("a", "x")] == 10
    assert 66 <= counts[("a", "y")] <= 68 and 76 <= counts[("b", "z")] <= 78
    twice = mix_sources(docs.where("source = 'x'"), {"domain": F.col("domain")}, {}, share=1.5, max_epochs=2)
    assert sorted(r["count"] for r in twice.groupBy("doc_id").count().collect()) == [1] * 5 + [2] * 5
    assert mix_sources(docs.limit(0), {"domain": F.col("domain")}, {}, share=0.5).count() == 0


def test_domains_pass_shortages_on(spark):
    rows = [(i, "w " * 10, "en", s) for i, s in enumerate(["src0"] * 20 + ["src10"] * 100 + ["src15"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix_sources(docs, source_tree(), MIX_WEIGHTS, share=0.5)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {"src0": 20, "src10": 45, "src15": 45}


def test_preferences(spark):
    schema = "conv_id long, turn long, role string, text string"
    shared = [(1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "hello"), (1, 2, "user", None)]
    chosen = [*shared, (1, 3, "assistant", "good"), (2, 0, "user", "only here"), (None, 0, "user", "lost")]
    rejected = [*shared, *shared, (1, 3, "assistant", "bad"), (1, 4, None, "why")]
    (row,) = preference_examples(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()
    assert row["prompt"] == "<|user|>\nhi < |end|><|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n"
    trained = lambda side: [row[side][m["start"] : m["end"]] for m in row[f"{side}_mask"]]
    assert (row["n_prompt_turns"], trained("chosen"), trained("rejected")) == (3, ["good<|end|>"], ["bad<|end|>"])
    assert row["rejected"].endswith("<|user|>\nwhy<|end|>\n")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert [f(docs).count() for f in (remove_repeated_passages, remove_repeated_lines, near_duplicates)] == [0, 0, 0]
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(vectors).count() == top_k(vectors, F.lit(True)).count() == 0
    labelled = docs.withColumn("lang", F.lit("en"))
    assert language_id.identify(labelled, language_id.train(labelled)).count() == 0


def test_columns_named_like_internal_ones(spark):
    """Made-up documents with columns that the stages use names of themselves."""
    clashing = ("left", "full", "end", "score", "row", "rest", "epoch", "found", "key")
    rows = [(i, f"{'the sun is up' if i % 2 else 'le soleil est haut'} {i}", "en" if i % 2 else "fr", "src1", *range(len(clashing))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` int" for c in clashing))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.mix):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = kept.collect()
        assert found and all([row[c] for c in clashing if c != "epoch"] == [i for i, c in enumerate(clashing) if c != "epoch"] for row in found)


def test_all_pipeline_stages_on_odd_rows(spark, data_root):
    result = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    kept = result.collect()
    texts = {row["doc_id"] for row in spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("doc_id").collect()}
    assert len(kept) > len(texts) / 4 and {row["doc_id"] for row in kept} <= texts
    assert all(row["n_tokens"] == len(row["ids"]) and row["text"] is not None for row in kept)


def test_every_labelled_document_is_learned_from_or_held_out(spark, monkeypatch):
    """Made-up texts in two alphabets, more than any fixed number of them that could be held out."""
    docs = spark.range(45_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'abc abd', 'xyz xyw') as text", "if(id % 2 = 0, 'a', 'x') as lang", "'s' as source")
    used = []
    for name in ("refine", "lowest_score"):
        call = getattr(language_id, name)
        monkeypatch.setattr(language_id, name, lambda docs, tagger, call=call: used.append(docs.count()) or call(docs, tagger))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sum(used) == 45_000 and min(used) > 14_000
    assert kept.where("lang = if(doc_id % 2 = 0, 'a', 'x')").count() > 44_000


def test_refining_lowers_the_loss_over_all_documents(spark):
    docs = spark.createDataFrame([(i, "abcab" if i % 2 else "xyzxy", "ax"[1 - i % 2]) for i in range(100)] + [(100, None, "a"), (101, "b", None)], "doc_id long, text string, lang string")
    tagger = language_id.ByteTagger(["a", "x"])
    data, owner = language_id.training_bytes(["abcab", "xyzxy"], 1, 0)
    before, after = (t.gradients(data, owner)[0] for t in (tagger, language_id.refine(docs, tagger)))
    assert after < before
