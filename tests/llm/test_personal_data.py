"""Personal data against plain patterns, and terms that reveal it. All persons, addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import re

import pytest

from fimkit.llm.jobs import personal_data
from fimkit.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "a@b.c%d@e.f x@y.z..q a@b@c.d no@domain @x.y end@x.y.",
    "1.2.3.4.5.6.7.8 999.1.1.1 0000255.1.1.1 1.2.3 256.1.1.1 10.0.0.1",
    "4111 1111 1111 1111, 4111-1111-1111-1111-9 4111  1111 1111 1111 4111111111111112",
    "+1 (741) 555-3069 +12 +1((((( +44 1234 567890 1.1.1.1 +1.2.3.4.5.6.7.8.9.10",
    "é😀 a@b.cd 😀 10.1.1.1\n\n漢4111111111111111漢",
    "😀x" * 9000 + " q@w.ee " + "z\n" * 9000 + "+44 1234 567890",
    "a." * 5000 + "@x.y " + "9" * 5000 + "+" + "1(" * 3000,
    "",
    None,
    "nothing here",
    "nothing here",
]


def _valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _values(text: str | None) -> list[tuple]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if _valid(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _removed(text: str, spans: list[tuple]) -> str:
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_values_and_their_removal(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x", 1)], "doc_id long, text string, spans string, found int")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text, spans = TEXTS[row["doc_id"]], _values(TEXTS[row["doc_id"]])
        assert [tuple(s) for s in row["spans"]] == spans
        assert row["text"] == (None if text is None else _removed(text, spans)) and row["found"] == 1


def test_job_digests(spark, scratch_dir):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for row in personal_data(spark, scratch_dir).collect():
        spans = _values(TEXTS[row["doc_id"]])
        listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert (row["spans"], row["base_sha256"]) == (listed, hashlib.sha256(listed.encode()).hexdigest())
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for *_, k in spans) for kind in PATTERNS]


@pytest.fixture(scope="module")
def letters() -> list[str]:
    """A rare nickname always stands near one address; an office is told by its whole name only; other words are common."""
    about = [f"Ask Quixby at quill@mail.example about item {'abcdefgh'[i] * 5} today" for i in range(6)]
    office = [f"The Northgate desk, 10.20.30.40, is open {'stuvwx'[i] * 4}" for i in range(6)]
    return about + office + [f"Northside and Northland are open today, ask the desk about {'klmnopqr'[i % 8] * 5} there" for i in range(200)]


def test_terms_that_reveal_a_value(spark, letters):
    rows = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(list(enumerate(letters)), "doc_id long, text string")).collect()}
    for i in range(6):
        kinds = {letters[i][s["start"] : s["end"]]: s["kind"] for s in rows[i]["spans"]}
        assert kinds["Quixby"] == "removed" and kinds["quill@mail.example"] == "email"
        assert not {"Ask", "about", "today"} & set(kinds)
        assert "Quixby" not in rows[i]["text"]
        desk = {letters[i + 6][s["start"] : s["end"]]: s["kind"] for s in rows[i + 6]["spans"]}
        assert desk["Northgate"] == "generalised" and "north**** desk" in rows[i + 6]["text"]
    assert all(not rows[i]["spans"] and rows[i]["text"] == letters[i] for i in range(12, len(letters)))


def test_terms_reveal_a_value_from_anywhere_in_its_text(spark, letters):
    """The made-up nickname stands far from the address, and again beyond another one."""
    far = [f"Quixby {'and so on ' * 30} quill@mail.example {'abcdef'[i] * 4}@mail.example Quixby {'ghijkl'[i] * 5}" for i in range(6)]
    docs = spark.createDataFrame(list(enumerate(far + letters[12:])), "doc_id long, text string")
    for row in find_personal_data(docs).where("doc_id < 6").collect():
        text = far[row["doc_id"]]
        assert [s["start"] for s in row["spans"] if text[s["start"] : s["end"]] == "Quixby"] == [0, text.rindex("Quixby")]
        assert "Quixby" not in row["text"] and "mail" not in row["text"].replace("<email>", "")


def test_one_text_proves_nothing(spark):
    docs = spark.createDataFrame([(i, "Ask Quixby at quill@mail.example") for i in range(9)] + [(9, "other words")], "doc_id long, text string")
    assert {s["kind"] for r in find_personal_data(docs).collect() for s in r["spans"]} == {"email"}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
