"""Find personal data, and the terms that would give it away once it is removed."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """A kind of personal data: what it looks like, and which of these matches count."""

    pattern: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = {
    "email": Kind(rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++", lambda value: F.lit(True)),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda value: value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}\z")),
    "card": Kind("[0-9](?:[ -]?[0-9]){13,}+", lambda value: (F.length(_digits(value)) <= 19) & F.call_function("luhn_check", _digits(value))),
    "phone": Kind(r"\+[0-9][ ().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(10, 15)),
}
_TERM = r"\p{L}{3,}+"
_CHUNK = 4096


def _matches(texts: DataFrame) -> DataFrame:
    """Every valid match: ``key``, ``copy``, ``kind``, ``start``, ``end`` and ``value``.

    What lies between the matches gives their places: the lengths before each
    one are added up over the matches of a text.
    """
    found = texts.select("key", "copy", "text", *(F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(name) for name, k in KINDS.items()))
    per_kind = []
    for name, kind in KINDS.items():
        gaps = F.split("text", kind.pattern, -1)
        per_kind.append(F.when(F.size(name) > 0, F.struct(F.lit(name).alias("kind"), F.col(name).alias("found"), gaps.alias("gaps"))))
    some = found.where(" or ".join(f"size({name}) > 0" for name in KINDS)).select("key", "copy", F.explode(F.array_compact(F.array(*per_kind))).alias("of"))
    gaps = F.col("of.gaps")
    each = F.transform(
        "of.found",
        lambda value, i: F.struct(
            i.alias("i"),
            value.alias("value"),
            F.length(gaps[i]).alias("before"),
        ),
    )
    rows = some.select("key", "copy", "of.kind", F.inline(each)).repartition("key").dropDuplicates(["key", "kind", "i"])
    up_to = F.sum(F.col("before") + F.length("value")).over(Window.partitionBy("key", "kind").orderBy("i")).cast("long")
    placed = rows.withColumn("end", up_to).withColumn("start", F.col("end") - F.length("value"))
    valid = F.coalesce(*(F.when(F.col("kind") == name, kind.is_valid(F.col("value"))) for name, kind in KINDS.items()))
    return placed.where(valid)


def _entities(matches: DataFrame, least_texts: int) -> DataFrame:
    """The values that at least ``least_texts`` different texts hold, once for each text: ``key``, ``copy``, ``entity``."""
    value = F.when(F.col("kind").isin("card", "phone"), _digits(F.col("value"))).otherwise(F.lower("value"))
    entities = matches.select("key", "copy", F.concat_ws(":", "kind", value).alias("entity")).distinct()
    common = entities.groupBy("entity").agg(F.count_distinct("copy").alias("texts")).where(F.col("texts") >= least_texts)
    return entities.join(common, "entity", "left_semi")


def _terms(texts: DataFrame, entities: DataFrame, matches: DataFrame) -> DataFrame:
    """Every term outside of matches in the texts that hold ``entities``: ``key``, ``times`` (equal rows), ``term``, ``start``, ``end``."""
    held = texts.join(entities.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("times"))
    parts = held.select("key", "times", F.regexp_extract_all("text", F.lit(_TERM), F.lit(0)).alias("found"), F.split("text", _TERM, -1).alias("gaps"))
    each = lambda term, i: F.struct(i.alias("i"), F.lower(term).alias("term"), F.length(term).alias("size"), F.length(F.col("gaps")[i]).alias("before"))
    up_to = F.sum(F.col("before") + F.col("size")).over(Window.partitionBy("key").orderBy("i")).cast("long")
    terms = parts.select("key", "times", F.inline(F.transform("found", each))).withColumn("end", up_to)
    terms = terms.select("key", "times", "term", (F.col("end") - F.col("size")).alias("start"), "end")

    # A term overlaps a match if one that starts before it ends inside, or one that starts after it starts inside.
    both = terms.unionByName(matches.join(entities.select("key").distinct(), "key", "left_semi").select("key", "start", "end"), allowMissingColumns=True)
    is_match, earlier = F.col("term").isNull(), (Window.unboundedPreceding, -1)
    ended = F.max(F.when(is_match, F.col("end"))).over(Window.partitionBy("key").orderBy("start", "term").rowsBetween(*earlier))
    begun = F.min(F.when(is_match, F.col("start"))).over(Window.partitionBy("key").orderBy(F.desc("start"), "term").rowsBetween(*earlier))
    placed = both.withColumns({"ended": ended, "begun": begun}).where(~is_match)
    return placed.where("coalesce(ended <= start, true) and coalesce(begun >= end, true)").drop("ended", "begun")


def _general(term: Column) -> Column:
    """A term's more general form: the first half of its letters, the others masked."""
    return F.rpad(F.left(term, F.ceil(F.length(term) / 2).cast("int")), F.length(term), F.lit("*"))


def _disclosing(entities: DataFrame, terms: DataFrame, texts: DataFrame, share: float, least_texts: int) -> DataFrame:
    """Pairs of an entity and a term that gives it away: ``entity``, ``term``, ``general`` (null if that form does so too).

    With P(e) the share of all texts that hold e, and P(e|t) that share among
    the texts with the term t, e holds -log P(e) of information, and t gives
    log(P(e|t) / P(e)) of it away.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0)))
    counts = texts.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    counts = counts.withColumn("general", _general(F.col("term"))).checkpoint()
    total = max(1, texts.count())
    in_text = entities.join(terms.select("key", "times", "term").distinct(), "key")
    together = in_text.groupBy("entity", "term").agg(F.sum("times").alias("both"), F.count_distinct("copy").alias("texts"))
    together = together.withColumn("general", _general(F.col("term"))).checkpoint()
    times = terms.select("key", "times").distinct()
    entities = entities.join(times, "key").groupBy("entity").agg((F.sum("times") / total).alias("p"))

    def gives_away(both: str, n: str) -> Column:
        return F.log(F.col(both) / F.col(n) / F.col("p")) >= -share * F.log("p")

    general = together.groupBy("entity", "general").agg(F.sum("both").alias("general_both"))
    return (
        together.where(F.col("texts") >= least_texts)
        .join(counts.select("term", "n"), "term")
        .join(entities, "entity")
        .where(gives_away("both", "n"))
        .join(general, ["entity", "general"])
        .join(counts.groupBy("general").agg(F.sum("n").alias("general_n")), "general")
        .select("entity", "term", F.when(~gives_away("general_both", "general_n"), F.col("general")).alias("general"))
    )


def _cut(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` of a text in chunks of equal length, without reading the rest of it."""
    first, last = F.floor(start / _CHUNK).cast("int"), F.floor(end / _CHUNK).cast("int")
    chunk = lambda i: F.coalesce(F.get(chunks, i), F.lit(""))
    from_first = F.substring(chunk(first), (start % _CHUNK + 1).cast("int"), F.lit(_CHUNK))
    to_last = F.left(chunk(last), (end % _CHUNK).cast("int"))
    between = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    inside = F.substring(chunk(first), (start % _CHUNK + 1).cast("int"), (end - start).cast("int"))
    return F.when(first == last, inside).otherwise(F.concat(from_first, between, to_last))


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", share: float = 0.95, least_texts: int = 3
) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers, and the terms that reveal them; remove both.

    A term (three letters or more) reveals a value if it tells at least
    ``share`` of the information that the value holds: the texts with the term
    almost always hold the value too, wherever it stands. This is estimated
    from all texts, and only believed if ``least_texts`` different texts hold
    both. Such terms are replaced everywhere in the texts with the value: by
    their first letters if these alone don't reveal it, or else by nothing.

    Returns the input columns, with ``text`` as it is after removal, and
    ``spans``: an array of ``start``, ``end`` (in characters, exclusive),
    ``kind`` (``email``, ``ip``, ``card``, ``phone``, ``generalised``,
    ``removed``) in order of start. These two replace input columns of those
    names. Values are replaced by their kind in angle brackets.

    Only matches, and the texts whose values occur in at least
    ``least_texts`` different texts, are shuffled; counts are added up before.
    A null text has no spans and stays null; repeated rows are all returned; an
    empty table gives no rows.
    """
    key = F.md5(F.concat_ws("\0", F.col(id_column).cast("string"), text_column))
    texts = docs.select(key.alias("key"), F.xxhash64(text_column).alias("copy"), F.coalesce(text_column, F.lit("")).alias("text"))
    matches = _matches(texts).checkpoint()
    entities = _entities(matches, least_texts).checkpoint()
    places = _terms(texts, entities, matches).checkpoint()
    reveals = entities.join(_disclosing(entities, places, texts, share, least_texts), "entity")
    kind = F.when(F.col("general").isNull(), "removed").otherwise("generalised").alias("kind")
    terms = places.join(reveals.select("key", "term", "general").distinct(), ["key", "term"]).groupBy("key", "start", "end").agg(F.min(F.struct(kind, "general")).alias("found"))
    base = matches.select("key", "start", "end", "kind", F.concat(F.lit("<"), F.col("kind"), F.lit(">")).alias("new"))
    spans = base.unionByName(terms.select("key", "start", "end", "found.kind", F.coalesce("found.general", F.lit("")).alias("new")))
    rank = F.array_position(F.array(*map(F.lit, [*KINDS, "generalised", "removed"])), F.col("kind")).cast("int")
    earlier = Window.partitionBy("key").orderBy("start", "rank", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("rank", rank).withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0).cast("long")))
    of_text = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "new", "covered"))).alias("found"))

    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key")).join(of_text, "key", "left")
    text = F.col("row")[text_column]
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK}}}+"), F.lit(0))
    cut = joined.select("row", "found", F.when(F.col("found").isNotNull(), chunks).alias("chunks"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>")
    listed = F.transform("found", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))

    def replaced(span: Column) -> Column:
        before = _cut(F.col("chunks"), span["covered"], F.greatest(span["start"], span["covered"]))
        return F.concat(before, F.when(span["start"] >= span["covered"], span["new"]).otherwise(""))

    last = F.array_max(F.transform("found", lambda x: x["end"]))
    clean = F.concat(F.array_join(F.transform("found", replaced), ""), _cut(F.col("chunks"), last, F.length(text).cast("long")))
    kept = (F.coalesce(clean, text).alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns if c != "spans")
    return cut.select(*kept, F.coalesce(listed, none).alias("spans"))
