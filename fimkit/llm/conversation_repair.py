"""Repair the structure of conversations with the cheapest edits of their turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fimkit.llm import sieve
from fimkit.llm.worker_memory import tidy_batches

_SEEN = r"[^\x20\x09-\x0D]"
_CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
_INITIALS = "sua"
_BEGIN, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {(_BEGIN, "s"): _SYSTEM, (_BEGIN, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
_NEW = (_USER, _USER, _ASSISTANT, _USER)
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_CLOSING = ((0, ""), (6, "II"), (3, "I"), (0, ""))
_CHANGE, _DELETE = 3, 4
_FINE, _TRUNCATED, _UNUSABLE = range(3)

Reached = tuple[tuple[int, int] | None, ...]


def _steps(initial: str, state_of_text: int) -> list[dict[int, tuple[int, str]]]:
    """For each state before a turn: the states after it, each with the least cost and then the least edits that lead there."""
    steps = []
    for before in range(4):
        found = {before: (_DELETE, "D")}
        for inserted, at in ((0, before), (1, _NEW[before])) if state_of_text != _UNUSABLE else ():
            for edit, after in (("K", _KEPT.get((at, initial))), ("R", _NEW[at])):
                cost = _CHANGE * (inserted + (edit == "R") + (state_of_text == _TRUNCATED))
                if after is not None:
                    found[after] = min(found.get(after, (cost, "Z")), (cost, "I" * inserted + edit))
        steps.append(found)
    return steps


_STEPS = [_steps(initial, text) for initial in [*_INITIALS, ""] for text in (_FINE, _TRUNCATED, _UNUSABLE)]


def turn_code(role: str, state_of_text: int) -> int:
    """All that the choice of edits depends on: the role's initial and the state of the text."""
    return (_INITIALS.index(role[0]) if role[:1] and role[0] in _INITIALS else 3) * 3 + state_of_text


def _ranked(best: Sequence[tuple | None]) -> Reached:
    """Costs with the rank of each state's edits among those of all states."""
    order = {key: i for i, key in enumerate(sorted(x[1:] for x in best if x))}
    return tuple((x[0], order[x[1:]]) if x else None for x in best)


def forward(turns: bytes, start: int) -> Reached:
    """For each state after ``turns``: the least cost from ``start``, and the rank of the least edits of that cost.

    No edits of one state begin with those of another, so the ranks also order
    whatever follows them.
    """
    reached: Reached = tuple((0, 0) if state == start else None for state in range(4))
    for turn in turns:
        best: list[tuple | None] = [None] * 4
        for state, held in enumerate(reached):
            for after, (cost, edits) in _STEPS[turn][state].items() if held else ():
                option = (held[0] + cost, held[1], edits)
                if best[after] is None or option < best[after]:
                    best[after] = option
        reached = _ranked(best)
    return reached


def backward(turns: bytes, end: int) -> list[float]:
    """For each state before ``turns``, the least cost from there to ``end``."""
    costs = [0.0 if state == end else float("inf") for state in range(4)]
    for turn in reversed(turns):
        costs = [min(cost + costs[after] for after, (cost, _) in steps.items()) for steps in _STEPS[turn]]
    return costs


def edits_between(turns: bytes, start: int, end: int) -> list[str]:
    """The least of the cheapest edits that lead from ``start`` to ``end``: for each turn its own, after any insertions.

    Costs from the front and from the back meet in the middle. The state there
    with the least sum, and of equal ones with the least edits before it,
    splits the turns into halves that are solved alike. Only two rows of four
    costs are held at a time.
    """
    if len(turns) <= 1:
        return [_STEPS[turn][start][end][1] for turn in turns]
    half = len(turns) // 2
    ahead, behind = forward(turns[:half], start), backward(turns[half:], end)
    middle = min((state for state in range(4) if ahead[state]), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
    return edits_between(turns[:half], start, middle) + edits_between(turns[half:], middle, end)


def _best_end(reached: Reached) -> int:
    """The state in which the cheapest edits of a whole conversation end; missing turns can still be added after it."""
    return min((s for s in range(4) if reached[s]), key=lambda s: (reached[s][0] + _CLOSING[s][0], reached[s][1], _CLOSING[s][1]))


@lru_cache(maxsize=20_000)
def _whole(turns: bytes) -> tuple[int, list[str]]:
    end = _best_end(forward(turns, _BEGIN))
    return end, edits_between(turns, _BEGIN, end)


class Piece(NamedTuple):
    """How the turns of a conversation in one partition connect to its turns in others."""

    start: int
    end: int
    is_last: bool
    before: str | None


def connect(borders: Sequence[tuple]) -> dict[tuple, Piece]:
    """Choose the states in which conversations cross from one partition to the next.

    ``borders`` lists (partition, conversation, for each state before it the
    costs and ranks after it, last initial), in order. The crossings are chosen
    as inside a partition.
    """
    pieces = {}
    for key, group in groupby(borders, key=lambda border: border[1]):
        parts = list(group)
        if len(parts) == 1:
            continue
        reached: Reached = ((0, 0), None, None, None)
        origins = []
        for _, _, through, _ in parts:
            best = []
            for after in range(4):
                options = [
                    (held[0] + through[before][after][0], held[1], through[before][after][1], before)
                    for before, held in enumerate(reached)
                    if held and through[before][after]
                ]
                best.append(min(options, default=None))
            origins.append([x and x[3] for x in best])
            reached = _ranked([x and x[:3] for x in best])
        end = _best_end(reached)
        for i in reversed(range(len(parts))):
            start = origins[i][end]
            pieces[parts[i][0], key] = Piece(start, end, i == len(parts) - 1, parts[i - 1][3] if i else None)
            end = start
    return pieces


class _Turns(NamedTuple):
    """Neighbouring rows of one conversation in a partition."""

    key: object
    rows: list[dict]
    faults: list[str | None]
    codes: bytes


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Turns]:
    """The conversations of a sorted partition, with the first fault of every turn."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, key=lambda row: row["id"]):
        turns = list(group)
        faults, last = [], None
        for row in turns:
            this = row["turn"], row["role"], row["text"]
            again = row["repeated"] or this == last
            faults.append("blank" if row["blank"] else "duplicate" if again else "truncated" if row["cut_off"] else None)
            last = this
        states = {None: _FINE, "truncated": _TRUNCATED}
        codes = bytes(turn_code(row["role"], states.get(fault, _UNUSABLE)) for row, fault in zip(turns, faults, strict=True))
        yield _Turns(key, turns, faults, codes)


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and ranks through the first and the last conversation of a partition."""
    ends: list[_Turns] = []
    for turns in _conversations(batches):
        ends = [*ends[:1], turns]
    for turns in ends:
        through = [[(-1, -1) if x is None else x for x in forward(turns.codes, start)] for start in range(4)]
        flat = [[n for pair in reached for n in pair] for reached in through]
        yield pa.record_batch({"part": [turns.rows[0]["part"]], "through": [sum(flat, [])], "last": [turns.rows[-1]["role"][:1]], "id": pa.array([turns.key], pa.int64())})


def _repaired(pieces: Mapping[tuple, Piece], schema: pa.Schema):
    """Rows of the repaired conversations of a partition, deleted turns included."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        for key, rows, faults, codes in _conversations(batches):
            piece = pieces.get((rows[0]["part"], key))
            end, edits = (piece.end, edits_between(codes, piece.start, piece.end)) if piece else _whole(codes)
            state, before = (piece.start, piece.before) if piece else (_BEGIN, None)
            closing = _CLOSING[end][1] if not piece or piece.is_last else ""
            part, place = rows[0]["part"], 0
            for row, fault, letters in [*zip(rows, faults, edits, strict=True), *((None, None, x) for x in closing)]:
                for edit in letters:
                    found = {"id": key, "part": part, "place": place, "edit": edit, "cost": 0, "illegal": False}
                    if edit == "I":
                        state = _NEW[state]
                        out.append(found | {"role": _ROLE[state], "text": "", "cost": _CHANGE})
                    else:
                        illegal = before is not None and before + row["role"][:1] not in ("su", "ua", "au")
                        found |= {"turn": row["turn"], "fault": fault, "illegal": illegal, "role": row["role"], "text": row["text"]}
                        before = row["role"][:1]
                        if edit == "D":
                            found["cost"] = _DELETE
                        else:
                            state = _NEW[state] if edit == "R" else _KEPT[state, before]
                            found["role"] = _ROLE[state] if edit == "R" else row["role"]
                            found["cost"] = _CHANGE * ((edit == "R") + (fault == "truncated"))
                        out.append(found)
                    place += 1
            if len(out) > 5000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    return repair


def repair_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """Make every conversation run: at most one system turn, then user and assistant in turns, ending with the assistant.

    Turns are ordered by number (null first; equal numbers by role, then text).
    A turn's first fault counts: ``blank`` (nothing visible), ``duplicate``
    (role and text occurred earlier), ``truncated`` (doesn't end in ``.``, ``!``
    or ``?``). Turns are kept (K, free), get the role user or assistant (R, 3)
    or are deleted (D, 4; a must for blank ones and duplicates), and empty ones
    are inserted (I, 3). A truncated turn that stays costs 3 more. The cheapest
    edits are chosen; of equally cheap ones, the first in order of their letters.

    Returns a row for each edit: ``id``, ``part`` and ``place`` (their order),
    ``turn``, ``edit``, ``cost``, ``fault``, ``illegal`` (whether this turn may
    not follow the one before it in the input), ``role``, ``text``. Rows with
    edit D are not part of the repaired conversation.

    Turns are sorted across the cluster, so a long conversation spreads over
    several partitions. Its crossings between them are chosen on the driver
    from 32 numbers for each end of a partition. A null role or text counts as
    empty, and a role other than the three known ones must change or go. Null
    ids form one conversation. An empty table gives no rows; other columns are
    ignored.
    """
    rows = turns.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(turn_column).cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_column, "role"), (text_column, "text"))),
    ).withColumn("same", F.md5(F.concat_ws("\0", "id", "role", "text")))
    first = rows.groupBy("same").agg(F.min("turn").alias("first"), F.bool_or(F.col("turn").isNull()).alias("unnumbered"), F.count("*").alias("n"))
    again = F.col("turn").isNotNull() & (F.col("unnumbered") | (F.col("turn") > F.col("first")))
    parts = sieve.block_count(rows, "text")
    placed = (
        rows.join(first.where("n > 1").drop("n"), "same", "left")
        .select("id", "turn", "role", "text", F.coalesce(again, F.lit(False)).alias("repeated"))
        .withColumns({"blank": ~F.col("text").rlike(_SEEN), "cut_off": F.col("text").rlike(_CUT_OFF)})
        .repartitionByRange(parts, "id", "turn", "role")
        .sortWithinPartitions("id", "turn", "role", "text")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    ends = placed.mapInArrow(tidy_batches(_borders), "part long, through array<long>, last string, id long").collect()
    borders = []
    for part, through, last, key in sorted(ends, key=lambda row: row[0]):
        pairs = [None if cost < 0 else (cost, rank) for cost, rank in zip(through[::2], through[1::2], strict=True)]
        borders.append((part, key, [pairs[i : i + 4] for i in range(0, 16, 4)], last))
    schema = pa.schema(
        {
            "id": pa.int64(), "part": pa.int32(), "place": pa.int32(), "turn": pa.int64(), "edit": pa.string(), "cost": pa.int32(),
            "fault": pa.string(), "illegal": pa.bool_(), "role": pa.string(), "text": pa.string(),
        }
    )
    columns = "id long, part int, place int, turn long, edit string, cost int, fault string, illegal boolean, role string, text string"
    return placed.mapInArrow(tidy_batches(_repaired(connect(borders), schema)), columns)


def repair_report(edits: DataFrame) -> DataFrame:
    """A row for each conversation of ``repair_conversations``.

    ``id``, ``gaps`` (missing turn numbers), the number of turns that are
    ``blank``, ``duplicate``, ``truncated`` or ``illegal``, ``cost``, ``audit``
    (all edits as letters) and ``repaired_sha256`` (digest of the repaired
    ``role:text`` lines). The digest takes a conversation's turns one after
    another, so they pass through one task as a stream.
    """

    def letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("id", "edit", "role", "text")), strict=True))
        for key, group in groupby(rows, key=lambda row: row[0]):
            digest, audit, separator = hashlib.sha256(), [], ""
            for _, edit, role, text in group:
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            yield pa.record_batch({"id": pa.array([key], pa.int64()), "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]})

    counted = edits.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
    )
    ordered = edits.select("id", "part", "place", "edit", "role", "text").repartition("id").sortWithinPartitions("id", "part", "place")
    audits = ordered.mapInArrow(tidy_batches(letters), "id long, audit string, repaired_sha256 string")
    return counted.join(audits, counted["id"].eqNullSafe(audits["id"])).drop(audits["id"])
