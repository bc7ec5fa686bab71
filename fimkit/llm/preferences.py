"""Format pairs of conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns that both conversations begin with."""
    most = F.least(F.size(chosen), F.size(rejected))
    same = F.transform(F.slice(chosen, 1, most), lambda turn, i: turn == F.get(rejected, i))
    stop = F.array_position(same, False)
    return F.when(stop > 0, stop.cast("int") - 1).otherwise(most)


def render(turns: Column) -> Column:
    """Turns as text: a header with the role, the text, and an end mark, each mark on its own line."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit("<|end|>\n"))), "")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _trained(turns: Column) -> Column:
    """Where the text of the assistant's turns, end marks included, lies in the rendered turns."""
    empty = F.array().cast("array<struct<start:int,end:int>>")
    step = lambda done, turn: F.struct(
        (done["at"] + F.length(_header(turn)) + F.length(turn["text"]) + 8).alias("at"),
        F.when(
            turn["role"] == "assistant",
            F.array_append(
                done["spans"],
                F.struct(
                    (done["at"] + F.length(_header(turn))).alias("start"),
                    (done["at"] + F.length(_header(turn)) + F.length(turn["text"]) + 7).alias("end"),
                ),
            ),
        )
        .otherwise(done["spans"])
        .alias("spans"),
    )
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda done: done["spans"])


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One training example for each conversation that has a chosen and a rejected version.

    Both inputs have a row per turn: ``conv_id``, ``turn``, ``role``, ``text``.
    The turns that both versions begin with become the prompt, rendered once;
    the rest of each version becomes a completion. ``chosen_mask`` and
    ``rejected_mask`` list the character ranges of a completion to train on:
    what the assistant says, with its end mark.

    Turns follow their number, equal numbers their role and text. A null role
    counts as ``user`` and a null text as empty. ``<|`` inside a role or text
    becomes ``< |``, so that no text can pose as a mark. Identical rows of a
    version count once. Rows with a null ``conv_id`` and conversations with
    only one version are left out; two equal versions give empty completions.
    Other columns are ignored.
    """

    def turns(rows: DataFrame, side: str) -> DataFrame:
        plain = lambda name, default: F.replace(F.coalesce(name, F.lit(default)), F.lit("<|"), F.lit("< |"))
        return rows.where("conv_id is not null").select(
            "conv_id", F.lit(side).alias("side"), "turn", plain("role", "user").alias("role"), plain("text", "").alias("text")
        )

    def version(side: str) -> Column:
        own = F.collect_set(F.when(F.col("side") == side, F.struct("turn", "role", "text")))
        return F.transform(F.sort_array(own), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(side)

    both = turns(chosen, "chosen").unionByName(turns(rejected, "rejected")).groupBy("conv_id").agg(version("chosen"), version("rejected"))
    both = both.where("size(chosen) > 0 and size(rejected) > 0")
    both = both.withColumn("n_prompt_turns", shared_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda side: F.slice(side, F.col("n_prompt_turns") + 1, F.size(side))
    return both.select(
        "conv_id",
        "n_prompt_turns",
        render(F.slice("chosen", F.lit(1), F.col("n_prompt_turns"))).alias("prompt"),
        render(rest("chosen")).alias("chosen"),
        _trained(rest("chosen")).alias("chosen_mask"),
        render(rest("rejected")).alias("rejected"),
        _trained(rest("rejected")).alias("rejected_mask"),
    )
