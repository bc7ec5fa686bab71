"""Mix sources of a corpus to target weights, level by level."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^ \t\n\x0B\f\r]+"
_FEW_LEAVES = 10_000


def _share_out(nodes: DataFrame, parent: list[str], columns: list[str]) -> DataFrame:
    """Give each parent's ``budget`` to its children by ``weight``, none more than its ``capacity``.

    What a full child can't take goes to its siblings by their weights: with
    the children in order of capacity per weight, those before the first one
    that isn't filled are full, and the rest share what is left.
    """
    among = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = among.orderBy(F.col("capacity") / F.col("weight"), *columns)
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = (F.col("budget") - before) / weights
    open_rate = F.when(F.col("capacity") > F.col("weight") * F.col("rate"), F.col("rate"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        nodes.where("weight > 0")
        .withColumn("rate", rate)
        .withColumn("open_rate", F.first(open_rate, ignorenulls=True).over(whole))
        .withColumn("budget", F.least("capacity", F.coalesce(F.col("weight") * F.col("open_rate"), F.col("capacity"))))
        .drop("rate", "open_rate")
    )


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float) -> DataFrame:
    """Token budget of every leaf of the tree whose ``levels`` run from the top down.

    ``leaves`` has a row per leaf with its ``capacity`` in tokens. ``weights``
    maps a node's path, such as ``web/en/news``, to its weight among its
    siblings; nodes that it doesn't name weigh 1. A shortage is made up by
    siblings first, and by other branches only if a whole branch is short.
    """
    named = [F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]
    known = F.create_map(*named) if named else F.create_map().cast("map<string,double>")
    budgets = leaves.agg(F.least(F.lit(float(budget)), F.sum("capacity")).alias("budget"))
    for depth in range(1, len(levels) + 1):
        columns, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*columns).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", F.coalesce(F.try_element_at(known, F.concat_ws("/", *columns)), F.lit(1.0)))
        nodes = nodes.join(budgets, parent) if parent else nodes.crossJoin(F.broadcast(budgets))
        budgets = _share_out(nodes, parent, columns).select(*columns, "budget")
    return budgets


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    share: float,
    max_epochs: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Choose documents so that the branches of a tree hold given shares of the tokens.

    ``levels`` names the levels of the tree from the top down and the value of
    each (a null counts as ``unknown``). The result has about ``share`` times
    the tokens of ``docs``; a token is a word here. Each leaf gets a budget
    (see ``leaf_budgets``) and fills it with whole epochs of its documents,
    ``max_epochs`` at most, and the beginning of one more: in the seeded order
    of that epoch, the longest run of whole documents that fits.

    Only counts are shuffled, never texts. The end of the run is located in
    two steps, among hash ranges and then inside one range, whose sizes are
    about the square root of the number of documents, so a source with a third
    of all documents takes no large task. Tables of up to 10,000 leaves are sent
    to every task; larger ones are joined by leaf.

    Returns the input columns and ``epoch`` (from 0; it replaces a column of
    that name), a row for each time that a document is used. Rows that repeat
    an id are chosen together. Documents without words cost nothing and belong
    to every epoch; an empty table gives no rows.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    tokens = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORDS)), F.lit(0)).cast("long")
    value = {n: F.coalesce(x.cast("string"), F.lit("unknown")) for n, x in zip(names, levels.values(), strict=True)}
    counted = docs.select(*(x.alias(n) for n, x in value.items()), F.col(id_column).alias("_id"), tokens.alias("_tokens")).checkpoint()
    leaves = counted.groupBy(*names).agg(F.sum("_tokens").cast("double").alias("held"), F.count("*").alias("rows"))
    leaves = leaves.withColumn("capacity", F.col("held") * max_epochs).checkpoint()
    total, rows, size = leaves.agg(F.coalesce(F.sum("held"), F.lit(0.0)), F.coalesce(F.sum("rows"), F.lit(0)), F.count("*")).first()
    of_leaves = F.broadcast if size <= _FEW_LEAVES else lambda table: table
    budgets = leaf_budgets(leaves, names, weights, share * total)
    full = F.when(F.col("held") > 0, F.floor(F.col("budget") / F.col("held") + 1e-9)).otherwise(max_epochs).cast("int")
    plan = (
        leaves.join(budgets, names)
        .withColumn("full", full)
        .select(*names, "full", (F.col("budget") - F.col("full") * F.col("held")).alias("left"))
        .checkpoint()
    )

    ranges = max(1, math.isqrt(rows))
    place = F.xxhash64(F.lit(seed), F.col("full"), F.col("_id"))
    placed = counted.join(of_leaves(plan), names).where("left >= 1").select(*names, "left", "_tokens", place.alias("place"))
    placed = placed.withColumn("range", F.floor((F.col("place") / 2.0**64 + 0.5) * ranges))
    sums = placed.groupBy(*names, "left", "range").agg(F.sum("_tokens").alias("held"))
    up_to = F.sum("held").over(Window.partitionBy(*names).orderBy("range"))
    last = sums.withColumn("up_to", up_to).where("up_to > left").groupBy(*names).agg(F.min_by(F.struct("range", (F.col("up_to") - F.col("held")).alias("before")), "range").alias("last"))
    inside = placed.join(of_leaves(last), names).where("range = last.range")
    run = F.col("last.before") + F.sum("_tokens").over(Window.partitionBy(*names, "range").orderBy("place"))
    ends = inside.withColumn("run", run).where("run > left").groupBy(*names).agg(F.min("place").alias("end"))

    cuts = plan.join(ends, names, "left")
    columns = [c for c in docs.columns if c != "epoch"]
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(id_column).alias("_id"), *(x.alias(n) for n, x in value.items()))
    chosen = F.when(F.col("left") >= 1, F.coalesce(F.xxhash64(F.lit(seed), F.col("full"), F.col("_id")) < F.col("end"), F.lit(True)))
    epochs = F.col("full") + F.coalesce(chosen, F.lit(False)).cast("int")
    used = F.explode(F.filter(F.sequence(F.lit(0), F.lit(max_epochs)), lambda e: e < epochs))
    return marked.join(of_leaves(cuts), names).select("row", used.alias("epoch")).select("row.*", "epoch")
