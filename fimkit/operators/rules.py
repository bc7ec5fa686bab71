"""Association rules and co-occurrence measures from itemset counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def association_rules(itemsets: DataFrame, m: Column, min_confidence: float = 0.0) -> DataFrame:
    """Rules with one consequent from every frequent itemset of 2+ items.

    For itemset ``Z`` and each ``c`` in ``Z``: antecedent ``Z - {c}``,
    ``confidence = freq(Z) / freq(antecedent)``,
    ``lift = confidence / (freq({c}) / m)``, ``support = freq(Z) / m``.
    Antecedent and consequent counts come from equi-joins on the itemset
    table (every subset of a frequent itemset is frequent, so both exist).
    """
    z = itemsets.where(F.col("k") >= 2).select("items", "freq")
    rules = z.select("items", "freq", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq"
    )
    ant = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("ant_freq"))
    cons = itemsets.where(F.col("k") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("cons_freq"))
    j = rules.join(ant, "antecedent").join(cons, "consequent")
    conf = F.col("freq") / F.col("ant_freq")
    out = j.select(
        "antecedent",
        "consequent",
        F.col("freq").cast("bigint"),
        conf.alias("confidence"),
        (conf / (F.col("cons_freq") / m)).alias("lift"),
        (F.col("freq") / m).alias("support"),
    )
    if min_confidence > 0:
        out = out.where(F.col("confidence") >= min_confidence)
    return out


def pair_lift(itemsets: DataFrame, pairs: DataFrame, m: Column) -> DataFrame:
    """Both directions of every given pair with confidence and lift.

    ``pairs`` are k = 2 rows; item counts come from the k = 1 rows of
    ``itemsets``. ``lift = pair_freq * m / (freq(a) * freq(b))``.
    """
    items = itemsets.where(F.col("k") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("item_freq"))
    two = pairs.select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("freq").alias("pair_freq"))
    both = two.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "pair_freq").unionByName(
        two.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "pair_freq")
    )
    fa = items.select(F.col("item").alias("antecedent"), F.col("item_freq").alias("fa"))
    fc = items.select(F.col("item").alias("consequent"), F.col("item_freq").alias("fc"))
    j = both.join(fa, "antecedent").join(fc, "consequent")
    return j.select(
        "antecedent",
        "consequent",
        F.col("pair_freq").cast("bigint"),
        (F.col("pair_freq") / F.col("fa")).alias("confidence"),
        (F.col("pair_freq") * m / (F.col("fa") * F.col("fc"))).alias("lift"),
    )


def co_items_top(itemsets: DataFrame, n: int = 5) -> DataFrame:
    """For each item, the ``n`` items most often in the same transaction, with confidence."""
    items = itemsets.where(F.col("k") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("item_freq"))
    two = itemsets.where(F.col("k") == 2).select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), "freq")
    both = two.select(F.col("a").alias("item"), F.col("b").alias("co_item"), F.col("freq").alias("pair_freq")).unionByName(
        two.select(F.col("b").alias("item"), F.col("a").alias("co_item"), F.col("freq").alias("pair_freq"))
    )
    w = Window.partitionBy("item").orderBy(F.desc("pair_freq"), F.asc("co_item"))
    top = both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return top.join(items, "item").select(
        "item", "rank", "co_item", F.col("pair_freq").cast("bigint"), (F.col("pair_freq") / F.col("item_freq")).alias("confidence")
    )


def recommend(tx: DataFrame, rules: DataFrame, tid: str = "basket_id") -> DataFrame:
    """Consequents of every rule whose antecedent lies inside the transaction, minus its items.

    Antecedents have one or two items, so each transaction is matched through
    its items and item pairs (the same candidates the pair counter emits),
    joined on the antecedent. Transactions with no match get an empty array.
    """
    singles = tx.select(tid, F.explode("items").alias("_a")).select(tid, F.array("_a").alias("antecedent"))
    ex = tx.select(tid, "items", F.posexplode("items").alias("_pos", "_a"))
    doubles = ex.select(tid, "_a", F.explode(F.slice("items", F.col("_pos") + 2, F.size("items"))).alias("_b")).select(
        tid, F.array("_a", "_b").alias("antecedent")
    )
    keys = singles.unionByName(doubles)
    r = rules.select("antecedent", "consequent").distinct()
    hits = keys.join(r, "antecedent").groupBy(tid).agg(F.collect_set("consequent").alias("_c"))
    j = tx.join(hits, tid, "left")
    preds = F.sort_array(F.array_except(F.coalesce("_c", F.array().cast("array<string>")), F.col("items")))
    return j.select(tid, preds.alias("predictions"))
