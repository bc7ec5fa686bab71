"""Jobs over till baskets (``baskets``) and the item catalog (``sku_catalog``).

Basket transactions are the latest revision of each basket with its items
as a sorted set (see :func:`fimkit.operators.baskets.basket_transactions`);
``m`` is the number of distinct baskets, empty ones included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimkit.functions.dates import utc_date
from fimkit.functions.thresholds import min_count_col
from fimkit.operators import analysis, baskets as B, condensed, counting, patterngrowth, profile, rules, sketches
from fimkit.sources import storage, tables
from fimkit.sources.transactions import read_transactions, write_transactions

SUPPORT = 0.005
PAIR_ERROR = 0.001
SUPPORTS = analysis.DEFAULT_SUPPORTS
STANDARD_SUPPORTS = (0.001, 0.002, 0.003, 0.004, 0.005, 0.01, 0.02, 0.07)
HIGH_SUPPORT = 0.01
RULE_CONFIDENCE = 0.3
SAMPLE_FRACTION = 0.2
SAMPLE_SEED = 17


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "baskets", min_partitions=tables.parallelism(spark))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "sku_catalog")


def transactions(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Basket transactions ``(basket_id, *keep, items)``."""
    return B.basket_transactions(load(spark, data_dir), keep=keep)


def _stored(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same, written to the checkpoint folder: revisions are grouped once, however often a job reads the result."""
    storage.shared_dir(spark)
    return transactions(spark, data_dir, keep).checkpoint()


def _spread(tx: DataFrame) -> DataFrame:
    """Deal transactions out before pairs are formed.

    They come out of a grouping, so asking for their number of partitions
    would run that grouping while the query is still being built.
    """
    partitions = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tx.repartition(max(counting.default_spread(tx), partitions))


def _counts(tx: DataFrame, by=()) -> DataFrame:
    return counting.itemset_counts(_spread(tx), by=by, clean=False)


def _frequent_pairs(tx: DataFrame) -> DataFrame:
    """Pairs in at least 0.5% of baskets; items below that are dropped before pairs are formed."""
    threshold = counting.support_threshold(tx, SUPPORT)
    kept = counting.keep_frequent(tx.select("items"), threshold)
    return counting.filter_support(counting.pair_counts(_spread(kept), clean=False), threshold)


# ---------------------------------------------------------------- revisions and cleaning


def normalize_basket_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean transaction per basket from its latest revision, items as a sorted set."""
    return transactions(spark, data_dir)


def basket_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basket's latest revision with all its fields (an idempotent upsert by basket_id)."""
    return B.latest_revisions(load(spark, data_dir)).select(*B.BASKET_COLUMNS)


def basket_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of copies, revisions, null or empty lists, repeated and null items, bad and unknown codes."""
    return B.quality_report(load(spark, data_dir), load_catalog(spark, data_dir))


def quarantine_bad_baskets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split revisions into clean transactions and a quarantine with reasons; both are written.

    Raises if clean plus quarantined revisions do not cover every revision exactly once.
    """
    revs = B.revisions(load(spark, data_dir))
    reasons = B.quarantine_reasons(revs, load_catalog(spark, data_dir))
    base = out_dir or storage.shared_dir(spark, "quarantine", key=data_dir)
    reasons.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    saved = spark.read.parquet(os.path.join(base, "quarantine"))
    clean = B.split_clean(revs, saved)
    clean.write.mode("overwrite").parquet(os.path.join(base, "clean"))
    check = revs.select(F.count(F.lit(1)).alias("all")).select(
        "all",
        spark.read.parquet(os.path.join(base, "clean")).select(F.count(F.lit(1))).scalar().alias("clean"),
        saved.select("basket_id", "version").distinct().select(F.count(F.lit(1))).scalar().alias("bad"),
    ).first()
    if check["clean"] + check["bad"] != check["all"]:
        raise RuntimeError(f"quarantine split lost or duplicated revisions: {check}")
    return saved


def transactions_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write basket transactions as Parquet and read them back through the checked reader."""
    path = out_dir or storage.shared_dir(spark, "basket_transactions", key=data_dir)
    write_transactions(transactions(spark, data_dir), path)
    return read_transactions(spark, path, keep=["basket_id"])


def basket_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, distinct items, mean and maximum set size."""
    return profile.transaction_profile(transactions(spark, data_dir))


def candidate_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and item-plus-pair candidates per set size, to size the counting load."""
    return profile.candidate_load(transactions(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per purchase day, how many arrived more than 24 hours late, and the longest delay."""
    df = load(spark, data_dir)
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    return (
        df.select(utc_date("event_time").alias("event_date"), delay_us.alias("_d"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_d") > 24 * 3600 * 1_000_000).alias("late_rows"),
            (F.max("_d") / 3.6e9).alias("max_delay_hours"),
        )
    )


# ---------------------------------------------------------------- thresholds and counts


def support_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and exact minimum counts for the standard supports."""
    tx = transactions(spark, data_dir)
    m = F.count(F.lit(1)).cast("bigint")
    rows = F.array(
        *[F.struct(F.lit(float(s)).alias("min_sup"), m.alias("m"), min_count_col(s, m).alias("min_count")) for s in STANDARD_SUPPORTS]
    )
    return tx.agg(rows.alias("_r")).select(F.inline("_r"))


def itemset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item and every pair of distinct items with its transaction count, one pass."""
    return _counts(transactions(spark, data_dir))


def _frequent(tx: DataFrame) -> DataFrame:
    threshold = counting.support_threshold(tx, SUPPORT)
    return counting.filter_support(_counts(counting.keep_frequent(tx, threshold)), threshold)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and pairs in at least 0.5% of baskets."""
    return _frequent(_stored(spark, data_dir))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single items in at least 0.5% of baskets (a direct item count, no pairs)."""
    tx = transactions(spark, data_dir)
    return counting.filter_support(counting.item_counts(tx, clean=False), counting.support_threshold(tx, SUPPORT))


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct items in at least 0.5% of baskets, formed from frequent items only."""
    return _frequent_pairs(_stored(spark, data_dir))


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets (k <= 2) at five supports from one shared counting pass."""
    tx = _stored(spark, data_dir)
    kept = counting.keep_frequent(tx, counting.support_threshold(tx, min(SUPPORTS)))
    return analysis.support_sweep(_counts(kept), counting.transaction_count(tx), SUPPORTS)


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent itemsets (k <= 2), ties by size then items."""
    return analysis.top_itemsets(frequent_itemsets(spark, data_dir), 10)


def top_itemsets_per_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent items and the ten most frequent pairs."""
    return analysis.top_itemsets_per_size(frequent_itemsets(spark, data_dir), 10)


# ---------------------------------------------------------------- other miners


def _grown(tx: DataFrame, support: float, max_k: int | None = None) -> DataFrame:
    """Frequent itemsets of at most ``max_k`` items by pattern growth, which ends where large baskets share dozens of items."""
    return patterngrowth.pattern_growth(tx, counting.support_threshold(tx, support), max_k)


def fp_growth_itemsets_k3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of up to three items at support 0.005, the route to sets larger than pairs."""
    return _grown(_stored(spark, data_dir), SUPPORT, 3)


def reconcile_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass pair counter against an independent pattern-growth miner (k <= 2), itemset by itemset."""
    tx = _stored(spark, data_dir)
    return analysis.reconcile(_frequent(tx), _grown(tx, SUPPORT, 2))


def apriori_levelwise_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All frequent itemsets at support 0.01, grown level by level to the fixed point."""
    found = _grown(_stored(spark, data_dir), HIGH_SUPPORT)
    levels = found.select(F.coalesce(F.max("k"), F.lit(0))).scalar()
    return found.select("items", "k", "freq", levels.cast("int").alias("levels"))


def closed_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets (support 0.01) with no superset of the same count."""
    return condensed.closed_itemsets(_grown(_stored(spark, data_dir), HIGH_SUPPORT))


def maximal_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets (support 0.01) contained in no larger frequent itemset."""
    return condensed.maximal_itemsets(_grown(_stored(spark, data_dir), HIGH_SUPPORT))


# ---------------------------------------------------------------- rules


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-consequent rules from frequent itemsets of up to three items, with confidence, lift, support."""
    tx = _stored(spark, data_dir)
    return rules.association_rules(_grown(tx, SUPPORT, 3), counting.transaction_count(tx))


def rule_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Items recommended for every basket by rules of confidence >= 0.3; the rules are saved first."""
    tx = _stored(spark, data_dir)
    fitted = rules.association_rules(_grown(tx, SUPPORT, 3), counting.transaction_count(tx), min_confidence=RULE_CONFIDENCE)
    path = out_dir or storage.shared_dir(spark, "association_rules", key=data_dir)
    fitted.write.mode("overwrite").parquet(path)
    return rules.recommend(tx, spark.read.parquet(path))


def item_cooccurrence_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence and lift in both directions for every pair in at least 0.5% of baskets."""
    tx = _stored(spark, data_dir)
    threshold = counting.support_threshold(tx, SUPPORT)
    counts = _counts(counting.keep_frequent(tx, threshold))
    pairs = counting.filter_support(counts.where(F.col("k") == 2), threshold)
    return rules.pair_lift(counts, pairs, counting.transaction_count(tx))


def also_bought_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the five items most often bought with it, with pair count and confidence."""
    return rules.co_items_top(_counts(transactions(spark, data_dir)), 5)


def next_visit_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers buy on a later visit after buying an item: sequences that at least 1% of known customers show.

    A customer shows a sequence if their first basket with the one item is
    earlier than their last basket with the other, so two times for each item
    are all that is kept of a customer, however many baskets they have. Items
    that too few customers buy are dropped before items are paired.
    """
    tx = transactions(spark, data_dir, keep=("customer_id", "event_time")).where("customer_id is not null")
    storage.shared_dir(spark)
    times = (
        tx.select("customer_id", "event_time", F.explode_outer("items").alias("item"))
        .groupBy("customer_id", "item")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .checkpoint()
    )
    threshold = times.select(min_count_col(HIGH_SUPPORT, F.count_distinct("customer_id"))).scalar()
    buyers = times.where("item is not null").groupBy("item").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= threshold)
    bought = times.join(buyers.select("item"), "item").groupBy("customer_id").agg(F.collect_list(F.struct("item", "first", "last")).alias("bought"))
    each = bought.select("bought", F.explode("bought").alias("one"))
    later = F.transform(F.filter("bought", lambda x: x["last"] > F.col("one.first")), lambda x: x["item"])
    sequences = each.select(F.col("one.item").alias("first_item"), F.explode(later).alias("later_item"))
    shown = sequences.groupBy("first_item", "later_item").agg(F.count("*").alias("customers")).where(F.col("customers") >= threshold)
    return shown.join(buyers.withColumnRenamed("item", "first_item"), "first_item").select(
        "first_item", "later_item", "customers", (F.col("customers") / F.col("buyers")).alias("confidence")
    )


# ---------------------------------------------------------------- per-group mining


def store_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items in the most baskets at each store."""
    tx = transactions(spark, data_dir, keep=("store_id",))
    per = tx.select("store_id", F.explode("items").alias("item")).groupBy("store_id", "item").agg(
        F.count(F.lit(1)).alias("baskets")
    )
    ranked = analysis.top_per_group(per, ["store_id"], [F.desc("baskets"), F.asc("item")], 10)
    return ranked.select("store_id", "rank", "item", "baskets")


def customer_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs each loyalty customer buys together in at least 3 of their baskets (no cap)."""
    tx = transactions(spark, data_dir, keep=("customer_id",)).where(F.col("customer_id").isNotNull())
    pairs = counting.pair_counts(_spread(tx), by=["customer_id"], clean=False)
    return pairs.where(F.col("freq") >= 3).select("customer_id", "items", "freq")


def daily_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs frequent within each purchase day at 1% of that day's baskets."""
    tx = transactions(spark, data_dir, keep=("event_time",)).select(
        "basket_id", utc_date("event_time").alias("event_date"), "items"
    )
    pairs = counting.pair_counts(_spread(tx), by=["event_date"], clean=False)
    days = counting.grouped_threshold(tx, ["event_date"], 0.01, "day_baskets")
    j = pairs.join(days, "event_date").where(F.col("freq") >= F.col("min_count"))
    return j.select("event_date", "items", "freq", "day_baskets")


def monthly_pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of every overall-frequent pair in each calendar month (0 where absent)."""
    tx = _stored(spark, data_dir, keep=("event_time",)).select(
        "basket_id", F.trunc(utc_date("event_time"), "month").alias("month"), "items"
    )
    # One pair-generation pass: monthly counts, summed over months for the overall threshold.
    threshold = counting.support_threshold(tx, SUPPORT)
    monthly = counting.pair_counts(_spread(counting.keep_frequent(tx, threshold)), by=["month"], clean=False)
    overall = monthly.groupBy("items").agg(F.sum("freq").alias("freq"))
    frequent = counting.filter_support(overall, threshold).select("items")
    month_sizes = tx.groupBy("month").agg(F.count(F.lit(1)).alias("month_baskets"))
    # Months are calendar months of the data: a handful, so every frequent pair is
    # paired with each of them through a scalar array rather than a join.
    months = month_sizes.select(F.sort_array(F.collect_list("month"))).scalar()
    grid = frequent.select("items", F.explode(months).alias("month"))
    j = grid.join(monthly.select("month", "items", "freq"), ["items", "month"], "left").join(month_sizes, "month")
    freq = F.coalesce("freq", F.lit(0)).cast("bigint")
    return j.select("items", "month", freq.alias("freq"), "month_baskets", (freq / F.col("month_baskets")).alias("support"))


def department_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments and department pairs together in at least 1% of baskets (items rolled up via the catalog)."""
    tx = transactions(spark, data_dir)
    cat = load_catalog(spark, data_dir).where(F.col("department").isNotNull()).select(
        F.col("sku").alias("item"), "department"
    )
    ex = tx.select("basket_id", F.explode("items").alias("item"))
    depts = ex.join(cat, "item").groupBy("basket_id").agg(F.array_sort(F.collect_set("department")).alias("items"))
    counts = counting.itemset_counts(depts, clean=False)
    return counting.filter_support(counts, counting.support_threshold(tx, 0.01))


def top_pairs_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent pairs (support 0.005) with department and description of both items."""
    frequent = _frequent_pairs(_stored(spark, data_dir)).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "freq"
    )
    top = frequent.orderBy(F.desc("freq"), "item_a", "item_b").limit(20)
    cat = load_catalog(spark, data_dir)
    ca = cat.select(F.col("sku").alias("item_a"), F.col("department").alias("department_a"), F.col("description").alias("description_a"))
    cb = cat.select(F.col("sku").alias("item_b"), F.col("department").alias("department_b"), F.col("description").alias("description_b"))
    j = top.join(ca, "item_a", "left").join(cb, "item_b", "left")
    ranked = analysis.top_per_group(j, [], [F.desc("freq"), F.asc("item_a"), F.asc("item_b")], 20)
    return ranked.select(
        "rank", "item_a", "item_b", "freq", "department_a", "department_b", "description_a", "description_b"
    )


# ---------------------------------------------------------------- approximate


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the number of distinct item codes (relative error well under 5%)."""
    tx = transactions(spark, data_dir)
    est = sketches.approx_distinct(tx.select(F.explode("items").alias("item")), "item", 0.01)
    return est.select(F.col("distinct").alias("distinct_items"))


def _sizes(tx: DataFrame) -> tuple[int, int, int]:
    """Transactions, item occurrences and pairs, in one aggregation."""
    L = F.size("items").cast("bigint")
    r = tx.agg(F.count(F.lit(1)), F.coalesce(F.sum(L), F.lit(0)), F.coalesce(F.sum(L * (L - 1) / 2), F.lit(0))).first()
    return int(r[0]), int(r[1]), int(r[2])


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in at least 1% of baskets with counts within 0.1% of m, in bounded memory."""
    tx = transactions(spark, data_dir)
    m, n_items, _ = _sizes(tx)
    items = tx.select(F.explode("items").alias("item"))
    return sketches.heavy_hitters(items, "item", m, n_items, 0.01, 0.001).select("item", "est_freq")


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs at support 0.005 with counts within 0.1% of m, from bounded per-task summaries.

    A pair is reported from 0.4% of m up. Items below that are in no such pair
    and are dropped before pairs are formed.
    """
    tx = _stored(spark, data_dir).select("items")
    kept = counting.keep_frequent(tx, counting.support_threshold(tx, SUPPORT - PAIR_ERROR))
    m, _, n_pairs = _sizes(kept)
    pairs = counting.candidate_pairs(_spread(kept), "items", [], with_self=False)
    est = sketches.approx_pair_counts(pairs, m, n_pairs, SUPPORT, PAIR_ERROR)
    return est.select(F.array("a", "b").alias("items"), "est_freq")


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent items and pairs (support 0.005) estimated from a 20% Bernoulli sample of baskets.

    Counts in the sample are divided by the sampled fraction; an itemset is
    reported when its scaled count reaches the full-data threshold.
    """
    tx = transactions(spark, data_dir)
    sample = tx.sample(withReplacement=False, fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED)
    counts = _counts(sample)
    threshold = counting.support_threshold(tx, SUPPORT)
    est = (F.col("freq") / F.lit(SAMPLE_FRACTION)).cast("bigint")
    return counts.select("items", "k", F.col("freq").alias("sample_freq"), est.alias("est_freq")).where(
        F.col("est_freq") >= threshold
    )
