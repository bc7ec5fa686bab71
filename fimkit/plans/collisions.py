"""Jobs over the detector-event table ``collisions``.

Every collisions row (redelivered copies included) is one transaction of 28
decile items, one per feature ``f0 ... f27``; ``event_id``, ``run_id``,
``recorded_at`` and ``label`` are not features. The shared definition uses
exact cuts with repeated cuts dropped, so bins are numbered densely.

Mining runs on integer item ids (``feature_index * 10 + bin``) and labels
are restored on the small result; see :mod:`fimkit.operators.counting`.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fimkit.functions.thresholds import min_count_col
from fimkit.operators import analysis, counting, discretize, fpgrowth, profile
from fimkit.sources import schemas, storage, summaries, tables
from fimkit.sources.transactions import read_transactions, write_transactions

FEATURES = schemas.COLLISION_FEATURES
NOT_FEATURES = ("event_id", "run_id", "recorded_at", "label")
BINS = 10
STRIDE = 10
SUPPORT = 0.005
SUPPORTS = analysis.DEFAULT_SUPPORTS
APPROX_ERROR = 0.001
FIRST_N = 20_000
# Encoding split for the frozen-cut jobs: fit on rows recorded before it, encode the rest.
FROZEN_SPLIT = "2026-04-16 00:00:00Z"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "collisions", min_partitions=tables.parallelism(spark))


def features_of(df: DataFrame) -> list[str]:
    """Numeric features of the table: every numeric column except the id, run, time and label."""
    return discretize.numeric_features(df, exclude=NOT_FEATURES)


def fit_cuts(df: DataFrame, exact: bool = True, dedupe: bool = True) -> dict[str, list[float]]:
    """Decile cuts of all 28 features (exact ranks or a 0.001 sketch), optionally de-duplicated."""
    feats = features_of(df)
    if exact:
        cuts = discretize.collect_cuts(discretize.exact_cutpoints(df, feats, BINS), feats)
    else:
        cuts = discretize.approx_cutpoints(df, feats, BINS, APPROX_ERROR)
    if dedupe:
        cuts = {f: discretize.dedupe_cuts(c) for f, c in cuts.items()}
    return cuts


def transactions(df: DataFrame, cuts: dict[str, list[float]], keep=("event_id",)) -> DataFrame:
    """Collision transactions: ``keep`` columns plus 28 labelled items in feature order."""
    return discretize.encode_items(df, cuts, FEATURES, keep=keep)


def coded(df: DataFrame, cuts: dict[str, list[float]], keep=()) -> DataFrame:
    """Collision transactions as integer item ids (for mining)."""
    return discretize.encode_codes(df, cuts, FEATURES, keep=keep, stride=STRIDE)


def counts_of(codes: DataFrame, by=()) -> DataFrame:
    """Unfiltered item and pair counts of coded transactions (still coded)."""
    return counting.itemset_counts(codes, "codes", by=by, clean=False, num_partitions=counting.default_spread(codes), n_items=len(FEATURES) * STRIDE)


def decode(itemsets: DataFrame) -> DataFrame:
    return counting.decode_itemsets(itemsets, FEATURES, STRIDE)


# ---------------------------------------------------------------- cutpoints


def quantile_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decile cuts of every feature, repeated cuts kept: ``(feature, cut_index, cut)``."""
    df = load(spark, data_dir)
    return discretize.exact_cutpoints(df, features_of(df), BINS)


def distinct_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decile cuts with repeats removed and renumbered 1, 2, ...: the dense-bin cuts."""
    df = load(spark, data_dir)
    return discretize.dedupe_cut_table(discretize.exact_cutpoints(df, features_of(df), BINS))


def approx_quantile_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile cuts from one sketch pass over all features (relative error 0.001), repeats kept."""
    df = load(spark, data_dir)
    cuts = discretize.approx_cutpoints(df, features_of(df), BINS, APPROX_ERROR)
    return discretize.cuts_table(spark, cuts)


def feature_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, NaN, distinct values, min and max per feature, to validate raw input."""
    df = load(spark, data_dir)
    return profile.feature_quality(df, features_of(df))


# ---------------------------------------------------------------- encoding


def bin_counts_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dense bin of each feature: ``(feature, bin, item, rows)``."""
    df = load(spark, data_dir)
    cuts = fit_cuts(df)
    tx = transactions(df, cuts, keep=())
    return bin_counts(tx)


def bin_counts(tx: DataFrame) -> DataFrame:
    """Rows per item of an encoded table, split back into feature and bin."""
    per_item = tx.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    pattern = r"^(.*)_q([0-9]+)$"
    return per_item.select(
        F.regexp_extract("item", pattern, 1).alias("feature"),
        F.regexp_extract("item", pattern, 2).cast("int").alias("bin"),
        "item",
        F.col("rows").cast("bigint"),
    )


def _write_and_read(spark: SparkSession, tx: DataFrame, path: str, keep=("event_id",)) -> DataFrame:
    write_transactions(tx, path)
    return read_transactions(spark, path, keep=list(keep))


def encode_collision_transactions_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every event with exact, de-duplicated cuts; write the transactions as Parquet."""
    df = load(spark, data_dir)
    tx = transactions(df, fit_cuts(df, exact=True))
    path = out_dir or storage.shared_dir(spark, "collision_transactions_exact", key=data_dir)
    return _write_and_read(spark, tx, path)


def encode_collision_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every event with approximate (0.001) cuts, repeats dropped; write as Parquet."""
    df = load(spark, data_dir)
    tx = transactions(df, fit_cuts(df, exact=False))
    path = out_dir or storage.shared_dir(spark, "collision_transactions", key=data_dir)
    return _write_and_read(spark, tx, path)


def collision_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, distinct items, mean and maximum length, with the encoding settings."""
    df = load(spark, data_dir)
    tx = transactions(df, fit_cuts(df), keep=())
    return profile.transaction_profile(tx).select(
        "*", F.lit(BINS).cast("int").alias("bins"), F.lit(0.0).alias("relative_error")
    )


def first_n_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20,000 transactions by event number (cuts fitted on the whole table)."""
    df = load(spark, data_dir)
    return transactions(analysis.first_by(df, FIRST_N, "event_id"), fit_cuts(df))


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event numbers carried by more than one row, and whether those rows are identical.

    Rows are compared through a hash of the whole row grouped per event;
    ``count(distinct row)`` of 1 means every copy is equal (NaN equals NaN
    and null equals null under grouping semantics).
    """
    df = load(spark, data_dir)
    row = F.struct(*[F.col(c) for c in df.columns if c != "event_id"])
    per_copy = df.groupBy("event_id", row.alias("_row")).agg(F.count(F.lit(1)).alias("c"))
    out = per_copy.groupBy("event_id").agg(
        F.sum("c").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return out.where(F.col("copies") > 1).select("event_id", "copies", (F.col("_variants") == 1).alias("identical"))


def encode_with_frozen_cuts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit exact cuts on early events, save them as a table, encode later events from the saved cuts."""
    df = load(spark, data_dir)
    split = F.to_timestamp(F.lit(FROZEN_SPLIT))
    early = df.where(F.col("recorded_at") < split)
    late = df.where(F.col("recorded_at") >= split)
    base = out_dir or storage.shared_dir(spark, "frozen_cuts", key=data_dir)
    cuts_path = os.path.join(base, "cuts")
    save_frozen_cuts(early, cuts_path)
    cuts = load_frozen_cuts(spark, cuts_path)
    return transactions(late, cuts, keep=("event_id", "recorded_at"))


def save_frozen_cuts(df: DataFrame, path: str) -> None:
    """Fit exact de-duplicated cuts and write them as a ``(feature, cuts array<double>)`` table."""
    spark = df.sparkSession
    cuts = fit_cuts(df)
    rows = [(f, [float(c) for c in cuts.get(f, [])]) for f in FEATURES]
    spark.createDataFrame(rows, "feature string, cuts array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load_frozen_cuts(spark: SparkSession, path: str) -> dict[str, list[float]]:
    """Read a saved cut table (one row per feature) back into driver-side lists."""
    return {r["feature"]: list(r["cuts"] or []) for r in spark.read.parquet(path).collect()}


# ---------------------------------------------------------------- mining


def collision_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature deciles (items and pairs) occurring together in at least 0.5% of events."""
    df = load(spark, data_dir)
    counts = counts_of(coded(df, fit_cuts(df)))
    return decode(counting.filter_support(counts, counting.support_threshold(df, SUPPORT)))


def itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of frequent collision itemsets per size (1, 2) and in total, at support 0.005."""
    df = load(spark, data_dir)
    counts = counts_of(coded(df, fit_cuts(df)))
    return analysis.count_by_size(counting.filter_support(counts, counting.support_threshold(df, SUPPORT)))


def _sweep(df: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    counts = counts_of(coded(df, cuts))
    return analysis.support_sweep(counts, counting.transaction_count(df), SUPPORTS)


def collision_support_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequent itemsets (k <= 2) at five supports from one counting pass; writes the summary CSV."""
    df = load(spark, data_dir)
    sweep = _sweep(df, fit_cuts(df))
    path = out_dir or storage.shared_dir(spark, "collision_support_sweep", key=data_dir)
    summaries.write_summary_csv(sweep, path)
    return summaries.read_summary_csv(spark, path, schemas.SWEEP_SUMMARY)


def approx_encoded_collision_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-support sweep on transactions encoded with approximate (0.001) cuts."""
    df = load(spark, data_dir)
    return _sweep(df, fit_cuts(df, exact=False))


def summary_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the support-sweep summary as one CSV with a header and read it back with declared types."""
    df = load(spark, data_dir)
    path = out_dir or storage.shared_dir(spark, "summary_round_trip", key=data_dir)
    summaries.write_summary_csv(_sweep(df, fit_cuts(df)), path)
    return summaries.read_summary_csv(spark, path, schemas.SWEEP_SUMMARY)


def _grown_sweep(spark: SparkSession, data_dir: str, max_k: int, path: str) -> DataFrame:
    df = load(spark, data_dir)
    sweep = analysis.grown_sweep(coded(df, fit_cuts(df)), df.count(), max_k, SUPPORTS)
    summaries.write_summary_csv(sweep, path)
    return summaries.read_summary_csv(spark, path, schemas.SWEEP_SUMMARY)


def fp_growth_support_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five-support summary (k <= 2) from the pattern-growth miner, which mines once, at the lowest support."""
    return _grown_sweep(spark, data_dir, 2, out_dir or storage.shared_dir(spark, "fp_growth_support_sweep", key=data_dir))


def support_sweep_three_items(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_k: int = 3) -> DataFrame:
    """The five-support summary of itemsets with at most ``max_k`` items, by pattern growth."""
    return _grown_sweep(spark, data_dir, max_k, out_dir or storage.shared_dir(spark, f"support_sweep_{max_k}_items", key=data_dir))


def compare_miner_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass and pattern-growth sweeps joined on support and threshold, with their itemset ratio."""
    left = collision_support_sweep(spark, data_dir, storage.shared_dir(spark, "compare", "single_scan", key=data_dir))
    right = fp_growth_support_sweep(spark, data_dir, storage.shared_dir(spark, "compare", "fp_growth", key=data_dir))
    return analysis.compare_sweeps(left, right)


def fp_growth_all_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent decile itemset of any size at support 0.005, by pattern growth."""
    df = load(spark, data_dir)
    return decode(fpgrowth.fp_growth(coded(df, fit_cuts(df)), min_support=SUPPORT, m=df.count(), items_col="codes"))


def exact_pairs_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact frequent items and pairs of the first 20,000 events (cuts from the whole table).

    Items and pairs are counted by two independent aggregations (not the
    fused one-pass counter) so the result can serve as ground truth.
    """
    df = load(spark, data_dir)
    sample = transactions(analysis.first_by(df, FIRST_N, "event_id"), fit_cuts(df))
    threshold = counting.support_threshold(sample, SUPPORT)
    # The limit leaves one partition; spread it before the quadratic pair generation,
    # about a thousand transactions per task (the sample size, not the cluster, sets it).
    spread = sample.repartition(min(counting.default_spread(df), max(1, FIRST_N // 1000)))
    items = counting.item_counts(spread, clean=False)
    pairs = counting.pair_counts(spread, clean=True)
    return counting.filter_support(items.unionByName(pairs), threshold)


def run_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent items and pairs within each data-taking run, at 5% of the run's events."""
    df = load(spark, data_dir)
    codes = coded(df, fit_cuts(df), keep=("run_id",))
    counts = counts_of(codes, by=("run_id",))
    sizes = counting.grouped_threshold(df, ["run_id"], 0.05, "run_rows")
    freq = counts.join(sizes, "run_id").where(F.col("freq") >= F.col("min_count"))
    return decode(freq.select("run_id", "items", "k", "freq", "run_rows"))


def contrast_itemsets_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and pairs whose support differs between signal and background events.

    One counting pass with two conditional counts per itemset, instead of
    mining each class separately.
    """
    df = load(spark, data_dir).where(F.col("label").isNotNull())
    codes = coded(df, fit_cuts(load(spark, data_dir)), keep=("label",))
    base = codes.select((F.col("label") == 1.0).alias("_sig"), (F.col("label") == 0.0).alias("_bg"), "codes")
    base = counting.spread(base, counting.default_spread(base))
    pairs = counting.candidate_pairs(base, "codes", ["_sig", "_bg"], with_self=True)
    agg = pairs.groupBy("a", "b").agg(
        F.count_if("_sig").alias("freq_signal"), F.count_if("_bg").alias("freq_background")
    )
    m1 = df.select(F.count_if(F.col("label") == 1.0)).scalar()
    m0 = df.select(F.count_if(F.col("label") == 0.0)).scalar()
    keep = (F.col("freq_signal") >= min_count_col(SUPPORT, m1)) | (F.col("freq_background") >= min_count_col(SUPPORT, m0))
    single = F.col("a") == F.col("b")
    out = agg.where(keep).select(
        F.when(single, F.array("a")).otherwise(F.array("a", "b")).alias("items"),
        F.when(single, F.lit(1)).otherwise(F.lit(2)).alias("k"),
        F.col("freq_signal").cast("bigint"),
        F.col("freq_background").cast("bigint"),
        F.try_divide("freq_signal", m1).alias("support_signal"),
        F.try_divide("freq_background", m0).alias("support_background"),
    )
    out = out.withColumn(
        "ratio",
        F.when(F.col("freq_background") != 0, F.col("support_signal") / F.col("support_background")),
    )
    return decode(out)


# ---------------------------------------------------------------- classification

RULE_SUPPORT = 0.005
RULE_CONFIDENCE = 0.5
HOLDOUT_BUCKETS = 5


def associative_label_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal/background prediction for every event from class-association rules.

    Rules ``X -> label`` (X an item or pair of deciles) are mined on labelled
    training events with one counting pass grouped by label; a rule is kept
    when ``freq(X, label) >= ceil(0.005 * m_train)`` and its confidence
    ``freq(X, label) / freq(X)`` is at least 0.5. Each event takes the label
    of its most confident matching rule (then higher support, then smaller
    itemset), or the majority training label when none matches. One event in
    five, chosen by a hash of ``event_id``, is held out of training so
    ``held_out`` rows measure accuracy on unseen events.
    """
    df = load(spark, data_dir)
    codes = coded(df, fit_cuts(df), keep=("event_id", "label"))
    held = (F.abs(F.xxhash64("event_id")) % HOLDOUT_BUCKETS) == 0
    codes = codes.withColumn("held_out", held)
    train = codes.where(F.col("label").isNotNull() & ~F.col("held_out"))
    per_class = counts_of(train.select("label", "codes"), by=("label",))
    total = per_class.groupBy("items").agg(F.sum("freq").alias("cover"))
    threshold = counting.support_threshold(train, RULE_SUPPORT)
    rules = (
        per_class.join(total, "items")
        .select("items", "label", "freq", (F.col("freq") / F.col("cover")).alias("confidence"))
        .where((F.col("freq") >= threshold) & (F.col("confidence") >= RULE_CONFIDENCE))
    )
    majority = train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "label").limit(1)
    default = majority.select(F.first("label")).scalar()
    # At most (features x bins)^2 itemsets have rules, whatever the number of events.
    best_first = [F.desc("confidence"), F.desc("freq"), F.size("items"), F.col("items"), F.col("label")]
    ranked = rules.orderBy(*best_first).toArrow()
    listed = spark.createDataFrame(ranked.append_column("_place", pa.array(range(len(ranked)), pa.int32())))
    listed = listed.select("_place", F.col("label").alias("rule_label"), "confidence", "items")
    # Copies of an event are identical rows, so each event is returned once.
    events = best_rules(codes, ranked["items"].to_pylist()).dropDuplicates(["event_id"])
    return decode(
        events.join(F.broadcast(listed), "_place", "left").select(
            "event_id",
            "label",
            F.coalesce("rule_label", default).alias("prediction"),
            "confidence",
            F.coalesce("items", F.array().cast("array<int>")).alias("items"),
            "held_out",
        )
    ).withColumnRenamed("items", "rule_items")


def best_rules(events: DataFrame, rules: list[list[int]]) -> DataFrame:
    """Replace the ``codes`` of each event by ``_place``: that of the first of ``rules`` whose one or two items it has, or null."""
    none = len(rules)
    places = np.full((len(FEATURES) * STRIDE,) * 2, none, np.int32)
    for i in range(none - 1, -1, -1):
        places[rules[i][0], rules[i][-1]] = i
    first, second = np.triu_indices(len(FEATURES))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["codes"].flatten().to_numpy().reshape(len(batch), -1)
            best = places[codes[:, first], codes[:, second]].min(axis=1, initial=none)
            yield batch.drop_columns(["codes"]).append_column("_place", pa.array(best, mask=best == none))

    rest = events.drop("codes")
    return events.mapInArrow(find, T.StructType([*rest.schema.fields, T.StructField("_place", T.IntegerType())]))


# ---------------------------------------------------------------- raw CSV input


def collision_csv_encoding(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode detector events that arrive as a raw CSV file with a header.

    The events are first written out as CSV (the form raw feature files
    arrive in), then read back with the header and inferred types; the
    numeric features are discovered from the inferred schema, cast to double
    and encoded exactly as the Parquet path encodes them. The result equals
    ``encode_collision_transactions_exact``.
    """
    base = out_dir or storage.shared_dir(spark, "collision_csv", key=data_dir)
    csv_path = os.path.join(base, "events_csv")
    load(spark, data_dir).write.mode("overwrite").option("header", True).csv(csv_path)
    raw = tables.read_csv_table(spark, csv_path)
    selected, feats = discretize.select_features(raw, exclude=NOT_FEATURES, keep=("event_id",))
    cuts = discretize.collect_cuts(discretize.exact_cutpoints(selected, feats, BINS), feats)
    cuts = {f: discretize.dedupe_cuts(c) for f, c in cuts.items()}
    return discretize.encode_items(selected, cuts, feats, keep=("event_id",))
