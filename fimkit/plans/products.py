"""Jobs over product listings (``product_features``).

Each listing is one transaction of 93 decile items ``feat_<j>_q<bin>``,
one per integer feature ``feat_1 ... feat_93``. Repeated cuts are kept, so
bin numbers skip where deciles coincide (a mostly-zero feature has bins
among 0, 7, 8, 9). ``price``, ``listed_on``, ``active`` and ``target`` are
not numeric features; ``product_id`` is an id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimkit.operators import analysis, counting, discretize, profile
from fimkit.plans.collisions import bin_counts
from fimkit.sources import schemas, storage, summaries, tables
from fimkit.sources.transactions import read_transactions, write_transactions

FEATURES = schemas.PRODUCT_FEATURES
NOT_FEATURES = ("product_id",)
BINS = 10
STRIDE = 10
SUPPORT = 0.005
SUPPORTS = analysis.DEFAULT_SUPPORTS
APPROX_ERROR = 0.001
CLASS_SUPPORT = 0.05


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "product_features", min_partitions=tables.parallelism(spark))


def features_of(df: DataFrame) -> list[str]:
    """Whitelisted numeric columns except the id (decimal price and the rest fall out by type)."""
    return discretize.numeric_features(df, exclude=NOT_FEATURES)


def fit_cuts(df: DataFrame, exact: bool = True) -> dict[str, list[float]]:
    """Decile cuts of all 93 features, repeated cuts kept."""
    feats = features_of(df)
    if exact:
        return discretize.collect_cuts(discretize.exact_cutpoints(df, feats, BINS), feats)
    return discretize.approx_cutpoints(df, feats, BINS, APPROX_ERROR)


def transactions(df: DataFrame, cuts: dict[str, list[float]], keep=("product_id",)) -> DataFrame:
    return discretize.encode_items(df, cuts, FEATURES, keep=keep)


def coded(df: DataFrame, cuts: dict[str, list[float]], keep=()) -> DataFrame:
    return discretize.encode_codes(df, cuts, FEATURES, keep=keep, stride=STRIDE)


def counts_of(codes: DataFrame, by=()) -> DataFrame:
    return counting.itemset_counts(codes, "codes", by=by, clean=False, num_partitions=counting.default_spread(codes), n_items=len(FEATURES) * STRIDE)


def decode(itemsets: DataFrame) -> DataFrame:
    return counting.decode_itemsets(itemsets, FEATURES, STRIDE)


def bin_counts_gapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bin of each product feature with repeated cuts kept (bin numbers skip)."""
    df = load(spark, data_dir)
    return bin_counts(transactions(df, fit_cuts(df), keep=()))


def encode_product_transactions_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode every listing as 93 decile items with exact cuts; write the transactions as Parquet."""
    df = load(spark, data_dir)
    path = out_dir or storage.shared_dir(spark, "product_transactions_exact", key=data_dir)
    write_transactions(transactions(df, fit_cuts(df)), path)
    return read_transactions(spark, path, keep=["product_id"])


def encode_product_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encode with approximate (0.001) cuts; write transactions and a key=value dataset profile."""
    df = load(spark, data_dir)
    base = out_dir or storage.shared_dir(spark, "product_transactions", key=data_dir)
    tx_path = os.path.join(base, "transactions")
    write_transactions(transactions(df, fit_cuts(df, exact=False)), tx_path)
    tx = read_transactions(spark, tx_path, keep=["product_id"])
    prof = profile.transaction_profile(tx).select(
        F.lit("product_features").alias("dataset"), "m", "n", "avg_len", "max_len",
        F.lit(BINS).alias("bins"), F.lit(APPROX_ERROR).alias("relative_error"),
    )
    summaries.write_key_value_text(prof, os.path.join(base, "profile"))
    return tx


def product_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature deciles (items and pairs) occurring together in at least 0.5% of listings."""
    df = load(spark, data_dir)
    counts = counts_of(coded(df, fit_cuts(df)))
    return decode(counting.filter_support(counts, counting.support_threshold(df, SUPPORT)))


def product_support_sweep_top10(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top ten itemsets (k <= 2) at each of five supports, from one counting pass; writes the summary CSV."""
    df = load(spark, data_dir)
    base = out_dir or storage.shared_dir(spark, "product_support_sweep", key=data_dir)
    # The count table is bounded by (features x bins)^2 whatever the row count; it is
    # written once and read back so the summary and the ranking share one counting pass.
    counts_path = os.path.join(base, "counts")
    decode(counts_of(coded(df, fit_cuts(df)))).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    m = counting.transaction_count(df)
    per_support = analysis.top_per_support(counts, m, SUPPORTS)
    sweep = analysis.support_sweep(counts, m, SUPPORTS)
    summary = sweep.select(
        F.lit("product_features").alias("tag"), F.col("m_rows").alias("m"), "min_sup", "min_count", "frequent_itemsets"
    )
    summaries.write_summary_csv(summary, os.path.join(base, "summary"))
    return per_support


def product_fp_growth_support_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-support summary of listings (k <= 2) from the pattern-growth miner, to hold the one-pass miner against."""
    df = load(spark, data_dir)
    sweep = analysis.grown_sweep(coded(df, fit_cuts(df)), df.count(), 2, SUPPORTS)
    path = out_dir or storage.shared_dir(spark, "product_fp_growth_support_sweep", key=data_dir)
    summaries.write_summary_csv(sweep, path)
    return summaries.read_summary_csv(spark, path, schemas.SWEEP_SUMMARY)


def class_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent items and pairs within each product class at 5% of the class's listings."""
    df = load(spark, data_dir)
    cuts = fit_cuts(df)
    labelled = df.where(F.col("target").isNotNull())
    counts = counts_of(coded(labelled, cuts, keep=("target",)), by=("target",))
    sizes = counting.grouped_threshold(labelled, ["target"], CLASS_SUPPORT, "class_rows")
    freq = counts.join(sizes, "target").where(F.col("freq") >= F.col("min_count"))
    return decode(freq.select("target", "items", "k", "freq", "class_rows"))
