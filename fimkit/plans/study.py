"""The whole mining study in one job, from the raw tables to a checked report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimkit.functions.thresholds import min_count
from fimkit.operators import analysis, counting, patterngrowth, profile
from fimkit.plans import collisions, products
from fimkit.sources import storage, summaries
from fimkit.sources.transactions import write_transactions

SUPPORTS = analysis.DEFAULT_SUPPORTS
DATA_SETS = {"collisions": collisions, "products": products}


def check_miners(left: DataFrame, right: DataFrame, name: str) -> None:
    """Stop the job if two miners disagree on any itemset, and name the first ones."""
    wrong = analysis.differences(left, right).orderBy("k", "items").limit(5).collect()
    if wrong:
        raise RuntimeError(f"two miners disagree on {name}: {[row.asDict() for row in wrong]}")


def mining_study_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequent items and pairs of detector events and of product listings at five supports.

    For each data set this writes, below ``out_dir``: its ``transactions`` (in
    place of earlier ones), its ``profile``, the ten most frequent itemsets at
    each support (``top``), and a ``summary`` as one CSV file with a header.
    Every frequent itemset is counted by one pass over the transactions and
    again by pattern growth; the job fails if they differ.
    """
    base = out_dir or storage.shared_dir(spark, "mining_study", key=data_dir)
    report = None
    for name, plans in DATA_SETS.items():
        folder = os.path.join(base, name)
        df = plans.load(spark, data_dir)
        cuts = plans.fit_cuts(df)
        write_transactions(plans.transactions(df, cuts), os.path.join(folder, "transactions"))
        written = profile.transaction_profile(spark.read.parquet(os.path.join(folder, "transactions")))
        written.write.mode("overwrite").parquet(os.path.join(folder, "profile"))

        codes, m = plans.coded(df, cuts), df.count()
        least = min_count(min(SUPPORTS), m)
        counts = counting.filter_support(plans.counts_of(codes), least).checkpoint()
        check_miners(counts, patterngrowth.pattern_growth(codes, least, 2, "codes", counting.default_spread(codes)), name)
        top = analysis.top_per_support(plans.decode(counts), F.lit(m), SUPPORTS)
        top.write.mode("overwrite").parquet(os.path.join(folder, "top"))

        sizes = [analysis.support_sweep(counts.where(F.col("k") == k), F.lit(m), SUPPORTS) for k in (1, 2)]
        items, pairs = (sweep.withColumnRenamed("frequent_itemsets", c) for sweep, c in zip(sizes, ("frequent_items", "frequent_pairs"), strict=True))
        summary = items.join(pairs, ["min_sup", "m_rows", "min_count"]).select(F.lit(name).alias("dataset"), "*")
        path = os.path.join(folder, "summary")
        summaries.write_summary_csv(summary, path)
        saved = summaries.read_summary_csv(spark, path, summary.schema)
        report = saved if report is None else report.unionByName(saved)
    return report
