"""Jobs over saved mining-run summaries (``sweep_results``).

Runs of one configuration ``(dataset, method, cores, min_sup)`` are often
repeated; "latest" means greatest ``finished_at``, then greatest
``sweep_id``. Picking it is one ``max_by`` aggregation per configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fimkit.sources import tables

CONFIG = ("dataset", "method", "cores", "min_sup")


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "sweep_results")


def _latest(df: DataFrame, keys) -> DataFrame:
    cols = [c for c in df.columns if c not in keys]
    order = F.struct("finished_at", "sweep_id")
    g = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_r"), F.count(F.lit(1)).alias("runs"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols], "runs")


def sweep_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run of each configuration, whatever its status, with how many runs it has."""
    out = _latest(load(spark, data_dir), list(CONFIG))
    return out.select(
        "dataset", "method", "cores", "min_sup", "sweep_id", "m_rows", "min_count", "frequent_itemsets",
        "time_sec", "status", "finished_at", F.col("runs").cast("bigint"),
    )


def sweep_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate per data set, method and support, and how many thresholds were used."""
    df = load(spark, data_dir)
    g = df.groupBy("dataset", "method", "min_sup").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") != "ok").alias("failed"),
        F.count_distinct("min_count").alias("min_count_values"),
    )
    return g.select(
        "dataset", "method", "min_sup", "runs", F.col("failed").cast("bigint"),
        (F.col("failed") / F.col("runs")).alias("failure_rate"), F.col("min_count_values").cast("bigint"),
    )


def _latest_ok(df: DataFrame, keys) -> DataFrame:
    return _latest(df.where(F.col("status") == "ok"), keys)


def sweep_speedup_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-scan versus FP-Growth run time per data set, cores and support, with the speedup."""
    latest = _latest_ok(load(spark, data_dir), ["dataset", "cores", "min_sup", "method"])
    ss = latest.where(F.col("method") == "single_scan").select(
        "dataset", "cores", "min_sup", F.col("time_sec").alias("single_scan_sec"),
        F.col("frequent_itemsets").alias("single_scan_itemsets"),
    )
    fp = latest.where(F.col("method") == "fp_growth").select(
        "dataset", "cores", "min_sup", F.col("time_sec").alias("fp_growth_sec"),
        F.col("frequent_itemsets").alias("fp_growth_itemsets"),
    )
    j = ss.join(fp, ["dataset", "cores", "min_sup"])
    speedup = F.when(F.col("single_scan_sec") != 0, F.col("fp_growth_sec") / F.col("single_scan_sec"))
    return j.select(
        "dataset", "cores", "min_sup", "single_scan_sec", "fp_growth_sec", "single_scan_itemsets",
        "fp_growth_itemsets", speedup.alias("speedup"),
    )


def core_scaling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-scan run time per core count, with speedup over the fewest cores of the same data set and support."""
    df = load(spark, data_dir).where(F.col("method") == "single_scan")
    latest = _latest_ok(df, ["dataset", "min_sup", "cores"])
    w = Window.partitionBy("dataset", "min_sup")
    base_cores = F.min("cores").over(w)
    base_time = F.min_by("time_sec", "cores").over(w)
    with_base = latest.select("dataset", "min_sup", "cores", "time_sec", base_cores.alias("base_cores"), base_time.alias("_bt"))
    speedup = F.when(F.col("time_sec") != 0, F.col("_bt") / F.col("time_sec"))
    return with_base.select("dataset", "min_sup", "cores", "time_sec", F.col("base_cores").cast("int"), speedup.alias("speedup"))
