"""Jobs whose output SQL cannot state exactly, checked against exact results and bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from fimkit.functions.itemsets import clean_item_set
from fimkit.operators import counting
from fimkit.plans import baskets, collisions
from fimkit.sources import schemas
from fimkit.streaming import basket_stream


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def basket_counts(spark, data_dir):
    tx = baskets.transactions(spark, data_dir)
    m = tx.count()
    counts = {tuple(r["items"]): r["freq"] for r in counting.itemset_counts(tx, clean=False).collect()}
    return m, counts


def test_heavy_hitters_job_bounds(spark, data_dir, basket_counts):
    m, counts = basket_counts
    got = {r["item"]: r["est_freq"] for r in baskets.heavy_hitter_items(spark, data_dir).collect()}
    for (item, *rest), f in counts.items():
        if rest:
            continue
        if f >= 0.01 * m:
            assert item in got
        if f < 0.009 * m:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[(item,)]) <= 0.001 * m


def test_approx_pairs_job_bounds(spark, data_dir, basket_counts):
    m, counts = basket_counts
    got = {tuple(r["items"]): r["est_freq"] for r in baskets.approx_frequent_pairs(spark, data_dir).collect()}
    threshold = math.ceil(0.005 * m)
    for items, f in counts.items():
        if len(items) == 2 and f >= threshold:
            assert items in got
        if len(items) == 2 and f < 0.004 * m:
            assert items not in got
    for items, est in got.items():
        assert abs(est - counts[items]) <= 0.001 * m


def test_approx_distinct_job_within_five_percent(spark, data_dir, basket_counts):
    _, counts = basket_counts
    exact = sum(1 for k in counts if len(k) == 1)
    est = baskets.approx_distinct_items(spark, data_dir).first()["distinct_items"]
    assert abs(est - exact) <= 0.05 * exact


def test_sampled_itemsets_estimate_the_frequent_ones(spark, data_dir, basket_counts):
    m, counts = basket_counts
    got = {tuple(r["items"]): r["est_freq"] for r in baskets.sampled_frequent_itemsets(spark, data_dir).collect()}
    threshold = math.ceil(0.005 * m)
    # A 20% Bernoulli sample: the scaled count has standard deviation sqrt(f * 0.8 / 0.2).
    strong = [k for k, f in counts.items() if f >= 8 * threshold]
    assert strong and all(k in got for k in strong)
    for k, est in got.items():
        f = counts[k]
        assert abs(est - f) <= 4 * math.sqrt(f * 4) + 5


def test_approx_cutpoints_job_rank_bound(spark, data_dir):
    cuts = collisions.approx_quantile_cutpoints(spark, data_dir).collect()
    df = collisions.load(spark, data_dir)
    for feature in ("f0", "f8", "f21"):
        vals = sorted(
            r[0] for r in df.select(feature).collect() if r[0] is not None and not math.isnan(r[0])
        )
        n = len(vals)
        for row in (c for c in cuts if c["feature"] == feature):
            ranks = [j + 1 for j, v in enumerate(vals) if v == row["cut"]]
            assert ranks, (feature, row)
            target = row["cut_index"] * n / 10
            assert min(abs(r - target) for r in ranks) <= 0.001 * n + 1


def test_classifier_beats_majority_on_held_out_events(spark, data_dir):
    out = collisions.associative_label_classifier(spark, data_dir)
    held = out.where(F.col("held_out") & F.col("label").isNotNull())
    stats = held.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc"),
        F.avg("label").alias("signal_share"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    majority = max(stats["signal_share"], 1 - stats["signal_share"])
    assert stats["n"] > 0
    assert stats["acc"] >= majority
    assert out.count() == collisions.load(spark, data_dir).select("event_id").distinct().count()


def test_windowed_counts_match_batch_on_closed_days_and_drop_late_rows(spark, data_dir, scratch_dir):
    src, sink, ckpt = (os.path.join(scratch_dir, x) for x in ("src", "counts", "ckpt"))
    raw = spark.read.parquet(os.path.join(data_dir, "baskets.parquet"))
    raw.coalesce(1).write.parquet(src)
    basket_stream.windowed_item_counts(basket_stream.file_stream(spark, src, schemas.BASKETS), sink, ckpt)
    closed = raw.agg((F.max("event_time") - F.expr("interval 3 days")).alias("t")).first()["t"].date()
    per_day = raw.groupBy(F.to_date("event_time").alias("event_date"), "basket_id").agg(F.max_by(F.struct("items"), F.col("version")).alias("r"))
    want = (
        per_day.where(F.col("event_date") < F.lit(closed))
        .select("event_date", F.explode(clean_item_set("r.items")).alias("item"))
        .groupBy("event_date", "item")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    got = sorted(spark.read.parquet(sink).collect())
    assert got and got == sorted(want.collect())
    # A basket made up for the test, which arrives long after its day was closed.
    late = raw.orderBy("event_time").limit(1).withColumn("basket_id", F.lit(-1).cast("long")).withColumn("items", F.array(F.lit("late")))
    late.write.mode("append").parquet(src)
    basket_stream.windowed_item_counts(basket_stream.file_stream(spark, src, schemas.BASKETS), sink, ckpt)
    assert sorted(spark.read.parquet(sink).collect()) == got
