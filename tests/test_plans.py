"""Physical-plan properties of the core operators."""

from __future__ import annotations

import os

import pytest

from fimkit.operators import counting
from fimkit.plans import baskets, collisions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_pass_counter_is_one_partial_aggregate_and_one_exchange(spark):
    # Transactions made up for the test.
    tx = spark.createDataFrame([(i, [f"i{i % 7}", f"i{i % 5}", "x"]) for i in range(50)], "tid bigint, items array<string>")
    plan = _plan(counting.itemset_counts(tx))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert plan.count("Generate") == 2


def test_spread_adds_a_round_robin_only_when_input_is_narrow(spark):
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(0, 100, 1, 16)
    assert "RoundRobinPartitioning" in _plan(counting.spread(narrow, 8))
    assert "RoundRobinPartitioning" not in _plan(counting.spread(wide, 8))


def test_building_basket_counts_starts_no_job(spark, data_root):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "building the query")
    counts = baskets.itemset_counts(spark, os.path.join(data_root, "sf0.001"))
    assert list(tracker.getJobIdsForGroup("building")) == []
    spark.sparkContext.setJobGroup("running", "running the query")
    assert counts.count() > 0


@pytest.mark.parametrize("job", [baskets.late_arrival_report, baskets.daily_frequent_pairs, baskets.monthly_pair_support, collisions.encode_with_frozen_cuts])
def test_days_are_utc_days_in_any_session(spark, data_root, job):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = lambda: sorted(map(str, job(spark, data_dir).drop("recorded_at").collect()))
    want = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
