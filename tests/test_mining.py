"""Pattern growth, condensed itemsets, rules and sketches against brute force."""

from __future__ import annotations

import itertools
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fimkit.operators import  condensed, counting, fpgrowth, pairmatrix, rules, sketches
from fimkit.plans import baskets, collisions

SCHEMA = "tid bigint, items array<string>"


def _baskets(seed=3, n=300):
    """Random baskets made up for the tests, with a frequent pair planted in some."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = rnd.choice([0, 1, 2, 3, 4, 5, 6, 8])
        items = [f"s{min(int(rnd.expovariate(0.35)), 14):02d}" for _ in range(k)]
        if rnd.random() < 0.3:
            items += ["s00", "s01"]
        out.append((i, items))
    out.append((n, None))
    return out


def _brute_frequent(data, min_count):
    sets = [set(items or []) for _, items in data]
    universe = sorted(set().union(*sets))
    found = {}
    for k in range(1, len(universe) + 1):
        level = {}
        for combo in itertools.combinations(universe, k):
            f = sum(1 for s in sets if s.issuperset(combo))
            if f >= min_count:
                level[combo] = f
        if not level:
            break
        found.update(level)
    return found


@pytest.fixture(scope="module")
def data():
    return _baskets()


def test_only_frequent_items_are_paired(spark, data):
    tx = counting.normalize(spark.createDataFrame(data, SCHEMA))
    kept = {item for row in counting.keep_frequent(tx, 40).collect() for item in row["items"]}
    assert kept == {items[0] for items in _brute_frequent(data, 40) if len(items) == 1}


def test_association_rules_match_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    m = len(data)
    brute = {k: f for k, f in _brute_frequent(data, 12).items() if len(k) <= 3}
    itemsets = spark.createDataFrame([(list(k), len(k), f) for k, f in brute.items()], "items array<string>, k int, freq bigint")
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["freq"], r["confidence"], r["lift"]) for r in rules.association_rules(itemsets, F.lit(m)).collect()}
    want = {}
    for z, f in brute.items():
        if len(z) < 2:
            continue
        for c in z:
            ant = tuple(x for x in z if x != c)
            conf = f / brute[ant]
            want[(ant, c)] = (f, conf, conf / (brute[(c,)] / m))
    assert got.keys() == want.keys()
    for key, (f, conf, lift) in want.items():
        assert got[key][0] == f and math.isclose(got[key][1], conf) and math.isclose(got[key][2], lift)


def test_recommendations_follow_rules(spark):
    # Baskets and rules made up for the test.
    tx = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, ["c"]), (4, [])], "basket_id bigint, items array<string>")
    fitted = spark.createDataFrame(
        [(["a"], "b"), (["a"], "d"), (["a", "b"], "e"), (["c", "x"], "y")], "antecedent array<string>, consequent string"
    )
    got = {r["basket_id"]: r["predictions"] for r in rules.recommend(tx, fitted).collect()}
    assert got == {1: ["d", "e"], 2: ["b", "d"], 3: [], 4: []}


def _exact_item_freq(data):
    freq = {}
    for _, items in data:
        for x in set(items or []):
            freq[x] = freq.get(x, 0) + 1
    return freq


def test_heavy_hitters_error_bounds_with_pruning(spark):
    rnd = random.Random(9)
    data = [(i, [f"h{int(rnd.paretovariate(1.1))}" for _ in range(rnd.randint(1, 6))]) for i in range(6000)]
    df = spark.createDataFrame(data, SCHEMA).repartition(4)
    tx = counting.normalize(df, keep=["tid"])
    items = tx.select(F.explode("items").alias("item"))
    m = len(data)
    n_items = items.count()
    # A coarse error keeps the counters few, so the summaries prune.
    assert sketches.counters_for(n_items, m, 0.02) < 400
    hh = {r["item"]: r["est_freq"] for r in sketches.heavy_hitters(items, "item", m, n_items, 0.05, 0.02).collect()}
    exact = _exact_item_freq(data)
    for x, f in exact.items():
        if f >= 0.05 * m:
            assert x in hh
        if f < 0.03 * m:
            assert x not in hh
    for x, est in hh.items():
        assert exact[x] - 0.02 * m <= est <= exact[x]


def test_approx_pairs_error_bounds(spark):
    rnd = random.Random(4)
    data = [(i, sorted({f"p{int(rnd.paretovariate(1.0))}" for _ in range(rnd.randint(0, 7))})) for i in range(5000)]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    pairs = counting.candidate_pairs(df.select("items"), "items", [], with_self=False)
    m = len(data)
    n_pairs = pairs.count()
    est = {(r["a"], r["b"]): r["est_freq"] for r in sketches.approx_pair_counts(pairs, m, n_pairs, 0.02, 0.005).collect()}
    exact = {}
    for _, items in data:
        for a, b in itertools.combinations(items, 2):
            exact[(a, b)] = exact.get((a, b), 0) + 1
    for p, f in exact.items():
        if f >= math.ceil(0.02 * m):
            assert p in est
        if f < 0.015 * m:
            assert p not in est
    for p, e in est.items():
        assert exact[p] - 0.005 * m <= e <= exact[p]


def test_approx_distinct_within_five_percent(spark):
    # Item codes made up for the test: 12,345 distinct values.
    df = spark.range(0, 40_000).select(F.concat(F.lit("SKU-"), (F.col("id") % 12_345).cast("string")).alias("item"))
    est = sketches.approx_distinct(df, "item").first()[0]
    assert abs(est - 12_345) <= 0.05 * 12_345
    assert sketches.approx_distinct(df.limit(0), "item").first()[0] == 0


def test_all_sizes_search_keeps_to_its_size_limit(spark):
    """Every subset of these equal transactions is frequent: a search that only filters its output would not end."""
    tx = spark.createDataFrame([([f"i{i:02d}" for i in range(40)],)] * 3 + [(None,)], "items array<string>")
    found = fpgrowth.fp_growth(tx, min_support=0.5, max_k=3)
    assert {r["k"]: r["count"] for r in found.groupBy("k").count().collect()} == {1: 40, 2: 780, 3: 9880}


@pytest.mark.parametrize("by", [(), ("run",)])
def test_matrix_products_count_what_listed_pairs_do(spark, monkeypatch, by):
    monkeypatch.setattr(pairmatrix, "GROUP_ROWS", 20)
    rnd = random.Random(5)
    made_up = [(rnd.choice([1, 1, 1, 2, 3, None]), sorted(rnd.sample(range(12), rnd.randint(0, 6)))) for _ in range(300)]
    tx = spark.createDataFrame(made_up, "run long, items array<int>").repartition(3)
    fast = counting.itemset_counts(tx, by=by, clean=False, n_items=12)
    assert "Generate" not in fast._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, fast.collect())) == sorted(map(str, counting.itemset_counts(tx, by=by, clean=False).collect()))


def test_events_take_their_first_rule(spark):
    """Made-up events with one item per feature, and rules in order of preference."""
    rnd = random.Random(7)
    events = [(i, [10 * f + rnd.randrange(3) for f in range(28)]) for i in range(200)]
    rules_in_order = [[0, 11], [21, 32], [52], [2, 270], [0, 11]]
    got = collisions.best_rules(spark.createDataFrame(events, "event_id long, codes array<int>"), rules_in_order)
    assert "Generate" not in got._jdf.queryExecution().executedPlan().toString()
    want = {i: next((at for at, rule in enumerate(rules_in_order) if set(rule) <= set(codes)), None) for i, codes in events}
    assert {r["event_id"]: r["_place"] for r in got.collect()} == want
    assert {r["_place"] for r in collisions.best_rules(spark.createDataFrame(events, "event_id long, codes array<int>"), []).collect()} == {None}


def test_approximate_pairs_are_formed_of_items_that_can_be_in_one(spark, data_root, monkeypatch):
    formed = []
    counts = sketches.approx_pair_counts
    monkeypatch.setattr(sketches, "approx_pair_counts", lambda pairs, m, n, *rest: formed.append((pairs.count(), m, n)) or counts(pairs, m, n, *rest))
    data_dir = f"{data_root}/sf0.01"
    found = {tuple(r["items"]): r["est_freq"] for r in baskets.approx_frequent_pairs(spark, data_dir).collect()}
    exact = {tuple(r["items"]): r["freq"] for r in baskets.itemset_counts(spark, data_dir).where("k = 2").collect()}
    ((pairs, m, n),) = formed
    assert pairs == n < sum(exact.values())
    assert {items for items, freq in exact.items() if freq >= 0.005 * m} <= found.keys()
    assert all(exact[items] >= 0.004 * m and abs(exact[items] - freq) <= 0.001 * m for items, freq in found.items())
