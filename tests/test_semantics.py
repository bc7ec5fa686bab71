"""Hand-sized cases for binning, thresholds, normalisation and the miners."""

from __future__ import annotations

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fimkit.functions.bins import bin_index
from fimkit.functions.thresholds import min_count
from fimkit.operators import analysis, counting, discretize, fpgrowth

# Hand-sized transactions made up for the tests (empty, null and repeated items included).
TX = [
    (1, ["a", "b", "c"]),
    (2, ["b", "a"]),
    (3, ["a", "c"]),
    (4, ["b"]),
    (5, []),
    (6, None),
    (7, ["c", "b", "a", "d"]),
    (8, ["a", "a", "d"]),
]
SCHEMA = "tid bigint, items array<string>"


def rows(df):
    return sorted((tuple(r["items"]), r["k"], r["freq"]) for r in df.collect())


@pytest.fixture()
def tx(spark):
    return spark.createDataFrame(TX, SCHEMA)


def test_one_pass_counts_hand_case(tx):
    got = rows(counting.itemset_counts(tx))
    assert got == sorted(
        [
            (("a",), 1, 5), (("b",), 1, 4), (("c",), 1, 3), (("d",), 1, 2),
            (("a", "b"), 2, 3), (("a", "c"), 2, 3), (("a", "d"), 2, 2),
            (("b", "c"), 2, 2), (("b", "d"), 2, 1), (("c", "d"), 2, 1),
        ]
    )


def test_null_and_empty_rows_count_towards_m(tx):
    # 0.28 x 8 = 2.24 -> 3; leaving the null row out would give 2.
    got = rows(counting.frequent_itemsets(tx, 0.28))
    assert got == sorted([(("a",), 1, 5), (("b",), 1, 4), (("c",), 1, 3), (("a", "b"), 2, 3), (("a", "c"), 2, 3)])


def test_support_quarter_gives_eight_itemsets_and_fp_growth_adds_triple(tx):
    assert len(rows(counting.frequent_itemsets(tx, 0.25))) == 8
    fp = rows(fpgrowth.fp_growth(tx, min_support=0.25, max_k=3))
    assert len(fp) == 9 and (("a", "b", "c"), 3, 2) in fp


def test_miners_agree_on_hand_case(tx):
    one_pass = rows(counting.frequent_itemsets(tx, 0.25))
    fp = rows(fpgrowth.fp_growth(tx, min_support=0.25, max_k=2))
    direct = rows(
        counting.filter_support(counting.item_counts(tx).unionByName(counting.pair_counts(tx)), 2)
    )
    assert one_pass == fp == direct


def test_exact_threshold_is_decimal():
    assert min_count(0.07, 100) == 7
    assert min_count(0.005, 20000) == 100
    assert min_count(0.001, 0) == 0
    with pytest.raises(ValueError):
        min_count(0.0, 10)


def test_bins_right_closed_with_and_without_repeats(spark):
    fit = spark.createDataFrame([(float(x),) for x in [0, 0, 0, 0, 0, 0, 0, 1, 3, 9]], "x double")
    cuts = discretize.collect_cuts(discretize.exact_cutpoints(fit, ["x"], 10), ["x"])["x"]
    assert cuts == [0, 0, 0, 0, 0, 0, 0, 1, 3]
    assert discretize.dedupe_cuts(cuts) == [0, 1, 3]
    probe = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 0.5, 1.0, 3.0, 9.0, None, float("nan")]], "x double")
    kept = [r[0] for r in probe.select(bin_index("x", cuts)).collect()]
    dense = [r[0] for r in probe.select(bin_index("x", discretize.dedupe_cuts(cuts))).collect()]
    assert kept == [0, 0, 7, 7, 8, 9, 0, 9]
    assert dense == [0, 0, 1, 1, 2, 3, 0, 3]


def test_all_null_feature_has_no_cuts_and_bins_to_zero(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert discretize.exact_cutpoints(df, ["x"]).count() == 0
    assert discretize.approx_cutpoints(df, ["x"]) == {"x": []}
    enc = discretize.encode_items(df, {"x": []}, ["x"]).collect()
    assert [r["items"] for r in enc] == [["x_q0"], ["x_q0"]]


def test_numeric_feature_selection(spark):
    df = spark.createDataFrame([], "id bigint, a int, b float, c decimal(9,2), d string, e boolean")
    out, feats = discretize.select_features(df, exclude=["id"])
    assert feats == ["a", "b"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "double"]


def test_item_order_is_binary_string_order(spark):
    df = spark.createDataFrame([(1, ["f2_q0", "f10_q0", "f1_q0"])], SCHEMA)
    assert counting.normalize(df).first()["items"] == ["f10_q0", "f1_q0", "f2_q0"]


def _brute_cuts(values, bins=10):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(vals)
    return [vals[(i * n + bins - 1) // bins - 1] for i in range(1, bins)] if n else []


def test_exact_cutpoints_match_sorting(spark):
    rnd = random.Random(5)
    odd = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 5e-324, -1.7e308, 1.7e308]
    kinds = {
        "ties": lambda: float(rnd.choice([0, 0, 0, 1, 2])),
        "normal": lambda: rnd.gauss(0, 1) if rnd.random() > 0.02 else rnd.choice(odd),
        "close": lambda: 1.0 + rnd.randrange(400) * 2.0**-52,
        "wide": lambda: rnd.choice([-1, 1]) * 10.0 ** rnd.uniform(-300, 300),
        "odd": lambda: rnd.choice(odd),
        "one": lambda: 7.5,
    }
    data = [tuple(make() for make in kinds.values()) for _ in range(1500)]
    df = spark.createDataFrame(data, ", ".join(f"{k} double" for k in kinds)).repartition(5)
    for bins in (10, 3):
        got = discretize.collect_cuts(discretize.exact_cutpoints(df, list(kinds), bins), list(kinds))
        assert got == {k: _brute_cuts([row[j] for row in data], bins) for j, k in enumerate(kinds)}


def test_approx_cutpoints_within_rank_bound(spark):
    n = 100_000
    for parts in (1, 7):
        df = spark.range(1, n + 1).select(F.col("id").cast("double").alias("x")).repartition(parts)
        cuts = discretize.approx_cutpoints(df, ["x"], 10, 0.001)["x"]
        for i, c in enumerate(cuts, start=1):
            assert abs(c - i * n / 10) <= 0.001 * n + 1


def test_empty_input_gives_no_itemsets_and_full_sweep(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert counting.frequent_itemsets(empty, 0.01).count() == 0
    sweep = analysis.support_sweep(counting.itemset_counts(empty), counting.transaction_count(empty)).collect()
    assert [(r["m_rows"], r["min_count"], r["frequent_itemsets"]) for r in sweep] == [(0, 0, 0)] * 5


def test_count_laws_on_random_baskets(spark):
    rnd = random.Random(11)
    data = [(i, [f"i{rnd.randint(0, 30)}" for _ in range(rnd.randint(0, 12))]) for i in range(400)]
    df = spark.createDataFrame(data, SCHEMA)
    counts = {tuple(r["items"]): r["freq"] for r in counting.itemset_counts(df).collect()}
    sizes = [len(set(items)) for _, items in data]
    assert sum(counts.values()) == sum(L * (L + 1) // 2 for L in sizes)
    for items, f in counts.items():
        if len(items) == 2:
            assert f <= counts[(items[0],)] and f <= counts[(items[1],)]
    shuffled = spark.createDataFrame(
        [(i, list(reversed(items))) for i, items in reversed(data)], SCHEMA
    ).repartition(3)
    assert rows(counting.itemset_counts(shuffled)) == rows(counting.itemset_counts(df))
    got = {}
    for _, items in data:
        s = sorted(set(items))
        for a in s:
            got[(a,)] = got.get((a,), 0) + 1
        for x in range(len(s)):
            for y in range(x + 1, len(s)):
                got[(s[x], s[y])] = got.get((s[x], s[y]), 0) + 1
    assert got == counts


def test_min_count_column_matches_python(spark):
    df = spark.createDataFrame([(m,) for m in [0, 1, 99, 100, 101, 4417, 20000, 999_999]], "m bigint")
    from fimkit.functions.thresholds import min_count_col

    for s in (0.001, 0.002, 0.003, 0.005, 0.07):
        got = [r[0] for r in df.select(min_count_col(s, F.col("m"))).collect()]
        assert got == [min_count(s, m) for m in [0, 1, 99, 100, 101, 4417, 20000, 999_999]]
    assert Decimal("0.07") * 100 == 7


def test_first_n_by_key_ignores_row_order(spark):
    shuffled = spark.createDataFrame(list(reversed(TX)), SCHEMA).repartition(3)
    got = [r["tid"] for r in analysis.first_n(shuffled, 3, ["tid"]).collect()]
    assert got == [1, 2, 3]
    with pytest.raises(ValueError):
        analysis.first_n(shuffled, 3, [])


def test_to_transactions_exact_and_sketched(spark):
    df = spark.createDataFrame(
        [(i, float(i % 10), float(i % 3), "x") for i in range(200)], "id bigint, a double, b double, s string"
    )
    tx, cuts = discretize.to_transactions(df, exclude=["id"], relative_error=0, keep=["id"])
    assert tx.columns == ["id", "items"] and set(cuts) == {"a", "b"}
    assert cuts["b"] == [0.0, 1.0, 2.0][: len(cuts["b"])] and cuts["b"] == sorted(set(cuts["b"]))
    row = {r["id"]: r["items"] for r in tx.collect()}[5]
    assert row == [f"a_q{sum(1 for c in cuts['a'] if 5.0 > c)}", f"b_q{sum(1 for c in cuts['b'] if 2.0 > c)}"]
    tx2, cuts2 = discretize.to_transactions(df, exclude=["id"], relative_error=0.001, dedupe_cuts=False)
    assert len(cuts2["a"]) == 9 and tx2.count() == 200


def test_item_code_with_a_final_newline_is_not_canonical(spark):
    from pyspark.sql import functions as F

    from fimkit.operators.baskets import CANONICAL_CODE

    codes = spark.createDataFrame([("SKU-000001",), ("SKU-000001\n",)], "sku string")
    assert [r[0] for r in codes.where(F.col("sku").rlike(CANONICAL_CODE)).collect()] == ["SKU-000001"]


def test_contrast_with_one_label_only(spark, data_root, scratch_dir):
    from fimkit.plans.collisions import contrast_itemsets_by_label

    events = spark.read.parquet(f"{data_root}/sf0.001/collisions.parquet")
    events.where("label = 1.0").write.parquet(f"{scratch_dir}/collisions.parquet")
    rows = contrast_itemsets_by_label(spark, scratch_dir)
    assert rows.where("support_background is not null or ratio is not null").count() == 0
    assert rows.where("freq_signal > 0").count() > 0
