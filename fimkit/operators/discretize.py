"""Quantile binning of numeric tables into transactions.

Pipeline: pick numeric features -> fit decile cutpoints -> (optionally drop
repeated cuts) -> label every value with its bin -> one ``items`` array per
row.

Cutpoints are tiny (features x (bins - 1) doubles). They are the only thing
collected to the driver, and they are inlined into the encoding projection
as literal arrays, so encoding itself is a narrow map with no join and no
shuffle.

Exact cutpoints: cut ``i`` of a feature with ``n`` non-null, non-NaN values
is the value at 1-based ascending rank ``ceil(i * n / bins)``. No feature is
ever sorted: :func:`exact_cutpoints` counts values by range, keeps the ranges
that hold a cut, and splits only these further, until each holds one value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fimkit.functions.bins import bin_index, item_code, item_label

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)

CUTS_SCHEMA = "feature string, cut_index int, cut double"


# ---------------------------------------------------------------- features


def numeric_features(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Names of the whitelisted numeric columns, in schema order, minus ``exclude``.

    Decimal, boolean, date, timestamp and string columns are not features.
    """
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def select_features(df: DataFrame, exclude: Iterable[str] = (), keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """Project ``keep`` columns plus every numeric feature cast to double (one ``select``)."""
    feats = numeric_features(df, exclude=set(exclude) | set(keep))
    out = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in feats])
    return out, feats


def _valid_long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot features to ``(feature, x)`` rows, keeping non-null, non-NaN values; -0.0 becomes 0.0."""
    wide = df.select(*[(F.col(f).cast("double") + 0.0).alias(f) for f in features])
    long = wide.unpivot([], list(features), "feature", "x")
    return long.where(F.col("x").isNotNull() & ~F.isnan("x"))


def _check_bins(bins: int) -> None:
    if bins < 2:
        raise ValueError(f"bins must be at least 2, got {bins}")


# ---------------------------------------------------------------- cutpoints


def approx_cutpoints(
    df: DataFrame, features: Sequence[str], bins: int = 10, relative_error: float = 0.001
) -> dict[str, list[float]]:
    """Approximate cutpoints of all features in **one** pass (Greenwald-Khanna sketch).

    Cut ``i`` has a rank within ``relative_error * n`` of ``i * n / bins``.
    Nulls and NaN are skipped; an all-null feature gets no cuts.
    """
    _check_bins(bins)
    if not features:
        return {}
    probs = [i / bins for i in range(1, bins)]
    wide = df.select(*[F.col(f).cast("double").alias(f) for f in features])
    res = wide.approxQuantile(list(features), probs, relative_error)
    return {f: [float(c) for c in cuts] for f, cuts in zip(features, res)}


PER_OCTAVE = 128
SPLITS = 1 << 20


def _magnitude(x: Column) -> Column:
    """A whole number that never falls as ``x`` rises: 128 steps from each power of two to the next, on both sides of 0."""
    steps = F.floor(F.least(F.log2(F.abs(x)), F.lit(1024.0)) * PER_OCTAVE) + 1100 * PER_OCTAVE
    return F.when(x == 0, F.lit(0)).otherwise(F.signum(x).cast("long") * steps).cast("long")


def _holding_cuts(values: DataFrame, bins: int) -> DataFrame:
    """Count values by ``bucket`` and keep the buckets that hold cuts, with the first and the last of them.

    ``below`` values of the feature come before the range that the buckets
    split; ``size`` is the feature's number of values, or null if the range is
    the whole feature. With ``prev`` values before a bucket and ``cum`` up to
    its end, it holds cut ``i`` exactly when ``prev < ceil(i * size / bins) <= cum``.
    """
    counts = values.groupBy("feature", "below", "size", "bucket").agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    inside = Window.partitionBy("feature", "below", "size")
    up_to = F.col("below") + F.sum("n").over(inside.orderBy("bucket"))
    placed = counts.withColumns({"cum": up_to, "size": F.coalesce("size", F.sum("n").over(inside))}).withColumn("prev", F.col("cum") - F.col("n"))
    before = lambda count: F.call_function("div", F.col(count) * bins, F.col("size")).cast("int")
    cuts = placed.select("feature", "prev", "size", "lo", "hi", (before("prev") + 1).alias("first"), F.least(before("cum"), F.lit(bins - 1)).alias("last"))
    return cuts.where("first <= last")


def exact_cutpoints(df: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """Exact cutpoints as a ``(feature, cut_index, cut)`` table, repeated cuts kept.

    Cut ``i`` is the value at 1-based rank ``ceil(i * n / bins)`` among the
    non-null, non-NaN values of the feature; features with ``n = 0`` have no
    rows. The first pass counts values by magnitude. Each later pass splits the
    ranges that hold a cut into about a million parts. A range is done when its
    smallest and largest value are equal: after two passes for numbers of
    single precision, and four at most. Counts are added up in every task, so
    what is shuffled and ranked depends on the number of ranges, not of rows;
    at most ``bins - 1`` ranges of each feature come back to the driver.
    """
    _check_bins(bins)
    spark = df.sparkSession
    long = _valid_long(df, features)
    values = long.select("feature", F.lit(0).cast("long").alias("below"), F.lit(None).cast("long").alias("size"), _magnitude(F.col("x")).alias("bucket"), "x")
    cuts: list[tuple] = []
    while True:
        ranges = _holding_cuts(values, bins).collect()
        cuts += [(r["feature"], i, r["lo"]) for r in ranges if r["lo"] == r["hi"] for i in range(r["first"], r["last"] + 1)]
        wide = [(r["feature"], r["prev"], r["size"], r["lo"], r["hi"]) for r in ranges if r["lo"] < r["hi"]]
        if not wide:
            return spark.createDataFrame(sorted(cuts), CUTS_SCHEMA)
        parts = spark.createDataFrame(wide, "feature string, below long, size long, lo double, hi double")
        part = F.floor((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")) * SPLITS)
        values = long.join(F.broadcast(parts), "feature").where("x between lo and hi").select("feature", "below", "size", part.alias("bucket"), "x")


def cuts_table(spark, cuts: dict[str, list[float]]) -> DataFrame:
    """Driver-side cut lists as a ``(feature, cut_index, cut)`` table."""
    rows = [(f, i + 1, float(c)) for f, cs in cuts.items() for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, CUTS_SCHEMA)


def dedupe_cut_table(cuts: DataFrame) -> DataFrame:
    """Drop repeated cuts and renumber: distinct values, ascending, 1-based ``cut_index``."""
    distinct = cuts.select("feature", "cut").distinct()
    w = Window.partitionBy("feature").orderBy("cut")
    return distinct.select("feature", F.row_number().over(w).cast("int").alias("cut_index"), "cut")


def collect_cuts(cuts: DataFrame, features: Sequence[str] | None = None, dedupe: bool = False) -> dict[str, list[float]]:
    """Collect a cut table (bounded by features x bins) into ordered driver-side lists."""
    out: dict[str, list[tuple[int, float]]] = {}
    for r in cuts.collect():
        out.setdefault(r["feature"], []).append((r["cut_index"], float(r["cut"])))
    res = {f: [c for _, c in sorted(v)] for f, v in out.items()}
    if dedupe:
        res = {f: dedupe_cuts(v) for f, v in res.items()}
    if features is not None:
        res = {f: res.get(f, []) for f in features}
    return res


def dedupe_cuts(cuts: Sequence[float]) -> list[float]:
    """Strictly increasing cuts: repeats removed (bins become densely numbered)."""
    return _distinct_sorted(cuts)


def _distinct_sorted(cuts: Sequence[float]) -> list[float]:
    return sorted(set(float(c) for c in cuts))


# ---------------------------------------------------------------- encoding


def encode_items(
    df: DataFrame,
    cuts: dict[str, list[float]],
    features: Sequence[str],
    keep: Sequence[str] = (),
    items_col: str = "items",
) -> DataFrame:
    """One ``items`` array per row: ``<feature>_q<bin>`` for every feature, in feature order."""
    labels = [item_label(f, bin_index(F.col(f).cast("double"), cuts.get(f, []))) for f in features]
    return df.select(*keep, F.array(*labels).alias(items_col))


def encode_codes(
    df: DataFrame,
    cuts: dict[str, list[float]],
    features: Sequence[str],
    keep: Sequence[str] = (),
    stride: int = 10,
    codes_col: str = "codes",
) -> DataFrame:
    """Like :func:`encode_items` but with integer item ids ``feature_index * stride + bin``.

    Used for mining: codes are unique per transaction, so they need no
    de-duplication, and they hash and shuffle far cheaper than labels.
    ``stride`` must exceed the largest bin number (``bins`` is enough).
    """
    for f in features:
        if len(cuts.get(f, [])) >= stride:
            raise ValueError(f"stride {stride} too small for {len(cuts[f])} cuts of {f}")
    codes = [item_code(j, bin_index(F.col(f).cast("double"), cuts.get(f, [])), stride) for j, f in enumerate(features)]
    return df.select(*keep, F.array(*codes).alias(codes_col))


def to_transactions(
    df: DataFrame,
    exclude: Iterable[str] = (),
    bins: int = 10,
    relative_error: float = 0.001,
    dedupe_cuts: bool = True,
    keep: Sequence[str] = (),
    items_col: str = "items",
) -> tuple[DataFrame, dict[str, list[float]]]:
    """Encode a numeric table in one call: one ``items`` array per row.

    Numeric columns (minus ``exclude`` and ``keep``) are the features, cast to
    double; cuts are exact when ``relative_error`` is 0 and come from one
    sketch pass otherwise; ``dedupe_cuts`` numbers bins densely. Returns the
    transactions and the fitted cuts (so later data can be encoded with them).
    """
    selected, feats = select_features(df, exclude=exclude, keep=keep)
    if relative_error == 0:
        cuts = collect_cuts(exact_cutpoints(selected, feats, bins), feats)
    else:
        cuts = approx_cutpoints(selected, feats, bins, relative_error)
    if dedupe_cuts:
        cuts = {f: _distinct_sorted(c) for f, c in cuts.items()}
    return encode_items(selected, cuts, feats, keep=keep, items_col=items_col), cuts
