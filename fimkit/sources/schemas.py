"""Declared schemas of the input tables.

Reading with a declared schema skips inference (no extra pass over the
files) and fails fast when a file does not carry the expected columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

COLLISION_FEATURES = [f"f{i}" for i in range(28)]
PRODUCT_FEATURES = [f"feat_{i}" for i in range(1, 94)]

COLLISIONS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("label", T.DoubleType()),
    ]
    + [T.StructField(f, T.DoubleType()) for f in COLLISION_FEATURES]
)

PRODUCT_FEATURES_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType())]
    + [T.StructField(f, T.IntegerType()) for f in PRODUCT_FEATURES]
    + [
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("listed_on", T.DateType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("target", T.StringType()),
    ]
)

BASKETS = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)

SKU_CATALOG = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

SWEEP_RESULTS = T.StructType(
    [
        T.StructField("sweep_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("cores", T.IntegerType()),
        T.StructField("min_sup", T.DoubleType()),
        T.StructField("m_rows", T.LongType()),
        T.StructField("min_count", T.LongType()),
        T.StructField("frequent_itemsets", T.LongType()),
        T.StructField("time_sec", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "collisions": COLLISIONS,
    "product_features": PRODUCT_FEATURES_SCHEMA,
    "baskets": BASKETS,
    "sku_catalog": SKU_CATALOG,
    "sweep_results": SWEEP_RESULTS,
}

# Run-summary layouts written by the sweep jobs.
SWEEP_SUMMARY = T.StructType(
    [
        T.StructField("min_sup", T.DoubleType()),
        T.StructField("m_rows", T.LongType()),
        T.StructField("min_count", T.LongType()),
        T.StructField("frequent_itemsets", T.LongType()),
    ]
)

TAGGED_SWEEP_SUMMARY = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("m", T.LongType()),
        T.StructField("min_sup", T.DoubleType()),
        T.StructField("min_count", T.LongType()),
        T.StructField("frequent_itemsets", T.LongType()),
    ]
)


def schema_of(name: str) -> T.StructType:
    try:
        return SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}") from None
