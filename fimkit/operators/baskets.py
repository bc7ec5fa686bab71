"""Basket revisions: corrections, cleaning and validation.

Baskets arrive as revisions: ``(basket_id, version)`` rows, where a higher
version corrects a lower one and re-sent rows are exact copies. Everything
here is one aggregation keyed by basket (or revision). ``max_by`` is
combined map-side, so a basket whose copies make up a large share of the
table still costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fimkit.functions.itemsets import clean_item_set

BASKET_COLUMNS = ("basket_id", "version", "customer_id", "store_id", "event_time", "ingested_at", "items")
CANONICAL_CODE = r"^SKU-[0-9]{6}\z"
REASONS = ("null_items", "empty_items", "null_element", "noncanonical_code", "unknown_code")


def latest_revisions(baskets: DataFrame) -> DataFrame:
    """One row per ``basket_id``: the row with the highest version, columns unchanged.

    Rows sharing ``(basket_id, version)`` are identical, so which copy wins
    does not matter; the result is the same in any input order and when the
    same rows are applied twice (an idempotent upsert).
    """
    cols = [c for c in baskets.columns if c != "basket_id"]
    latest = baskets.groupBy("basket_id").agg(F.max_by(F.struct(*cols), F.col("version")).alias("_r"))
    return latest.select("basket_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def basket_transactions(baskets: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The shared definition of basket transactions.

    The latest revision of each basket, its items turned into a sorted set
    (null list -> empty, null items and repeats dropped, codes compared
    exactly). ``keep`` carries other columns of that revision along.
    """
    latest = latest_revisions(baskets.select("basket_id", "version", "items", *keep))
    return latest.select("basket_id", *keep, clean_item_set("items").alias("items"))


def element_counts(baskets: DataFrame) -> DataFrame:
    """Occurrences of each distinct raw element (null included), combined map-side."""
    return baskets.select(F.explode("items").alias("element")).groupBy("element").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def quality_report(baskets: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row of raw-input checks over every basket row (copies included).

    Element checks run on distinct elements with their occurrence counts,
    so the catalog lookup joins one row per distinct code instead of one per
    scanned item (a very popular code would otherwise skew the join).
    """
    items = F.col("items")
    compact = F.array_compact(items)
    rows = baskets.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("version") > 1).alias("revision_rows"),
        F.count_if(items.isNull()).alias("null_item_lists"),
        F.count_if(items.isNotNull() & (F.size(items) == 0)).alias("empty_item_lists"),
        F.count_if(F.size(F.array_distinct(compact)) < F.size(compact)).alias("rows_with_repeats"),
    )
    revisions = baskets.select("basket_id", "version").distinct().select(F.count(F.lit(1))).scalar()
    elems = element_counts(baskets)
    known = catalog.select(F.col("sku").alias("element")).distinct().withColumn("_known", F.lit(True))
    tagged = elems.join(known, "element", "left")
    null_el = elems.select(F.coalesce(F.sum(F.when(F.col("element").isNull(), F.col("occurrences"))), F.lit(0))).scalar()
    noncanon = elems.select(
        F.coalesce(F.sum(F.when(F.col("element").isNotNull() & ~F.col("element").rlike(CANONICAL_CODE), F.col("occurrences"))), F.lit(0))
    ).scalar()
    unknown = tagged.select(
        F.coalesce(F.sum(F.when(F.col("element").isNotNull() & F.col("_known").isNull(), F.col("occurrences"))), F.lit(0))
    ).scalar()
    return rows.select(
        F.col("rows").cast("bigint"),
        (F.col("rows") - revisions).cast("bigint").alias("copy_rows"),
        F.col("revision_rows").cast("bigint"),
        F.col("null_item_lists").cast("bigint"),
        F.col("empty_item_lists").cast("bigint"),
        F.col("rows_with_repeats").cast("bigint"),
        null_el.cast("bigint").alias("null_elements"),
        noncanon.cast("bigint").alias("noncanonical_elements"),
        unknown.cast("bigint").alias("unknown_elements"),
    )


def revisions(baskets: DataFrame) -> DataFrame:
    """Distinct revisions: one row per ``(basket_id, version)`` (copies collapse map-side)."""
    cols = [c for c in baskets.columns if c not in ("basket_id", "version")]
    one = baskets.groupBy("basket_id", "version").agg(F.any_value(F.struct(*cols)).alias("_r"))
    return one.select("basket_id", "version", *[F.col(f"_r.{c}").alias(c) for c in cols])


def quarantine_reasons(revs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(basket_id, version, reason)`` for every revision and problem that applies.

    Unknown codes are found by anti-joining the *distinct* elements with the
    catalog first (small), then semi-joining the exploded elements with that
    set of unknown codes.
    """
    items = F.col("items")
    flags = revs.select(
        "basket_id",
        "version",
        F.array_compact(
            F.array(
                F.when(items.isNull(), F.lit("null_items")),
                F.when(items.isNotNull() & (F.size(items) == 0), F.lit("empty_items")),
                F.when(F.exists(items, lambda x: x.isNull()), F.lit("null_element")),
                F.when(F.exists(items, lambda x: x.isNotNull() & ~x.rlike(CANONICAL_CODE)), F.lit("noncanonical_code")),
            )
        ).alias("_reasons"),
    )
    local = flags.select("basket_id", "version", F.explode("_reasons").alias("reason"))
    elements = revs.select("basket_id", "version", F.explode("items").alias("element")).where(
        F.col("element").isNotNull()
    )
    distinct_el = elements.select("element").distinct()
    unknown_codes = distinct_el.join(catalog.select(F.col("sku").alias("element")), "element", "left_anti")
    unknown = (
        elements.join(unknown_codes, "element", "left_semi")
        .select("basket_id", "version")
        .distinct()
        .withColumn("reason", F.lit("unknown_code"))
    )
    return local.unionByName(unknown)


def split_clean(revs: DataFrame, reasons: DataFrame) -> DataFrame:
    """Revisions with no problem (the clean side of the quarantine split)."""
    bad = reasons.select("basket_id", "version").distinct()
    return revs.join(bad, ["basket_id", "version"], "left_anti")
