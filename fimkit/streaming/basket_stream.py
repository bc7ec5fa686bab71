"""Basket streams: ingest, running counts and daily counts.

Exactly-once pattern used throughout: Spark's checkpoint records which
input files each micro-batch read and the state store version after it;
``foreachBatch`` sinks write the batch's output into a partition named by
the batch id with partition overwrite. Replaying a batch after a crash (or
re-running a finished stream) rewrites the same partition with the same
rows, so nothing is lost or applied twice.

Tables are merge-on-read logs: each batch appends its rows, and readers fold
the log (latest version per basket, or the sum of count deltas per key).
Writes cost O(batch), never O(table).

Corrections: :func:`revision_deltas` keeps a log of the highest version of each
basket seen so far. When a higher version arrives it emits a
retraction (``sign = -1``) of the counted revision and an insertion
(``sign = +1``) of the new one; lower versions and copies emit nothing.
Running counts are then plain sums of signed contributions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimkit.functions.dates import utc_date
from fimkit.functions.itemsets import clean_item_set
from fimkit.operators import baskets as B
from fimkit.sources import schemas, storage, tables

_CONTENT = "struct<event_time: timestamp, items: array<string>>"
REVISION_SCHEMA = f"basket_id bigint, version int, content {_CONTENT}, replaced {_CONTENT}, batch_id int"


# ---------------------------------------------------------------- source


def basket_source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the baskets table with its declared schema.

    ``<data_dir>/baskets.parquet`` may be a folder of part files (streamed
    as they appear) or a single file (streamed from its folder through a
    file-name filter).
    """
    return file_stream(spark, tables.table_path(data_dir, "baskets"), schemas.BASKETS, max_files_per_trigger)


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files from a folder, or a single file through a file-name filter on its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    """Run a stream to the end of the available input, then stop (resumable from ``checkpoint``)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _overwrite_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent batch write: replace exactly the partition of this batch id."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- ingest


def ingest(stream: DataFrame, table_dir: str, quarantine_dir: str, catalog: DataFrame, checkpoint: str) -> None:
    """Upsert a basket stream into a transactions log; quarantine bad revisions alongside.

    Each micro-batch collapses to one row per basket (its highest version in
    the batch) and is appended to the log; the quarantine gets the batch's
    revisions with their problems.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = B.latest_revisions(batch.select("basket_id", "version", "items"))
        _overwrite_partition(latest, table_dir, batch_id)
        reasons = B.quarantine_reasons(B.revisions(batch), catalog)
        _overwrite_partition(reasons, quarantine_dir, batch_id)

    _run(stream.writeStream.foreachBatch(upsert), checkpoint)


def _latest_snapshot(spark: SparkSession, snapshot_dir: str | None) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot and the last batch it covers (-1 when there is none)."""
    if not snapshot_dir or not storage.path_exists(spark, snapshot_dir):
        return None, -1
    snaps = spark.read.parquet(snapshot_dir)
    through = snaps.agg(F.max("through_batch")).first()[0]
    if through is None:
        return None, -1
    return snaps.where(F.col("through_batch") == through).select("basket_id", "version", "items"), int(through)


def read_ingested(spark: SparkSession, table_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Fold the transactions log: highest version per basket, items as a sorted set.

    With ``snapshot_dir``, the newest snapshot written by
    :func:`compact_ingested` is read together with only the log partitions
    after the batch it covers (pruned by ``batch_id``).
    """
    log = _read_log(spark, table_dir, "basket_id bigint, version int, items array<string>, batch_id int")
    snap, through = _latest_snapshot(spark, snapshot_dir)
    rows = log.where(F.col("batch_id") > through).select("basket_id", "version", "items")
    if snap is not None:
        rows = snap.unionByName(rows)
    latest = B.latest_revisions(rows)
    return latest.select("basket_id", clean_item_set("items").alias("items"))


def read_quarantined(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Fold the quarantine log: one row per revision and problem, however often the revision was sent."""
    log = _read_log(spark, quarantine_dir, "basket_id bigint, version int, reason string, batch_id int")
    return log.select("basket_id", "version", "reason").distinct()


def compact_ingested(spark: SparkSession, table_dir: str, snapshot_dir: str) -> int:
    """Fold the log (and the previous snapshot) into a new snapshot; returns the batch it covers.

    Each snapshot is a new ``through_batch=<id>`` partition, so readers of an
    older snapshot are never disturbed and nothing is deleted. Compacting
    twice with no new batches writes the same snapshot again.
    """
    log = _read_log(spark, table_dir, "basket_id bigint, version int, items array<string>, batch_id int")
    through = log.agg(F.max("batch_id")).first()[0]
    if through is None:
        return -1
    snap, prev = _latest_snapshot(spark, snapshot_dir)
    rows = log.where((F.col("batch_id") > prev) & (F.col("batch_id") <= through)).select("basket_id", "version", "items")
    if snap is not None:
        rows = snap.unionByName(rows)
    folded = B.latest_revisions(rows).select("basket_id", "version", "items")
    (
        folded.withColumn("through_batch", F.lit(int(through)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("through_batch")
        .parquet(snapshot_dir)
    )
    return int(through)


def streaming_basket_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest baskets as a stream into a clean transactions table keyed by basket (restartable)."""
    base = out_dir or storage.shared_dir(spark, "stream_ingest", key=data_dir)
    catalog = tables.read_table(spark, data_dir, "sku_catalog")
    ingest(
        basket_source(spark, data_dir),
        os.path.join(base, "transactions"),
        os.path.join(base, "quarantine"),
        catalog,
        os.path.join(base, "_checkpoint"),
    )
    return read_ingested(spark, os.path.join(base, "transactions"))


# ---------------------------------------------------------------- revision deltas


def revision_deltas(batch: DataFrame, batch_id: int, revisions_dir: str) -> DataFrame:
    """Signed basket contributions ``(sign, event_time, items)`` of a micro-batch of revisions.

    ``revisions_dir`` is a log of the revisions that were counted, each with
    the one that it replaced. The batch's highest version of each basket is
    held against the log of earlier batches, and counts if it is higher.
    """
    spark = batch.sparkSession
    content = F.struct("event_time", "items")
    newest = lambda rows: rows.groupBy("basket_id").agg(F.max("version").alias("version"), F.max_by("content", "version").alias("content"))
    latest = newest(batch.select("basket_id", "version", content.alias("content")))
    earlier = _read_log(spark, revisions_dir, REVISION_SCHEMA).where(F.col("batch_id") < batch_id)
    counted = newest(earlier.join(latest.select("basket_id"), "basket_id", "left_semi"))
    counted = counted.select("basket_id", F.col("version").alias("old_version"), F.col("content").alias("replaced"))
    changed = latest.join(counted, "basket_id", "left").where("old_version is null or version > old_version").drop("old_version")
    _overwrite_partition(changed, revisions_dir, batch_id)
    saved = _read_log(spark, revisions_dir, REVISION_SCHEMA).where(F.col("batch_id") == batch_id)
    old = saved.where("replaced is not null").select(F.lit(-1).alias("sign"), "replaced.*")
    return saved.select(F.lit(1).alias("sign"), "content.*").unionByName(old)


def _signed_itemsets(deltas: DataFrame, by=()) -> DataFrame:
    """Signed item and pair contributions of each delta row: ``(*by, a, b, sign)``."""
    base = deltas.select(*by, "sign", clean_item_set("items").alias("_items"))
    ex = base.select(*by, "sign", "_items", F.posexplode("_items").alias("_pos", "a"))
    return ex.select(*by, "sign", "a", F.explode(F.slice("_items", F.col("_pos") + 1, F.size("_items"))).alias("b"))


def running_itemset_counts(stream: DataFrame, log_dir: str, checkpoint: str) -> None:
    """Maintain item and pair counts over a revision stream as a log of per-batch count deltas."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        d = _signed_itemsets(revision_deltas(batch, batch_id, f"{log_dir}_revisions")).groupBy("a", "b").agg(F.sum("sign").alias("delta")).where(F.col("delta") != 0)
        _overwrite_partition(d, log_dir, batch_id)

    _run(stream.writeStream.foreachBatch(sink), checkpoint)


def fold_deltas(
    spark: SparkSession, log_dir: str, keys: list[str], schema: str, snapshot_dir: str | None = None, batch_col: str = "batch_id"
) -> DataFrame:
    """Sum a count-delta log per key: ``(*keys, delta)``.

    With ``snapshot_dir``, the newest snapshot from :func:`compact_deltas`
    replaces the log partitions it covers (pruned by ``batch_col``).
    """
    log = _read_log(spark, log_dir, schema)
    rows = log.select(*keys, "delta", batch_col)
    if snapshot_dir and storage.path_exists(spark, snapshot_dir):
        snaps = spark.read.parquet(snapshot_dir)
        through = snaps.agg(F.max("through_batch")).first()[0]
        if through is not None:
            rows = rows.where(F.col(batch_col) > F.lit(through))
            rows = snaps.where(F.col("through_batch") == through).select(*keys, "delta").unionByName(rows.drop(batch_col))
            return rows.groupBy(*keys).agg(F.sum("delta").alias("delta"))
    return rows.groupBy(*keys).agg(F.sum("delta").alias("delta"))


def compact_deltas(
    spark: SparkSession, log_dir: str, keys: list[str], schema: str, snapshot_dir: str, batch_col: str = "batch_id"
):
    """Fold a count-delta log up to its newest batch into a new snapshot partition; returns that batch.

    Keys whose total is 0 are dropped from the snapshot. Nothing is deleted:
    each snapshot is a new ``through_batch`` partition.
    """
    log = _read_log(spark, log_dir, schema)
    through = log.agg(F.max(batch_col)).first()[0]
    if through is None:
        return None
    folded = fold_deltas(spark, log_dir, keys, schema, snapshot_dir, batch_col)
    (
        folded.where(F.col("delta") != 0)
        .withColumn("through_batch", F.lit(through))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("through_batch")
        .parquet(snapshot_dir)
    )
    return through


ITEMSET_DELTA_SCHEMA = "a string, b string, delta bigint, batch_id int"


def read_itemset_counts(spark: SparkSession, log_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Fold the delta log into ``(items, k, freq)``; itemsets whose count fell to 0 have no row."""
    total = fold_deltas(spark, log_dir, ["a", "b"], ITEMSET_DELTA_SCHEMA, snapshot_dir).withColumnRenamed("delta", "freq")
    total = total.where(F.col("freq") > 0)
    single = F.col("a") == F.col("b")
    return total.select(
        F.when(single, F.array("a")).otherwise(F.array("a", "b")).alias("items"),
        F.when(single, F.lit(1)).otherwise(F.lit(2)).alias("k"),
        F.col("freq").cast("bigint"),
    )


def streaming_itemset_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running item and pair counts over the basket stream, corrected as revisions arrive."""
    base = out_dir or storage.shared_dir(spark, "stream_itemset_counts", key=data_dir)
    running_itemset_counts(basket_source(spark, data_dir), os.path.join(base, "deltas"), os.path.join(base, "_checkpoint"))
    return read_itemset_counts(spark, os.path.join(base, "deltas"))


def daily_item_counts(stream: DataFrame, log_dir: str, checkpoint: str) -> None:
    """Baskets per (purchase day, item) over a revision stream; late rows are kept, counts converge."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        ex = revision_deltas(batch, batch_id, f"{log_dir}_revisions").select(
            utc_date("event_time").alias("event_date"), "sign", F.explode(clean_item_set("items")).alias("item")
        )
        d = ex.groupBy("event_date", "item").agg(F.sum("sign").alias("delta")).where(F.col("delta") != 0)
        _overwrite_partition(d, log_dir, batch_id)

    _run(stream.writeStream.foreachBatch(sink), checkpoint)


def streaming_daily_item_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Baskets per item per purchase day over the basket stream, keeping late rows."""
    base = out_dir or storage.shared_dir(spark, "stream_daily_counts", key=data_dir)
    log_dir = os.path.join(base, "deltas")
    daily_item_counts(basket_source(spark, data_dir), log_dir, os.path.join(base, "_checkpoint"))
    log = _read_log(spark, log_dir, "event_date date, item string, delta bigint, batch_id int")
    total = log.groupBy("event_date", "item").agg(F.sum("delta").cast("bigint").alias("baskets"))
    return total.where(F.col("baskets") > 0)


# ---------------------------------------------------------------- windowed counts with a watermark


WATERMARK = "3 days"


def windowed_item_counts(stream: DataFrame, sink_dir: str, checkpoint: str, watermark: str = WATERMARK) -> None:
    """Baskets per item and purchase day; rows later than the watermark are dropped.

    Each basket counts once a day, with the items of its latest revision. A day
    is written once the watermark has passed its end, so state stays bounded;
    days that are still open are not returned.
    """
    day = F.window("event_time", "1 day")
    newest = F.max_by(F.struct("items"), F.col("version")).alias("newest")
    latest = stream.withWatermark("event_time", watermark).groupBy(day, "basket_id").agg(newest)
    rows = latest.select(F.window_time("window").alias("at"), F.explode(clean_item_set("newest.items")).alias("item"))
    counts = rows.groupBy(F.window("at", "1 day"), "item").agg(F.count(F.lit(1)).alias("baskets"))
    out = counts.select(utc_date("window.start").alias("event_date"), "item", F.col("baskets").cast("bigint"))
    _run(out.writeStream.format("parquet").outputMode("append").option("path", sink_dir), checkpoint)


def streaming_windowed_item_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Baskets per item and closed purchase day over the basket stream, with a 3-day watermark on purchase time."""
    base = out_dir or storage.shared_dir(spark, "stream_windowed_counts", key=data_dir)
    sink = os.path.join(base, "counts")
    windowed_item_counts(basket_source(spark, data_dir), sink, os.path.join(base, "_checkpoint"))
    return spark.read.parquet(sink)


# ---------------------------------------------------------------- batch merges by ingest day


APPLIED_SCHEMA = "batch string, rows bigint, digest bigint, merge int"


def merge_batches(spark: SparkSession, store_dir: str, rows: DataFrame, batch_col: str) -> list[str]:
    """Merge every batch of basket rows that is new or has new rows into the stored counts.

    ``rows`` are all raw basket rows received so far, with a ``batch_col`` key
    (for example the ingest date). The store (under ``store_dir``) holds three
    tables, each with a ``merge`` number:

    * ``revisions`` - the revision counted per basket, and the items it replaced (log);
    * ``deltas`` - signed item and pair count changes;
    * ``applied`` - merged batches with their row count and a digest of their rows.

    A batch whose rows are as recorded is skipped, so merging the same rows
    again changes nothing. A batch that has grown since is read again; only
    baskets with a higher version than the counted one change the counts.
    ``applied`` is written last and readers ignore merges that it does not
    name, so a merge that was cut short is simply done again under its number.
    Returns the keys merged by this call.
    """
    applied_dir, rev_dir = os.path.join(store_dir, "applied"), os.path.join(store_dir, "revisions")
    applied = _read_log(spark, applied_dir, APPLIED_SCHEMA).collect()
    done = {(r["batch"], r["rows"], r["digest"]) for r in applied}
    merge = 1 + max((r["merge"] for r in applied), default=0)
    keyed = rows.select(F.coalesce(F.col(batch_col).cast("string"), F.lit("")).alias("batch"), "basket_id", "version", "items")
    digest = F.bit_xor(F.xxhash64("basket_id", "version"))
    found = keyed.groupBy("batch").agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).collect()
    pending = sorted(tuple(r) for r in found if tuple(r) not in done)
    if not pending:
        return []
    latest = B.latest_revisions(keyed.where(F.col("batch").isin([r[0] for r in pending])).drop("batch"))
    log = _read_log(spark, rev_dir, "basket_id bigint, version int, items array<string>, merge int")
    counted = B.latest_revisions(
        log.where(F.col("merge") < merge).join(latest.select("basket_id"), "basket_id", "left_semi").select("basket_id", "version", "items")
    ).select("basket_id", F.col("version").alias("old_version"), F.col("items").alias("old_items"))
    changed = latest.join(counted, "basket_id", "left").where(F.col("old_version").isNull() | (F.col("version") > F.col("old_version")))
    changed_dir = os.path.join(rev_dir, f"merge={merge}")
    changed.write.mode("overwrite").parquet(changed_dir)
    saved = spark.read.schema(changed.schema).parquet(changed_dir)
    signed = saved.select(F.lit(1).alias("sign"), "items").unionByName(
        saved.where(F.col("old_version").isNotNull()).select(F.lit(-1).alias("sign"), F.col("old_items").alias("items"))
    )
    deltas = _signed_itemsets(signed).groupBy("a", "b").agg(F.sum("sign").alias("delta")).where(F.col("delta") != 0)
    deltas.write.mode("overwrite").parquet(os.path.join(store_dir, "deltas", f"merge={merge}"))
    spark.createDataFrame([(*r, merge) for r in pending], APPLIED_SCHEMA).coalesce(1).write.mode("append").parquet(applied_dir)
    return [r[0] for r in pending]


def stored_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored count table: deltas folded per itemset, rows of count 0 dropped."""
    log = _read_log(spark, os.path.join(store_dir, "deltas"), "a string, b string, delta bigint, merge int")
    applied = _read_log(spark, os.path.join(store_dir, "applied"), APPLIED_SCHEMA)
    log = log.where(F.col("merge") <= applied.select(F.max("merge")).scalar())
    total = log.groupBy("a", "b").agg(F.sum("delta").alias("freq")).where(F.col("freq") > 0)
    single = F.col("a") == F.col("b")
    return total.select(
        F.when(single, F.array("a")).otherwise(F.array("a", "b")).alias("items"),
        F.when(single, F.lit(1)).otherwise(F.lit(2)).alias("k"),
        F.col("freq").cast("bigint"),
    )


def incremental_counts_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each ingest day's baskets into the stored item and pair counts, in date order (idempotent)."""
    base = out_dir or storage.shared_dir(spark, "incremental_counts", key=data_dir)
    rows = tables.read_table(spark, data_dir, "baskets").withColumn("ingest_date", utc_date("ingested_at"))
    merge_batches(spark, base, rows, "ingest_date")
    return stored_counts(spark, base)


__all__ = [
    "basket_source",
    "ingest",
    "read_ingested",
    "read_quarantined",
    "compact_ingested",
    "revision_deltas",
    "running_itemset_counts",
    "read_itemset_counts",
    "fold_deltas",
    "compact_deltas",
    "daily_item_counts",
    "windowed_item_counts",
    "merge_batches",
    "stored_counts",
]
