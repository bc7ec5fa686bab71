"""Writers, checked readers, and restartable streams."""

from __future__ import annotations

import glob
import datetime
import os

import pytest
from pyspark.sql import functions as F

from fimkit.operators import baskets as B
from fimkit.operators import counting
from fimkit.sources import schemas, summaries, transactions
from fimkit.streaming import basket_stream


def test_read_transactions_checks_items_column(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good")
    transactions.write_transactions(spark.createDataFrame([(1, ["a"]), (2, [])], "id bigint, items array<string>"), good)
    back = transactions.read_transactions(spark, good, keep=["id"])
    assert sorted((r["id"], r["items"]) for r in back.collect()) == [(1, ["a"]), (2, [])]
    bad = os.path.join(scratch_dir, "bad")
    spark.createDataFrame([(1, [1])], "id bigint, items array<int>").write.parquet(bad)
    with pytest.raises(ValueError):
        transactions.read_transactions(spark, bad)
    with pytest.raises(ValueError):
        transactions.read_transactions(spark, good, items_col="basket")


def test_summary_csv_is_one_file_and_round_trips(spark, scratch_dir):
    df = spark.createDataFrame([(0.001, 10, 1, 5), (0.002, 10, 1, 4)], schemas.SWEEP_SUMMARY).repartition(3)
    path = os.path.join(scratch_dir, "summary")
    summaries.write_summary_csv(df, path)
    assert len(glob.glob(os.path.join(path, "*.csv"))) == 1
    assert sorted(summaries.read_summary_csv(spark, path, schemas.SWEEP_SUMMARY).collect()) == sorted(df.collect())


def test_key_value_profile_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "profile")
    summaries.write_key_value_text(spark.createDataFrame([(3, None)], "m bigint, avg_len double"), path)
    (part,) = glob.glob(os.path.join(path, "part-*"))
    assert open(part).read().split() == ["m=3", "avg_len="]


def _split_files(spark, data_root, out, parts):
    """Copy the basket rows into several files, in reverse version order (corrections arrive first)."""
    rows = spark.read.parquet(os.path.join(data_root, "odd", "baskets.parquet"))
    ordered = rows.orderBy(F.desc("version"), "basket_id").coalesce(1)
    ordered.repartitionByRange(parts, F.desc("version"), "basket_id").write.parquet(out)
    return sorted(glob.glob(os.path.join(out, "*.parquet")))


def _latest_batch(spark, data_root):
    tx = B.basket_transactions(spark.read.parquet(os.path.join(data_root, "odd", "baskets.parquet")))
    return sorted((r["basket_id"], tuple(r["items"])) for r in tx.collect())


def test_stream_ingest_survives_restart_and_late_lower_versions(spark, data_root, scratch_dir):
    files = _split_files(spark, data_root, os.path.join(scratch_dir, "all"), 4)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    table, quarantine, ckpt = (os.path.join(scratch_dir, x) for x in ("table", "quarantine", "ckpt"))
    catalog = spark.read.parquet(os.path.join(data_root, "odd", "sku_catalog.parquet"))
    # First run sees half the files, then stops; the restart sees the rest; a third run sees nothing new.
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    basket_stream.ingest(basket_stream.file_stream(spark, src, schemas.BASKETS, 1), table, quarantine, catalog, ckpt)
    # A snapshot taken midway; later reads combine it with the newer log partitions.
    midway = os.path.join(scratch_dir, "midway")
    assert basket_stream.compact_ingested(spark, table, midway) >= 0
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    for _ in range(2):
        basket_stream.ingest(basket_stream.file_stream(spark, src, schemas.BASKETS, 1), table, quarantine, catalog, ckpt)
    got = sorted((r["basket_id"], tuple(r["items"])) for r in basket_stream.read_ingested(spark, table).collect())
    assert got == _latest_batch(spark, data_root)
    # The first file once more, under another name: its revisions stay in the quarantine once.
    os.link(files[0], os.path.join(src, "again.parquet"))
    basket_stream.ingest(basket_stream.file_stream(spark, src, schemas.BASKETS, 1), table, quarantine, catalog, ckpt)
    raw = spark.read.parquet(os.path.join(data_root, "odd", "baskets.parquet"))
    bad = basket_stream.read_quarantined(spark, quarantine).collect()
    assert bad and sorted(bad) == sorted(B.quarantine_reasons(B.revisions(raw), catalog).collect())
    # Compacting folds the log into a snapshot; reading through it gives the same table.
    snaps = os.path.join(scratch_dir, "snapshots")
    through = basket_stream.compact_ingested(spark, table, snaps)
    assert through >= 0 and basket_stream.compact_ingested(spark, table, snaps) == through
    again = sorted((r["basket_id"], tuple(r["items"])) for r in basket_stream.read_ingested(spark, table, snaps).collect())
    assert again == got
    mixed = sorted((r["basket_id"], tuple(r["items"])) for r in basket_stream.read_ingested(spark, table, midway).collect())
    assert mixed == got


def test_running_counts_survive_restart(spark, data_root, scratch_dir):
    files = _split_files(spark, data_root, os.path.join(scratch_dir, "all"), 3)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    log, ckpt = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ckpt")
    snaps = os.path.join(scratch_dir, "snapshots")
    for i, f in enumerate(files):
        os.link(f, os.path.join(src, os.path.basename(f)))
        basket_stream.running_itemset_counts(basket_stream.file_stream(spark, src, schemas.BASKETS, 1), log, ckpt)
        if i == 0:
            # Compact after the first run; later reads add the newer deltas to the snapshot.
            basket_stream.compact_deltas(spark, log, ["a", "b"], basket_stream.ITEMSET_DELTA_SCHEMA, snaps)
    got = sorted((tuple(r["items"]), r["k"], r["freq"]) for r in basket_stream.read_itemset_counts(spark, log).collect())
    via = sorted((tuple(r["items"]), r["k"], r["freq"]) for r in basket_stream.read_itemset_counts(spark, log, snaps).collect())
    assert via == got
    tx = B.basket_transactions(spark.read.parquet(os.path.join(data_root, "odd", "baskets.parquet")))
    want = sorted((tuple(r["items"]), r["k"], r["freq"]) for r in counting.itemset_counts(tx, clean=False).collect())
    assert got == want


def test_incremental_merge_in_two_goes_is_idempotent(spark, data_root, scratch_dir):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "baskets.parquet")).withColumn("d", F.to_date("ingested_at"))
    days = sorted(r["d"] for r in rows.select("d").distinct().collect())
    store = os.path.join(scratch_dir, "store")
    middle = days[len(days) // 2]
    # The first merge runs in the middle of a day: half of that day's baskets arrive after it.
    early = rows.where((F.col("d") < middle) | ((F.col("d") == middle) & (F.col("basket_id") % 2 == 0)))
    first = basket_stream.merge_batches(spark, store, early, "d")
    rest = basket_stream.merge_batches(spark, store, rows, "d")
    again = basket_stream.merge_batches(spark, store, rows, "d")
    assert set(first) | set(rest) == {str(d) for d in days} and again == []
    got = sorted((tuple(r["items"]), r["k"], r["freq"]) for r in basket_stream.stored_counts(spark, store).collect())
    tx = B.basket_transactions(rows.drop("d"))
    want = sorted((tuple(r["items"]), r["k"], r["freq"]) for r in counting.itemset_counts(tx, clean=False).collect())
    assert got == want


def test_corrections_replace_what_earlier_batches_counted(spark, scratch_dir):
    """Made-up revisions: a correction, a late older version, a copy and a new basket."""
    schema = "basket_id long, version int, event_time timestamp, items array<string>"
    at = datetime.datetime(2026, 4, 1, 12)
    batches = [[(1, 1, at, ["a"]), (2, 2, at, ["b"])], [(1, 2, at, ["a", "c"]), (1, 1, at, ["a"]), (2, 1, at, ["x"]), (2, 2, at, ["b"]), (3, 1, at, None)]]
    want = [[(1, ["a"]), (1, ["b"])], [(-1, ["a"]), (1, ["a", "c"]), (1, None)]]
    for _ in range(2):
        for i, rows in enumerate(batches):
            changes = basket_stream.revision_deltas(spark.createDataFrame(rows, schema), i, os.path.join(scratch_dir, "revisions"))
            assert "Python" not in changes._jdf.queryExecution().executedPlan().toString()
            assert sorted(((r["sign"], r["items"]) for r in changes.collect()), key=str) == sorted(want[i], key=str)
