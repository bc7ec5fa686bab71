"""Detector-event stream: encode new events with frozen cuts and append them.

Cuts are fitted once (exactly, on events recorded before the split) and
saved as a table; the stream encodes later events from the saved cuts and
appends them through Spark's file sink, whose commit log together with the
checkpoint gives exactly-once output across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimkit.plans import collisions as C
from fimkit.sources import schemas, storage, tables
from fimkit.streaming.basket_stream import _run, file_stream


def encode_stream(stream: DataFrame, cuts: dict[str, list[float]], sink_dir: str, checkpoint: str) -> None:
    """Encode a collisions stream with fixed cuts and append ``(event_id, recorded_at, items)``."""
    encoded = C.transactions(stream, cuts, keep=("event_id", "recorded_at"))
    _run(encoded.writeStream.format("parquet").outputMode("append").option("path", sink_dir), checkpoint)


def streaming_event_encoding(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream later events through the encoder into the transactions table, with cuts fitted on early events.

    Cuts are fitted in the first run; later runs load them, so one table never mixes two sets of cuts.
    """
    base = out_dir or storage.shared_dir(spark, "stream_event_encoding", key=data_dir)
    cuts_path = os.path.join(base, "cuts")
    split = F.to_timestamp(F.lit(C.FROZEN_SPLIT))
    if not storage.path_exists(spark, os.path.join(cuts_path, "_SUCCESS")):
        C.save_frozen_cuts(C.load(spark, data_dir).where(F.col("recorded_at") < split), cuts_path)
    cuts = C.load_frozen_cuts(spark, cuts_path)
    stream = file_stream(spark, tables.table_path(data_dir, "collisions"), schemas.COLLISIONS)
    sink = os.path.join(base, "transactions")
    encode_stream(stream.where(F.col("recorded_at") >= split), cuts, sink, os.path.join(base, "_checkpoint"))
    return spark.read.parquet(sink)
