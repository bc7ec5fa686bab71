"""Write tokenised texts as Arrow files of equal-length sequences, and read them at random."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fimkit.llm.remembered import Remembered, slices
from fimkit.llm.shared_files import located, open_file
from fimkit.llm.worker_memory import tidy_batches, without_cycle_search

_PLAIN = "A-Za-zÀ-ÖØ-öø-ÿ"
INDEX = "part int, file string, id long, offset long, n_tokens long"


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space; remembers recent words.

    Words of plain letters and punctuation are taken apart in the way the
    tokenizer does it, and only the merging is left to its model, many words at
    a time. All other words go through the whole tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(tokenizer)
        self.whole.encode_special_tokens = True
        self.merging = Tokenizer(self.whole.model)
        self.merging.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.whole.get_vocab()
        self.kind = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.is_plain = re.compile(rf"[{_PLAIN}.,;:!?*$%&#()-]+").fullmatch
        self.parts = re.compile(rf"[{_PLAIN}]+|[^{_PLAIN}]+").findall
        self.pieces = Remembered(self._merged, 600_000)
        self.words = Remembered(self._words, 900_000)

    def _merged(self, pieces: list[str]) -> list[bytes]:
        out = []
        for at in range(0, len(pieces), 500):
            ids = np.array(self.merging.encode(" ".join(pieces[at : at + 500]), add_special_tokens=False).ids, self.kind)
            data, ends = ids.tobytes(), ((np.flatnonzero(self.last[ids]) + 1) * ids.itemsize).tolist()
            out += [data[begin:end] for begin, end in pairwise([0, *ends])]
        return out

    def _words(self, words: list[bytes]) -> list[bytes]:
        texts = [w.decode() for w in words]
        plain = [bool(self.is_plain(t)) for t in texts]
        merged = iter(self.pieces([self.parts(t.lower()) for t, simple in zip(texts, plain, strict=True) if simple]))
        others = [t for t, simple in zip(texts, plain, strict=True) if not simple]
        encoded = iter(self.whole.encode_batch(others, add_special_tokens=False))
        return [next(merged) if simple else np.array(next(encoded).ids, self.kind).tobytes() for simple in plain]

    @without_cycle_search()
    def __call__(self, texts: list[str]) -> list[bytes]:
        return self.words([t.encode().split() for t in texts])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _sequences(data: bytes, kind: np.dtype, length: int) -> pa.RecordBatch:
    """Rows of ``length`` ids; the last one is filled up with zeros, which the mask leaves out."""
    ids = np.frombuffer(data, kind)
    rows = -(-len(ids) // length)
    full = np.zeros(rows * length, kind)
    full[: len(ids)] = ids
    held = pa.array(np.arange(rows * length) < len(ids))
    return pa.record_batch(
        {"tokens": pa.FixedSizeListArray.from_arrays(pa.array(full), length), "mask": pa.FixedSizeListArray.from_arrays(held, length)}
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 2048,
    text_mb: int = 16,
) -> None:
    """Write the token ids of all texts, in ascending order of id, to Arrow files in ``folder``.

    ``folder`` is a new folder that all executors share. Texts are sorted by
    id across the cluster. Each task writes one file for its range of ids: a
    column ``tokens`` of sequences of ``length`` ids, in which texts follow
    each other with ``end_id`` after each, and a column ``mask`` that is false
    where the last sequence is filled up. All batches but the last hold 64
    sequences, so any sequence can be located in a memory-mapped file without
    reading the others. ``folder/index`` (Parquet) tells where each text is.

    A task that is run again writes a new file, and the index names the file of
    the run that counted. A null text is empty and gives only ``end_id``; null
    ids come first; rows that repeat an id follow each other; other columns are
    ignored. An empty table gives an empty index.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    batch_rows = 64

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer), TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        store, base = located(folder)
        end, size = np.array([end_id], encoder.kind).tobytes(), encoder.kind.itemsize
        whole = batch_rows * length * size
        schema = _sequences(b"", encoder.kind, length).schema
        store.create_dir(base, recursive=True)
        with store.open_output_stream(f"{base}/{name}") as sink, pa.ipc.new_file(sink, schema) as out:
            left, at = b"", 0
            for batch in slices(batches):
                texts = [ids + end for ids in encoder(batch["text"].to_pylist())]
                n = np.array([len(x) // size for x in texts], np.int64)
                data = b"".join([left, *texts])
                done = len(data) // whole * whole
                for i in range(0, done, whole):
                    out.write_batch(_sequences(data[i : i + whole], encoder.kind, length))
                left = data[done:]
                rows = len(n)
                yield pa.record_batch(
                    {
                        "part": pa.array(np.full(rows, part, np.int32)), "file": pa.array([name] * rows, pa.string()),
                        "id": batch["id"], "offset": at + np.cumsum(n) - n, "n_tokens": n,
                    }
                )
                at += int(n.sum())
            if left:
                out.write_batch(_sequences(left, encoder.kind, length))

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2 * docs.sparkSession.sparkContext.defaultParallelism, -(-size // (text_mb << 20)))
    ordered = texts.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.mapInArrow(tidy_batches(write), INDEX).write.parquet(f"{folder}/index")


class TokenFile:
    """Random access to the ids of one file; local files are mapped, not read."""

    def __init__(self, path: str):
        self.file = open_file(path)
        self.length = self.file.schema.field("tokens").type.list_size
        self.batch_ids = self.file.get_batch(0).num_rows * self.length if self.file.num_record_batches else 1

    def ids(self, offset: int, n: int) -> np.ndarray:
        """``n`` ids from ``offset`` on; a view of the file if they lie in one batch."""
        parts = []
        while n > 0:
            batch, at = divmod(offset, self.batch_ids)
            part = self.file.get_batch(batch)["tokens"].values.to_numpy()[at : at + n]
            parts.append(part)
            offset, n = offset + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint16)])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every text's ids from the files: ``id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all texts before it; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    before = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("held")).select("part", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = lru_cache(maxsize=4)(lambda name: TokenFile(f"{folder}/{name}"))
        for batch in slices(batches):
            where = zip(batch["file"].to_pylist(), batch["offset"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True)
            ids = pa.array([opened(file).ids(offset, n).astype("<u4").tobytes() for file, offset, n in where], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "start", "n_tokens")), ids], ["id", "start", "n_tokens", "ids"])

    placed = index.join(files, "part").withColumn("start", F.col("before") + F.col("offset"))
    return placed.select("id", "start", "n_tokens", "file", "offset").mapInArrow(read, "id long, start long, n_tokens long, ids binary")
