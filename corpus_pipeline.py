"""Turn raw documents into token ids for training, in five stages."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fimkit.llm import byte_bpe, language_id
from fimkit.llm.jobs import MIX_WEIGHTS, source_tree
from fimkit.llm.line_duplicates import remove_repeated_lines
from fimkit.llm.mixing import mix_sources
from fimkit.llm.near_duplicates import near_duplicates
from fimkit.sources.storage import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document the language of its text, and drop text in none of the languages that labels teach.

    A third of all labelled documents is kept from training and sets the lowest
    score that still counts as a known language; every other one is learned
    from. Without any label there is nothing to learn from, and all documents
    stay as they are.
    """
    labelled = docs.where("lang is not null")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) < 2.0**32 / 3
    tagger = language_id.train(labelled.where(~held_out))
    if not tagger.languages:
        return docs
    tagger = language_id.refine(labelled.where(~held_out), tagger)
    lowest = language_id.lowest_score(labelled.where(held_out), tagger)
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest")
    known = language_id.identify(docs.select("text", rest), tagger).where((F.col("lang_pred") != "und") & (F.col("score") >= lowest))
    own = {"text": F.col("text"), "lang": F.col("lang_pred")}
    return known.select(*(own.get(c, F.col("rest")[c]).alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all lines that are equal up to a tenth of their words, and the documents that still have text."""
    cut = remove_repeated_lines(docs).where(r"n_removed = 0 or text rlike '[^ \\t-\\r]'")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its runs of five words.

    A document is known by its id and text together, so one that shares its id with a copy stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows, "_row").select(F.col("id").alias("_row"), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = rows.select("doc_id", "_row").distinct().join(groups, "_row").groupBy("component_id").agg(first)
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents for 90 % of the tokens: domains by their weights, and in each English weighing twice as much as any other language."""
    return mix_sources(docs, source_tree(), MIX_WEIGHTS, share=0.9).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids", F.col("data").cast("string").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared folder before the next begins."""
    folder = shared_dir(spark, "pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
