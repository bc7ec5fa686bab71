"""Jobs over the tables ``documents`` and ``embeddings`` of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fimkit.llm import byte_bpe, language_id, token_files
from fimkit.llm.line_duplicates import remove_repeated_lines
from fimkit.llm.mixing import mix_sources
from fimkit.llm.near_duplicates import near_duplicates
from fimkit.llm.near_vectors import near_duplicate_vectors
from fimkit.llm.passages import remove_repeated_passages
from fimkit.llm.personal_data import KINDS, find_personal_data
from fimkit.llm.source_divergence import source_divergence
from fimkit.llm.vector_search import top_k
from fimkit.sources.storage import shared_dir

DOMAIN_OF_SOURCE = {f"src{i}": "first" if i < 10 else "second" if i < 15 else "third" for i in range(20)}
DOMAIN_WEIGHTS = {"first": 2.0, "second": 1.0, "third": 1.0, "other": 1.0}
MIX_WEIGHTS = DOMAIN_WEIGHTS | {f"{domain}/en": 2.0 for domain in DOMAIN_WEIGHTS}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_tree() -> dict[str, Column]:
    """Domain, language and source of a document; sources that no domain names are in ``other``."""
    domains = F.create_map(*(F.lit(x) for pair in DOMAIN_OF_SOURCE.items() for x in pair))
    domain = F.coalesce(F.try_element_at(domains, F.col("source")), F.lit("other"))
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the others test the result."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    tagger = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), tagger).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the corpus by tokens: domains by their weights, and in each English weighing twice as much as any other language."""
    docs = _table(spark, data_dir, "documents")
    return mix_sources(docs, source_tree(), MIX_WEIGHTS, share=0.5, max_epochs=4).select("doc_id", "lang", "source", "epoch")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, up to a tenth of their words."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    found = top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words or more that occur twice, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs overlap by at least 80 %."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=2).withColumnRenamed("id", "doc_id")


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of ids, and digests of the ids and of the decoded bytes."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the written token files, with a checksum of the ids read back."""
    folder = shared_dir(spark, "token_files", uuid.uuid4().hex)
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, _tokenizer("word_bpe_49k.json"), end_id=1)
    read = token_files.read_token_files(spark, folder)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each source is from the other sources of its language, and its most typical terms."""
    folder = shared_dir(spark, "vocabularies", uuid.uuid4().hex)
    return source_divergence(_table(spark, data_dir, "documents"), folder)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each kind in every document, and the places of it and of the terms that reveal it."""
    found = find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    counts = (F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(of(*KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
