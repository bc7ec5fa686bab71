"""Table readers (Parquet by default, CSV for raw feature files)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fimkit.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read a table with its declared schema (no inference pass).

    With ``min_partitions``, a table stored in fewer splits than that (a
    small file, a single row group) is spread round-robin so the heavy work
    after the scan runs on every core. Large tables already scan in many
    splits and are returned as they are, with no extra shuffle.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def parallelism(spark: SparkSession) -> int:
    """Default task count for spreading small inputs: twice the default parallelism."""
    return 2 * spark.sparkContext.defaultParallelism


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file with a header.

    With a declared schema the file is read once; without one Spark infers
    types, which costs an extra pass and should stay off the hot path.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
