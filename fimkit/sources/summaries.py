"""Small result files: one-file CSV summaries and key=value profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_summary_csv(df: DataFrame, path: str) -> None:
    """Write a small summary as exactly one CSV data file with a header.

    Only for summaries whose row count is bounded (one row per support,
    per configuration): ``coalesce(1)`` funnels them through one task.
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_summary_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a summary written by :func:`write_summary_csv` with declared types."""
    return spark.read.option("header", True).schema(schema).csv(path)


def write_key_value_text(row_df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as ``key=value`` lines in one text file."""
    lines = [
        F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("")))
        for c in row_df.columns
    ]
    (
        row_df.select(F.concat_ws("\n", *lines).alias("value"))
        .coalesce(1)
        .write.mode("overwrite")
        .text(path)
    )
