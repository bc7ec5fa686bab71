"""Transaction tables: Parquet sink and a checked scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_transactions(tx: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write transactions as Parquet, replacing earlier output by default."""
    tx.write.mode(mode).parquet(path)


def read_transactions(
    spark: SparkSession, path: str, items_col: str = "items", keep: tuple[str, ...] | list[str] = ()
) -> DataFrame:
    """Read a transactions folder and check that ``items_col`` is ``array<string>``.

    Raises ``ValueError`` when the column is missing or has another type, so
    a miner never silently counts the wrong column.
    """
    df = spark.read.parquet(path)
    fields = {f.name: f.dataType for f in df.schema.fields}
    if items_col not in fields:
        raise ValueError(f"transactions at {path} have no column {items_col!r}")
    dtype = fields[items_col]
    if not (isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType)):
        raise ValueError(f"column {items_col!r} at {path} is {dtype.simpleString()}, not array<string>")
    return df.select(*keep, items_col)
