"""Write the result of a step where all executors can read it."""

from __future__ import annotations

from pyspark.sql import DataFrame

_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(step: DataFrame) -> DataFrame:
    """``step`` from the checkpoint folder; the disk that its shuffles took is free again for the next step."""
    conf = step.sparkSession.conf
    before = conf.get(_FREE)
    conf.set(_FREE, "true")
    try:
        return step.select("*").checkpoint()
    finally:
        conf.set(_FREE, before)
