"""Where jobs keep the tables they write.

Jobs write into the shared folder the cluster names in
``spark.checkpoint.dir`` so that any executor can read the result back and
lineage can be cut with a written table. A folder is only chosen here when
the session names none (a local session, as in tests).
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession, *parts: str, key: str | None = None) -> str:
    """Path under the session's shared checkpoint folder, joined with ``parts``.

    ``key`` (typically the input folder) adds a short stable hash, so jobs
    over different inputs never share outputs or stream checkpoints.
    """
    base = spark.conf.get(_CONF, None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = os.path.dirname(current.rstrip("/"))
        elif not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"{_CONF} must name a folder that all executors share")
        else:
            base = tempfile.mkdtemp(prefix="fimkit-")
            spark.conf.set(_CONF, base)
            spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if key is not None:
        parts = (*parts, hashlib.sha1(key.encode()).hexdigest()[:12])
    return os.path.join(base, "fimkit", *parts)


def _status(spark: SparkSession, path: str):
    """Hadoop file status of ``path`` (any file system the session can reach), or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    return _status(spark, path) is not None


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its file system."""
    st = _status(spark, path)
    return bool(st is not None and st.isDirectory())
