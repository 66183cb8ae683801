"""Where jobs keep state and intermediate tables.

Jobs that cut lineage, keep state between runs or stage outputs use the
shared folder the session names in ``spark.checkpoint.dir``. On a local
master with no such setting, a fresh folder is created for the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="closekit-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_run_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new run folder for tables that nothing reads after the block; it is removed at its end."""
    folder = new_run_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
