"""Where jobs put outputs and checkpoints: the session's shared checkpoint folder.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach; outputs and checkpoints go under it. Only a local session without one
gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.sink import FileSystem, join


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a temporary one only in local mode."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name`` under the shared folder."""
    return join(shared_dir(spark), "tarmac", f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder and read back, for lazy results that read it more than once.

    The files stay, as the result is read from them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that writes a DataFrame as Parquet and reads it back, for use inside the ``with`` block.

    Such a table is computed once however often it is read, and a lost
    executor costs a re-read of files. All of them are removed at the end.
    """
    root = fresh_dir(spark, name)

    def write(df: DataFrame, table: str) -> DataFrame:
        df.write.parquet(join(root, table))
        return spark.read.schema(df.schema).parquet(join(root, table))

    try:
        yield write
    finally:
        FileSystem(spark, root).delete(root)
