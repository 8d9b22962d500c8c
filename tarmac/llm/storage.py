"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and read back.

    The result has no lineage: a lost executor costs a re-read of files, not a
    recomputation, and several later steps can read it at the price of one run.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_stored_order(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``columns`` of a table read from Parquet files, plus ``name``: each row's place as written, from 0 without gaps.

    Spark reads files by size, so the order of a sorted table is lost unless
    a column keeps it. ``df`` is the table as read, before any other step.
    """
    rows = df.select(*columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # Names hold the number of the part; from the 100,000th on, it is longer.
    files = sorted(rows.groupBy("_file").count().collect(), key=lambda r: (len(r[0]), r[0]))
    ends = accumulate((r[1] for r in files), initial=0)
    starts = df.sparkSession.createDataFrame([(r[0], start) for r, start in zip(files, ends)], "_file string, _start long")
    return (rows.join(F.broadcast(starts), "_file").withColumn(name, F.col("_start") + F.col("_row"))
            .select(*columns, name))
