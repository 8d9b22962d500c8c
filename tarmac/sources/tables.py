"""Readers for the landed movement log and the small rule tables.

Tables are Parquet, one folder or file per table under a data directory. The
rule tables (``delay_codes``, ``carrier_rules``, ``tariff_tiers``,
``stations``) are fixed-size configuration.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOVEMENT_LOG_COLUMNS = (
    "id", "direction", "transport", "flight_type", "registration", "model", "mtow",
    "seats", "stand", "carrier", "flight_no", "origin", "destination", "sched_date",
    "sched_time", "delay_code_1", "delay_min_1", "delay_code_2", "delay_min_2", "atd",
    "atot", "station", "remarks", "received_at",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``name.parquet`` if present)."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_movement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movement_log")


def snapshot(table: DataFrame, selection: object = None) -> str:
    """Names the files that ``table``, as read, consists of now, and what is selected from it.

    Path, size and time of change of each file are hashed in Spark, so the
    list never passes through the driver. Only file metadata is read.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files, total = table.select(file.alias("file")).distinct().agg(
        F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    return f"{files} files, {total}, {selection}"


def collect_rule_rows(df: DataFrame) -> list:
    """The rows of a fixed configuration table."""
    return df.collect()


def handling_codes(delay_codes: DataFrame) -> tuple[int, ...]:
    """Integer codes marked as ground handling in a ``delay_codes`` table."""
    rows = collect_rule_rows(
        delay_codes.where(F.col("handling")).select(F.col("code").try_cast("int").alias("c"))
        .where(F.col("c").isNotNull()).distinct())
    return tuple(sorted(r["c"] for r in rows))


def read_handling_codes(spark: SparkSession, data_dir: str) -> tuple[int, ...]:
    return handling_codes(read_table(spark, data_dir, "delay_codes"))
