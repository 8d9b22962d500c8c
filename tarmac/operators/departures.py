"""Departure delay metrics: real delay, delay net of handling, reconciliation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import (
    HANDLING_CODES,
    flag_handling_code,
    handling_minutes,
    info_required,
    net_delay,
)
from tarmac.operators.legs import latest_per_key


def delay_metric_columns(codes: Iterable[int] = HANDLING_CODES) -> list:
    """``net_delay``, ``info_required`` and both code flags, over columns ``h1`` and ``h2``."""
    codes = tuple(codes)
    return [net_delay("real_delay", F.col("h1"), F.col("h2")).alias("net_delay"),
            info_required("real_delay", "delay_min_1", "delay_min_2").alias("info_required"),
            flag_handling_code("delay_code_1", codes).alias("flag_code_1"),
            flag_handling_code("delay_code_2", codes).alias("flag_code_2")]


def with_handling(df: DataFrame, codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """Add the handling minutes ``h1`` and ``h2`` of both delay causes."""
    codes = tuple(codes)
    return df.select("*", handling_minutes("delay_code_1", "delay_min_1", codes).alias("h1"),
                     handling_minutes("delay_code_2", "delay_min_2", codes).alias("h2"))


def with_delay_metrics(df: DataFrame, codes: Iterable[int] = HANDLING_CODES,
                       keep_handling: bool = False) -> DataFrame:
    """Add ``net_delay``, ``info_required`` and the two handling-code flags.

    With ``keep_handling`` the handling minutes of both causes are kept as
    ``h1`` and ``h2`` for aggregation. Two projections: the handling minutes,
    then the metrics that use them.
    """
    staged = with_handling(df, codes)
    keep = [c for c in staged.columns if keep_handling or c not in ("h1", "h2")]
    return staged.select(*keep, *delay_metric_columns(codes))


DEPARTURE_DELAY_COLUMNS = (
    "id", "carrier", "station", "std", "atd", "real_delay", "delay_code_1", "delay_min_1",
    "delay_code_2", "delay_min_2", "net_delay", "info_required", "flag_code_1", "flag_code_2",
    "received_at",
)


def departure_delays(movements: DataFrame, codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """Every departure row with its delay metrics; repeats kept."""
    deps = movements.where(F.col("direction") == "D")
    return with_delay_metrics(deps, codes).select(*DEPARTURE_DELAY_COLUMNS)


def billing_departures(movements: DataFrame, codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """Latest departure per id (NULL ids one row) with delay metrics and h1, h2."""
    deps = movements.where(F.col("direction") == "D")
    kept = latest_per_key(deps, ["id"], movements.columns)
    return with_delay_metrics(kept, codes, keep_handling=True)
