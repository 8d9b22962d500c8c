"""Normalisation of raw movement rows: one narrow projection, no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import real_delay
from tarmac.functions.text import (
    FLIGHT_TYPE_MAP,
    TRANSPORT_MAP,
    code_key,
    direction_of_key,
    map_values,
    missing_to_null,
    strip_unicode,
)
from tarmac.functions.times import parse_timestamp, scheduled_text

# Columns of a normalised movement, in order (the master table drops the last two).
MOVEMENT_COLUMNS = (
    "id", "direction", "transport", "flight_type", "registration", "model", "mtow",
    "seats", "stand", "carrier", "flight_no", "origin", "destination", "std", "atd",
    "real_delay", "delay_code_1", "delay_min_1", "delay_code_2", "delay_min_2", "atot",
    "station", "received_at",
)

MASTER_COLUMNS = MOVEMENT_COLUMNS[:-2]

_TEXT_AS_IS = (
    "id", "registration", "model", "mtow", "seats", "stand", "flight_no", "origin",
    "destination", "delay_code_1", "delay_min_1", "delay_code_2", "delay_min_2", "atot",
)


def _in_small_methods(c: Column) -> Column:
    """``c`` unchanged, in a form that makes Spark compile its projection as many small methods.

    Whole-stage compilation puts all steps of a wide projection into one method. Beyond 8000
    bytes of bytecode the JVM only interprets it, which takes several times as long. Spark
    leaves projections with a higher-order function out of that.
    """
    return F.transform(F.array(c), lambda x: x)[0]


def _with_times(df: DataFrame, keep: list, codes: tuple = (), final: dict | None = None) -> DataFrame:
    """Parse times in their own projection, after the text is prepared once.

    Of the kept columns, ``codes`` are trimmed and upper-cased, and ``final`` has expressions
    over them, by the column that each replaces. Keeping the steps apart stops the optimizer
    from copying the prepared text (and the parsed times) into every expression that uses them.
    """
    final = final or {}
    present = df.select(*keep, scheduled_text("sched_date", "sched_time").alias("_std_text"),
                        missing_to_null("atd").alias("_atd_text"))
    prepared = present.select(*[code_key(c).alias(c) if c in codes else strip_unicode(c).alias(c) if c == "_atd_text"
                                else F.col(c) for c in present.columns])
    return prepared.select(
        *[final.get(n, F.col(n)).alias(n) for n in prepared.columns if not n.startswith("_")],
        parse_timestamp("_std_text").alias("std"), parse_timestamp("_atd_text").alias("atd"))


def parse_times(log: DataFrame) -> DataFrame:
    """Scheduled and actual times of every row as ``TIMESTAMP_NTZ`` (bad text is NULL).

    ``id`` and ``direction`` are copied unchanged.
    """
    timed = _with_times(log, [F.col("id"), F.col("direction"),
                              F.col("received_at").cast("timestamp_ntz").alias("received_at")])
    return timed.select("id", "direction", "std", "atd", "received_at")


def normalize_movements(log: DataFrame, raw_carrier: bool = False) -> DataFrame:
    """Clean every row: missing tokens, codes, vocabularies, times and real delay.

    ``raw_carrier`` keeps the carrier's stored text (missing tokens still
    NULL), as the monthly master table does; reports normalise it themselves.
    Columns ``station`` and ``received_at`` are kept when the input has them.
    """
    present = set(log.columns)
    cols = {name: missing_to_null(name) for name in _TEXT_AS_IS}
    cols |= {name: missing_to_null(name) for name in ("carrier", "direction", "transport", "flight_type")}
    codes = ("direction", "transport", "flight_type") + (() if raw_carrier else ("carrier",))
    final = {"direction": direction_of_key("direction"), "transport": map_values(F.col("transport"), TRANSPORT_MAP),
             "flight_type": map_values(F.col("flight_type"), FLIGHT_TYPE_MAP)}
    cols["direction"] = _in_small_methods(cols["direction"])
    keep = [c.alias(n) for n, c in cols.items()]
    if "station" in present:
        keep.append(F.col("station"))
    if "received_at" in present:
        keep.append(F.col("received_at").cast("timestamp_ntz").alias("received_at"))
    timed = _with_times(log, keep, codes, final)
    out = timed.withColumn("real_delay", real_delay("std", "atd"))
    return out.select(*[c for c in MOVEMENT_COLUMNS if c in out.columns])
