"""Current-state movements table maintained by merging batches of log rows.

The target holds one row per (id, direction): the version received last,
ties broken as the latest-leg rule breaks them. Because that choice is a
maximum, re-applying a batch, or applying all batches at once, yields the same
table. It is kept in parts by id (see ``parts``), to which a batch adds without rewriting them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.legs import latest_per_key
from tarmac.operators.normalize import MOVEMENT_COLUMNS
from tarmac.streaming.parts import merge_parts, read_parts

# Latest received version first, then the latest-leg rule.
UPSERT_ORDER = ("received_at", "std", "flight_no")

_TYPES = {"std": T.TimestampNTZType(), "atd": T.TimestampNTZType(), "received_at": T.TimestampNTZType(), "real_delay": T.LongType()}
MOVEMENT_SCHEMA = T.StructType([T.StructField(c, _TYPES.get(c, T.StringType())) for c in MOVEMENT_COLUMNS])


def upsert_rows(movements: DataFrame) -> DataFrame:
    """Rows eligible for the target: arrivals and departures with an id."""
    return (movements.where(F.col("direction").isin("A", "D") & F.col("id").isNotNull())
            .select(*MOVEMENT_COLUMNS))


def reduce_latest(rows: DataFrame) -> DataFrame:
    """One row per (id, direction): the last received, ties by the latest-leg rule."""
    return latest_per_key(rows, ["id", "direction"], MOVEMENT_COLUMNS, order_keys=UPSERT_ORDER)


def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The target after merging ``batch`` (normalised movements) into ``current``."""
    rows = upsert_rows(batch)
    if current is not None:
        rows = current.select(*MOVEMENT_COLUMNS).unionByName(rows)
    return reduce_latest(rows)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current target, without rows before the first batch."""
    return read_parts(spark, root, MOVEMENT_SCHEMA, reduce_latest)


def upsert_batch(root: str, batch: DataFrame) -> list[str]:
    """Apply one batch of normalised movements; returns the parts that it has rows for."""
    return merge_parts(upsert_rows(batch), root, ["id"], reduce_latest)


def upsert_batches(spark: SparkSession, root: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Apply batches in order; returns the table."""
    for batch in batches:
        upsert_batch(root, batch)
    return current_table(spark, root)
