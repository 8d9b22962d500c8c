"""Versions of turnaround legs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.legs import latest_per_key
from tarmac.operators.normalize import MOVEMENT_COLUMNS
from tarmac.streaming.upsert import UPSERT_ORDER, upsert_rows

_VALUES = [c for c in MOVEMENT_COLUMNS if c not in ("id", "direction", "received_at")]


def movement_history(movements: DataFrame) -> DataFrame:
    """Every version of each (id, direction) with the time span in which it was the last one received.

    Of lines received at the same moment, the one that the current-state table
    would keep counts; a line that says the same as the version before it is none.
    """
    leg = ["id", "direction"]
    # Dealt by leg first, so that all steps share one shuffle.
    rows = upsert_rows(movements).repartition(*leg)
    moments = latest_per_key(rows, [*leg, "received_at"], MOVEMENT_COLUMNS, order_keys=UPSERT_ORDER)
    order = Window.partitionBy(*leg).orderBy("received_at")
    says = F.struct(*_VALUES)
    versions = (moments.withColumn("new", ~says.eqNullSafe(F.lag(says).over(order))).where("new")
                .withColumn("version", F.row_number().over(order).cast("long"))
                .withColumn("valid_to", F.lead("received_at").over(order)))
    return versions.select(*leg, "version", F.col("received_at").alias("valid_from"), "valid_to", *_VALUES)
