"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cells that each group is split into. A group is never gathered whole, only one cell of it at a time.
CELLS = 4096


def add_running_total(rows: DataFrame, group: str, amount: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with column ``name``: the sum of ``amount`` over the rows that come before in the same group.

    The order inside a group is fixed by a hash of the ``order`` columns, then
    by the columns themselves; rows equal in all of them are interchangeable.
    ``group`` must not be null. Reads ``rows`` twice, so pass a narrow or
    stored table.
    """
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(CELLS)).cast("int"))
    before = Window.orderBy("_cell").partitionBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(group, "_cell").agg(F.sum(amount).alias("_sum")).select(
        group, "_cell", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop("_cell", "_start"))
