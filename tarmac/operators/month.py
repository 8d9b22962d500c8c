"""Month selection: the month's departures and the arrivals linked to them.

A month means a calendar month of the scheduled departure in any year. The
linked arrivals are found with a semi-join on the exact id, so arrivals from
other months (or undated ones) of a departing turnaround come along. The
join strategy is left to adaptive execution: the id side is broadcast only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.normalize import MASTER_COLUMNS


def check_month(month: int) -> int:
    """Reject a month outside 1–12."""
    if isinstance(month, bool) or not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"month must be an integer from 1 to 12, got {month!r}")
    return month


def month_departures(movements: DataFrame, month: int) -> DataFrame:
    """Departures with a scheduled time in calendar month ``month`` (any year)."""
    check_month(month)
    return movements.where((F.col("direction") == "D") & F.col("std").isNotNull()
                           & (F.month("std") == F.lit(month)))


def month_departure_ids(movements: DataFrame, month: int) -> DataFrame:
    """Distinct non-NULL ids of the month's departures."""
    return (month_departures(movements, month).select("id")
            .where(F.col("id").isNotNull()).distinct())


def linked_arrivals(movements: DataFrame, month: int) -> DataFrame:
    """Arrivals (any month, or undated) whose id has a departure in the month."""
    ids = month_departure_ids(movements, month)
    return (movements.where(F.col("direction") == "A")
            .join(ids, "id", "left_semi"))


def monthly_movements(movements: DataFrame, month: int,
                      columns=MASTER_COLUMNS) -> DataFrame:
    """Master table: the month's departures plus their linked arrivals, unsorted.

    Nothing is deduplicated; repeated rows stay repeated. Use
    :func:`master_order` for the presentation order.
    """
    cols = [c for c in columns if c in movements.columns]
    deps = month_departures(movements, month).select(*cols)
    arrs = linked_arrivals(movements, month).select(*cols)
    return deps.unionByName(arrs)


def master_order():
    """Departures before arrivals, each ascending by ``std`` with NULL last."""
    return [F.col("direction").desc(), F.col("std").asc_nulls_last(), F.col("id").asc_nulls_last()]


def scoped_master(movements: DataFrame, months, scope: str | None,
                  columns=MASTER_COLUMNS) -> DataFrame:
    """Master tables for several scopes at once, tagged with a ``_scope`` column.

    ``scope`` is ``None`` (one master for ``months[0]``), ``"station"`` (one
    master per handling station; legs never link across stations) or
    ``"month"`` (one master per month in ``months``; an arrival linked to
    departures of several months appears in each). ``_scope`` is text.
    """
    cols = [c for c in columns if c in movements.columns]
    months = [check_month(m) for m in months]
    deps = movements.where((F.col("direction") == "D") & F.col("std").isNotNull()
                           & F.month("std").isin(*months))
    arrs = movements.where(F.col("direction") == "A")
    if scope is None:
        tag = F.lit("")
        link = ["id"]
    elif scope == "station":
        tag = F.col("station")
        link = ["id", "station"]
    elif scope == "month":
        tag = F.format_string("%02d", F.month("std"))
        link = ["id"]
    else:
        raise ValueError(f"unknown scope {scope!r}")
    deps = deps.withColumn("_scope", tag.cast("string"))
    keys = (deps.where(F.col("id").isNotNull()).select(*link, "_scope").distinct())
    if scope == "month":
        arrs = arrs.join(keys, link, "inner")
    else:
        arrs = arrs.join(keys.select(*link), link, "left_semi").withColumn("_scope", tag.cast("string"))
    return deps.select("_scope", *cols).unionByName(arrs.select("_scope", *cols))
