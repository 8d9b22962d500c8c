"""Late-departure risk: the chance of a real delay of 60 minutes or more.

Each departure is scored from departures of earlier months only, so the
score is what could have been known when the month began. The late rates of
its scheduled hour, its carrier and its station each raise or lower the odds
of all departures. A key's rate counts as much as its history is long, so a
new carrier starts at the common rate. History is kept as monthly counts;
running totals and joins only touch those small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE_MINUTES = 60
#: What a departure's odds depend on.
FACTORS = ("hour", "carrier", "station")
#: A key's own rate weighs as much as the common one after this many departures.
HISTORY_WEIGHT = 100.0


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def _earlier_rates(counts: DataFrame, factor: str) -> DataFrame:
    """(factor, m, factor_rate, common_rate, history): late rates in the months before ``m``, for every month with departures."""
    monthly = counts.groupBy(factor, "m").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    common = Window.orderBy("m").rangeBetween(Window.unboundedPreceding, -1)
    months = (counts.groupBy("m").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
              .select("m", F.coalesce(F.sum("n").over(common), F.lit(0)).alias("history"),
                      F.coalesce(F.sum("k").over(common), F.lit(0)).alias("late"))
              .select("m", "history", ((F.col("late") + 1) / (F.col("history") + 2)).alias("common_rate")))
    own = Window.partitionBy(factor).orderBy("m").rangeBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(own), F.lit(0))
    return (monthly.select(factor, "m", total("n").alias("n"), total("k").alias("k")).join(months, "m")
            .select(factor, "m", "common_rate", "history",
                    ((F.col("k") + HISTORY_WEIGHT * F.col("common_rate")) / (F.col("n") + HISTORY_WEIGHT))
                    .alias(f"{factor}_rate")))


def late_departure_risk(billing: DataFrame, minutes: int = LATE_MINUTES) -> DataFrame:
    """Score every dated departure with the chance of a real delay of ``minutes`` or more.

    ``billing`` is one departure per id (see ``billing_departures``). Outcomes
    are known for departures with an actual time; all dated departures are
    scored, each only from months before its own. Beside ``risk`` stand the
    rates that it combines and ``history_departures``, the number of earlier
    departures. A missing carrier or station leaves the odds as they are.
    ``late`` is the outcome where known, for evaluating the score.
    """
    deps = (billing.where(F.col("std").isNotNull())
            .select("id", "carrier", "station", "std", F.hour("std").alias("hour"),
                    (F.year("std") * 12 + F.month("std") - 1).alias("m"),
                    F.when(F.col("atd").isNotNull(), F.coalesce(F.col("real_delay") >= minutes, F.lit(False))).alias("late")))
    counts = deps.groupBy(*FACTORS, "m").agg(F.count("late").alias("n"), F.count_if("late").alias("k"))
    scored = deps
    for factor in FACTORS:
        rates = _earlier_rates(counts, factor)
        # Every departure has an hour, so that table also brings what all departures share.
        scored = scored.join(rates if factor == "hour" else rates.drop("common_rate", "history"), [factor, "m"], "left")
    common = _log_odds(F.col("common_rate"))
    odds = sum((F.coalesce(_log_odds(F.col(f"{f}_rate")) - common, F.lit(0.0)) for f in FACTORS), common)
    return scored.select("id", "carrier", "station", "std", "hour", F.col("history").alias("history_departures"),
                         *(f"{f}_rate" for f in FACTORS), (1 / (1 + F.exp(-odds))).alias("risk"), "late")
