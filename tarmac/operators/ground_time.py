"""Aircraft on the ground: stays, occupancy, overlaps, lost pairs and handling claims."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.delays import HANDLING_CODES
from tarmac.functions.times import seconds_between
from tarmac.operators.departures import with_handling
from tarmac.operators.legs import turnaround_legs

def _latest_first(time: str) -> Column:
    """Sorts times from the latest to the earliest."""
    return -seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), time)


def stays(movements: DataFrame) -> DataFrame:
    """(id, registration, station, ata, atd) of turnarounds that arrived before they left; the departure names the rest."""
    legs = turnaround_legs(movements).where(F.col("id").isNotNull())
    return (legs.select("id", "d.registration", "d.station", F.col("a.atd").alias("ata"), "d.atd")
            .where(F.col("ata") < F.col("atd")))


def occupancy_peaks(movements: DataFrame) -> DataFrame:
    """Per station and day of arrival: arrivals, most aircraft on the ground at one of them, and when first.

    Arrivals and departures become changes of a running count. The count at the
    start of a day comes from the stations' daily totals, so that each day is
    summed on its own and no station is gathered in one task.
    """
    ground = stays(movements)
    change = lambda time, by, arrived: ground.select("station", F.col(time).alias("at"), F.lit(by).alias("by"), F.lit(arrived).alias("arrived"))
    moments = (change("ata", 1, 1).union(change("atd", -1, 0)).groupBy("station", "at")
               .agg(F.sum("by").alias("by"), F.sum("arrived").alias("arrived"))
               .withColumn("day", F.col("at").cast("date")))
    days = moments.groupBy("station", "day").agg(F.sum("by").alias("total"))
    earlier = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("station", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    so_far = Window.partitionBy("station", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (moments.withColumn("there", F.sum("by").over(so_far)).where("arrived > 0")
               .join(starts, ["station", "day"]).withColumn("there", F.col("there") + F.col("start")))
    best = F.min(F.struct((-F.col("there")).alias("least"), "at"))
    return (counted.groupBy("station", "day").agg(F.sum("arrived").alias("arrivals"), best.alias("best"))
            .select("station", "day", "arrivals", (-F.col("best.least")).alias("peak"), F.col("best.at").alias("peak_at")))


def overlapping_stays(movements: DataFrame) -> DataFrame:
    """Stays that begin while the same aircraft is logged on the ground, with the earlier stay that ends last."""
    before = Window.partitionBy("registration").orderBy("ata", "id").rowsBetween(Window.unboundedPreceding, -1)
    longest = F.min(F.struct(_latest_first("atd").alias("end"), "id", "station", "ata", "atd")).over(before)
    return (stays(movements).where(F.col("registration").isNotNull()).withColumn("other", longest)
            .where(F.col("ata") < F.col("other.atd"))
            .select("id", "registration", "station", "ata", "atd",
                    *[F.col(f"other.{c}").alias(f"other_{c}") for c in ("id", "station", "ata", "atd")]))


def lost_turnarounds(movements: DataFrame, longest_hours: int = 24) -> DataFrame:
    """Stray arrivals that the same aircraft's next stray leg, a departure, follows within ``longest_hours``.

    Strays are kept legs whose id has no leg of the other direction, and legs
    without an id. A line that comes again, equal in every column, is one leg.
    """
    wanted = ("direction", "station", "registration", "id", "carrier", "flight_no", "std")
    legs = turnaround_legs(movements).where("id is not null and (a is null or d is null)")
    single = legs.select(F.coalesce("a", "d").alias("leg")).select(*[F.col(f"leg.{c}").alias(c) for c in wanted])
    unnamed = movements.where(F.col("id").isNull() & F.col("direction").isin("A", "D")).distinct().select(*wanted)
    strays = single.union(unnamed).where("registration is not null and std is not null")
    order = Window.partitionBy("station", "registration").orderBy("std", "direction", "flight_no", "id", "carrier")
    names = ("direction", "id", "carrier", "flight_no", "std")
    following = strays.withColumn("next", F.lead(F.struct(*names)).over(order))
    close = seconds_between("std", "next.std") <= longest_hours * 3600
    return (following.where((F.col("direction") == "A") & (F.col("next.direction") == "D") & close)
            .select("station", "registration", F.col("id").alias("id_in"), F.col("next.id").alias("id_out"),
                    F.col("carrier").alias("carrier_in"), F.col("next.carrier").alias("carrier_out"),
                    F.col("flight_no").alias("flight_no_in"), F.col("next.flight_no").alias("flight_no_out"),
                    F.col("std").alias("sta"), F.col("next.std").alias("std")))


def disputed_claims(pairs: DataFrame, codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """Pairs whose delay causes claim more handling minutes than the aircraft overstayed its planned ground time."""
    timed = pairs.where("sta is not null and ata is not null and std is not null and atd is not null")
    longer = (seconds_between("ata", "atd") - seconds_between("sta", "std")).cast("double") / 60
    rows = with_handling(timed, codes).withColumns({
        "claimed": F.col("h1") + F.col("h2"), "overrun": F.greatest(F.bround(longer, 0), F.lit(0.0)).cast("long")})
    return rows.where("claimed > overrun").select(
        "id", "carrier_out", "sta", "ata", "std", "atd", "real_delay", "delay_code_1", "delay_min_1", "delay_code_2",
        "delay_min_2", "claimed", "overrun", (F.col("claimed") - F.col("overrun")).alias("disputed"))
