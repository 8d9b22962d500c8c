"""Data-quality checks on the movement log: quarantine lists and anomaly counts.

Each check is a filter or a small aggregation over the raw or normalised log,
so it runs as one scan (plus one shuffle for the grouped checks, with partial
aggregation before it).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import HANDLING_CODES, declared_minutes, number
from tarmac.functions.text import (
    FLIGHT_TYPE_MAP,
    TRANSPORT_MAP,
    code_key,
    is_listed,
    missing_to_null,
    normalize_direction,
    normalize_flight_type,
    normalize_transport,
)
from tarmac.functions.times import actual_text, parse_timestamp, scheduled_text
from tarmac.operators.departures import with_delay_metrics
from tarmac.operators.legs import latest_leg_per_id, row_hashes
from tarmac.plans.contracts import CarrierContract
from tarmac.sources.tables import MOVEMENT_LOG_COLUMNS


def _present(c: Column | str) -> Column:
    return missing_to_null(c).isNotNull()


def unparsable_times(log: DataFrame) -> DataFrame:
    """Rows whose scheduled or actual time text is present but unreadable."""
    prepared = log.select(
        "id", "direction", "station", "sched_date", "sched_time", "atd",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        scheduled_text("sched_date", "sched_time").alias("_std_text"),
        actual_text("atd").alias("_atd_text"))
    parsed = prepared.select(
        "*", parse_timestamp("_std_text").alias("_std"), parse_timestamp("_atd_text").alias("_atd"))
    bad_std = _present("sched_date") & _present("sched_time") & F.col("_std").isNull()
    bad_atd = _present("atd") & F.col("_atd").isNull()
    return (parsed.select("*", bad_std.alias("bad_std"), bad_atd.alias("bad_atd"))
            .where(F.col("bad_std") | F.col("bad_atd"))
            .select("id", "direction", "station", "sched_date", "sched_time", "atd",
                    "bad_std", "bad_atd", "received_at"))


def _integer_code(c: Column) -> Column:
    """True when the code is a number with an integer value 0–99."""
    v = number(c)
    return F.coalesce((v == F.floor(v)) & (v >= 0) & (v <= 99), F.lit(False))


def invalid_delay_fields(movements: DataFrame) -> DataFrame:
    """One row per malformed delay-cause field of a departure (repeats kept)."""
    deps = movements.where(F.col("direction") == "D")
    problems = []
    for i in (1, 2):
        code, mins = F.col(f"delay_code_{i}"), F.col(f"delay_min_{i}")
        problems += [
            F.when(code.isNotNull() & ~_integer_code(code),
                   F.struct(F.lit(f"bad_code_{i}").alias("problem"), code.alias("value"))),
            F.when(mins.isNotNull() & ~F.coalesce(number(mins) >= 0, F.lit(False)),
                   F.struct(F.lit(f"bad_minutes_{i}").alias("problem"), mins.alias("value"))),
            F.when(mins.isNotNull() & code.isNull(),
                   F.struct(F.lit(f"minutes_without_code_{i}").alias("problem"), mins.alias("value"))),
        ]
    return (deps.select("id", "station", "received_at",
                        F.explode(F.filter(F.array(*problems), lambda p: p.isNotNull())).alias("p"))
            .select("id", "station", "received_at", "p.problem", "p.value"))


def direction_anomalies(log: DataFrame) -> DataFrame:
    """Rows whose direction is neither A nor D after normalisation, by station and spelling."""
    norm = normalize_direction(missing_to_null("direction"))
    return (log.where(~F.coalesce(norm.isin("A", "D"), F.lit(False)))
            .groupBy("station", F.col("direction").alias("raw_direction"))
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Sets of rows identical in every column (NULL equal to NULL), with their size."""
    cols = list(MOVEMENT_LOG_COLUMNS)
    # Few rows repeat, so counting them before the shuffle as well would only fill memory and spill.
    return (log.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
            .select(*cols, "copies"))


def multi_leg_ids(movements: DataFrame) -> DataFrame:
    """(id, direction) with two or more distinct rows, such as re-timed or re-sent legs."""
    # Hashes of the rows take a fraction of the memory that whole rows do.
    legs = (movements.where(F.col("direction").isin("A", "D") & F.col("id").isNotNull())
            .select("id", "direction", "std", *row_hashes(movements.columns)).distinct())
    return (legs.groupBy("id", "direction")
            .agg(F.count(F.lit(1)).alias("legs"), F.min("std").alias("first_std"),
                 F.max("std").alias("last_std"),
                 F.max(F.col("std").isNull()).alias("undated"))
            .where(F.col("legs") >= 2))


def late_received_rows(movements: DataFrame) -> DataFrame:
    """Rows received more than 24 hours after their event (actual, else scheduled time)."""
    event = F.coalesce("atd", "std")
    hours = ((F.col("received_at") - F.col("event_time")).cast("decimal(20,6)") / 3600).cast("double")
    return (movements.select("id", "direction", "station", event.alias("event_time"), "received_at")
            .where(F.col("event_time").isNotNull())
            .withColumn("lateness_hours", hours)
            .where(F.col("lateness_hours") > 24))


def vocabulary_audit(log: DataFrame) -> DataFrame:
    """How every raw traffic-category and service-type spelling maps, with row counts."""
    def one(field: str, normalize, mapping) -> DataFrame:
        counts = log.groupBy(F.col(field).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        raw = F.col("raw_value")
        return counts.select(
            F.lit(field).alias("field"), raw,
            normalize(missing_to_null(raw)).alias("normalized"),
            (is_listed(missing_to_null(raw), mapping)).alias("mapped"), "rows")
    return (one("transport", normalize_transport, TRANSPORT_MAP)
            .unionByName(one("flight_type", normalize_flight_type, FLIGHT_TYPE_MAP)))


def carrier_code_variants(log: DataFrame, contracts: Iterable[CarrierContract]) -> DataFrame:
    """Every raw carrier spelling with its normalised code, canonical airline and row count."""
    aliases = {}
    for c in contracts:
        for a in c.aliases:
            aliases.setdefault(a, c.carrier)
    counts = log.groupBy(F.col("carrier").alias("raw_carrier")).agg(F.count(F.lit(1)).alias("rows"))
    norm = code_key(missing_to_null("raw_carrier"))
    canon = (F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv]),
                                         F.col("normalized")), F.col("normalized"))
             if aliases else F.col("normalized"))
    return (counts.select("raw_carrier", norm.alias("normalized"), "rows")
            .select("raw_carrier", "normalized", canon.alias("canonical"), "rows"))


def orphan_legs(movements: DataFrame, direction: str) -> DataFrame:
    """Kept legs of one direction whose id has no opposite leg anywhere in the log."""
    other = "A" if direction == "D" else "D"
    kept = latest_leg_per_id(movements).where(
        (F.col("direction") == direction) & F.col("id").isNotNull())
    # Distinct first: a partial aggregate collapses repeated ids before the shuffle.
    opposite = (movements.where((F.col("direction") == other) & F.col("id").isNotNull())
                .select("id").distinct())
    return kept.join(opposite, "id", "left_anti").select("id", "carrier", "station", "std")


def carrier_switch_turnarounds(pairs: DataFrame) -> DataFrame:
    """Pairs whose arrival and departure carry different airline codes (NULL-safe)."""
    return (pairs.where(~F.col("carrier_in").eqNullSafe(F.col("carrier_out")))
            .select("id", "carrier_in", "carrier_out", "sta", "std"))


def _ym(c: str) -> Column:
    return (F.year(c) * 100 + F.month(c)).cast("int")


def cross_month_turnarounds(pairs: DataFrame) -> DataFrame:
    """Pairs whose arrival and departure fall in different calendar months."""
    return (pairs.where(F.col("sta").isNotNull() & F.col("std").isNotNull())
            .select("id", "carrier_out", "sta", "std", _ym("sta").alias("arrival_ym"),
                    _ym("std").alias("departure_ym"))
            .where(F.col("arrival_ym") != F.col("departure_ym")))


def arrival_after_departure(pairs: DataFrame) -> DataFrame:
    """Pairs whose scheduled arrival is later than their scheduled departure."""
    gap = ((F.col("sta") - F.col("std")).cast("decimal(20,6)") / 60).cast("double")
    return (pairs.where(F.col("sta").isNotNull() & F.col("std").isNotNull()
                        & (F.col("sta") > F.col("std")))
            .select("id", "carrier_out", "sta", "std", gap.alias("gap_min")))


def delay_reconciliation(delays: DataFrame) -> DataFrame:
    """Departures whose declared cause minutes do not add up to the real delay."""
    declared = declared_minutes("delay_min_1", "delay_min_2")
    return (delays.where(F.col("info_required") == "YES")
            .select("id", "carrier", "station", "std", "real_delay",
                    declared.alias("declared_minutes"),
                    (F.col("real_delay") - declared).alias("gap"),
                    "delay_code_1", "delay_min_1", "delay_code_2", "delay_min_2"))


def handling_code_flags(movements: DataFrame, codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """Departures naming a handling code, and the minutes those causes claim, per station and carrier."""
    deps = with_delay_metrics(movements.where(F.col("direction") == "D"), codes, keep_handling=True)
    return (deps.groupBy("station", "carrier").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("flag_code_1") | F.col("flag_code_2")).alias("flagged"),
        F.sum(F.col("h1") + F.col("h2")).cast("double").alias("handling_minutes"),
        F.coalesce(F.sum("real_delay"), F.lit(0)).cast("long").alias("real_minutes")))
