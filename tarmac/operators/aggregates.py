"""Punctuality and billing analytics over kept departures and turnarounds.

All are grouped aggregations that Spark runs with a partial aggregate before
the shuffle, so a hot group (one carrier holding a large share of the log)
reaches the final aggregate as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.delays import HANDLING_CODES, is_handling_code, number
from tarmac.functions.tariffs import STANDARD_SCHEMES, Tier, daytime_surcharge, tier_rate
from tarmac.functions.text import strip_unicode
from tarmac.operators.departures import with_delay_metrics
from tarmac.operators.legs import row_hashes


def _ym_keys(c: str = "std"):
    return [F.year(c).cast("int").alias("year"), F.month(c).cast("int").alias("month")]


def carrier_punctuality_monthly(billing: DataFrame) -> DataFrame:
    """Departures, delayed shares, average and maximum real delay per carrier and month."""
    deps = billing.where(F.col("std").isNotNull())
    with_atd = F.col("atd").isNotNull()
    return deps.groupBy("carrier", *_ym_keys()).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(with_atd).alias("with_actual"),
        F.count_if(F.col("real_delay").isNotNull()).alias("delayed"),
        F.count_if(F.col("real_delay") >= 15).alias("delayed_15"),
        F.count_if(F.col("real_delay") >= 60).alias("delayed_60"),
        F.avg(F.when(with_atd, F.coalesce("real_delay", F.lit(0)))).alias("avg_delay"),
        F.max("real_delay").alias("max_delay"))


def delay_minutes_by_code(billing: DataFrame, codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """Declared cause minutes per carrier and code, with whether the code is a handling code."""
    codes = tuple(codes)
    causes = F.array(
        F.struct(F.col("delay_code_1").alias("code"), F.col("delay_min_1").alias("mins")),
        F.struct(F.col("delay_code_2").alias("code"), F.col("delay_min_2").alias("mins")))
    exploded = (billing.select("carrier", F.explode(causes).alias("c"))
                .where(F.col("c.code").isNotNull())
                .select("carrier", strip_unicode(F.col("c.code")).alias("raw_code"),
                        F.col("c.code").alias("code_text"), F.col("c.mins").alias("mins")))
    return (exploded.groupBy("carrier", F.col("raw_code").alias("code")).agg(
        F.count(F.lit(1)).alias("causes"),
        F.sum(F.coalesce(number("mins"), F.lit(0.0))).cast("double").alias("minutes"),
        F.max(is_handling_code("code_text", codes)).alias("handling")))


def handling_minutes_by_station(billing: DataFrame) -> DataFrame:
    """Real, handling and net delay minutes per station and month."""
    deps = billing.where(F.col("std").isNotNull())
    return deps.groupBy("station", *_ym_keys()).agg(
        F.count(F.lit(1)).alias("departures"),
        F.coalesce(F.sum("real_delay"), F.lit(0)).cast("long").alias("real_minutes"),
        F.sum(F.col("h1") + F.col("h2")).cast("double").alias("handling_minutes"),
        F.sum("net_delay").cast("long").alias("net_minutes"))


def ground_time_by_model(pairs: DataFrame) -> DataFrame:
    """Scheduled ground time between arrival and departure per aircraft model."""
    ground = ((F.col("std") - F.col("sta")).cast("decimal(20,6)") / 60).cast("double")
    rows = (pairs.where(F.col("sta").isNotNull() & F.col("std").isNotNull()
                        & (F.col("std") >= F.col("sta")))
            .select("model", ground.alias("g")))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("turnarounds"), F.avg("g").alias("avg_ground_min"),
        F.min("g").alias("min_ground_min"), F.max("g").alias("max_ground_min"))


def early_arrival_histogram(arrivals: DataFrame, width: int = 15, cap: int = 240) -> DataFrame:
    """Early-arrival minutes per arriving carrier in ``width``-minute bins, capped at ``cap``."""
    bin_from = F.least(F.floor(F.col("early_min") / width) * width, F.lit(cap)).cast("long")
    return (arrivals.where(F.col("early_min").isNotNull())
            .groupBy("carrier_in", bin_from.alias("bin_from"))
            .agg(F.count(F.lit(1)).alias("arrivals")))


def hourly_delay_profile(billing: DataFrame) -> DataFrame:
    """Departures, delayed departures and mean net delay per station and scheduled hour."""
    deps = billing.where(F.col("std").isNotNull())
    return deps.groupBy("station", F.hour("std").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(F.col("atd").isNotNull()).alias("with_actual"),
        F.count_if(F.col("real_delay") >= 15).alias("delayed_15"),
        F.avg("net_delay").alias("avg_net_delay"))


def stand_delay_profile(billing: DataFrame) -> DataFrame:
    """Net departure delay per station and parking stand."""
    return billing.groupBy("station", "stand").agg(
        F.count(F.lit(1)).alias("departures"), F.avg("net_delay").alias("avg_net_delay"),
        F.max("net_delay").alias("max_net_delay"),
        F.count_if(F.col("net_delay") >= 60).alias("over_60"))


def route_delay_ranking(billing: DataFrame) -> DataFrame:
    """Net departure delay per station and destination."""
    return billing.groupBy("station", "destination").agg(
        F.count(F.lit(1)).alias("departures"), F.avg("net_delay").alias("avg_net_delay"),
        F.count_if(F.col("net_delay") >= 60).alias("delayed_60"))


def reconciliation_rate_by_carrier(billing: DataFrame) -> DataFrame:
    """Share of delayed departures whose declared cause minutes miss the real delay."""
    delayed = billing.where(F.col("real_delay").isNotNull())
    return (delayed.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("delayed"),
        F.count_if(F.col("info_required") == "YES").alias("mismatched"))
        .withColumn("share", F.col("mismatched") / F.col("delayed")))


def year_over_year_delay(billing: DataFrame) -> DataFrame:
    """Average real delay per carrier and month against the same month a year earlier."""
    deps = billing.where(F.col("std").isNotNull() & F.col("atd").isNotNull())
    monthly = deps.groupBy("carrier", *_ym_keys()).agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg(F.coalesce("real_delay", F.lit(0))).alias("avg_delay"))
    prev = monthly.select(F.col("carrier").alias("p_carrier"), (F.col("year") + 1).alias("p_year"),
                          F.col("month").alias("p_month"), F.col("avg_delay").alias("prev_avg_delay"))
    cond = (F.col("carrier").eqNullSafe(F.col("p_carrier")) & (F.col("year") == F.col("p_year"))
            & (F.col("month") == F.col("p_month")))
    return (monthly.join(prev, cond, "left")
            .select("carrier", "year", "month", "departures", "avg_delay", "prev_avg_delay"))


def top_delayed_turnarounds(pairs: DataFrame, codes: Iterable[int] = HANDLING_CODES,
                            k: int = 10) -> DataFrame:
    """The ``k`` turnarounds with the greatest net delay per departing carrier.

    Spark applies the rank limit per task before the shuffle (window group
    limit), so each carrier's candidates are cut to ``k`` per task first.
    """
    rows = with_delay_metrics(pairs.where(F.col("carrier_out").isNotNull()), codes)
    w = Window.partitionBy("carrier_out").orderBy(
        F.col("net_delay").desc(), F.col("real_delay").desc_nulls_last(), F.col("id").asc())
    return (rows.select("carrier_out", "id", "net_delay", "real_delay", "std",
                        F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("carrier_out", F.col("rank").cast("int"), "id", "net_delay", "real_delay", "std"))


def approx_delay_quantiles(billing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of real delay per carrier."""
    rows = billing.where(F.col("real_delay").isNotNull())
    q = F.percentile_approx("real_delay", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("carrier").agg(F.count(F.lit(1)).alias("departures"), q.alias("q"))
            .select("carrier", "departures", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))


def approx_distinct_aircraft(billing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct registrations per carrier and month (HyperLogLog++)."""
    deps = billing.where(F.col("std").isNotNull())
    return deps.groupBy("carrier", *_ym_keys()).agg(
        F.count(F.lit(1)).alias("departures"),
        F.approx_count_distinct("registration", rsd).cast("long").alias("aircraft"))


def station_monthly_overview(movements: DataFrame, stations: DataFrame) -> DataFrame:
    """Arrivals, departures and distinct aircraft per station and month, with station details."""
    # Hashes of the rows take a fraction of the memory that whole rows do.
    legs = (movements.where(F.col("direction").isin("A", "D") & F.col("std").isNotNull())
            .select("station", "std", "direction", "registration", *row_hashes(movements.columns)).distinct())
    counts = legs.groupBy("station", *_ym_keys()).agg(
        F.count_if(F.col("direction") == "A").alias("arrivals"),
        F.count_if(F.col("direction") == "D").alias("departures"),
        F.count_distinct("registration").alias("aircraft"))
    # The stations table is configuration: broadcast once its size is checked.
    details = stations.select("station", "city", "country")
    return (counts.join(details, "station", "inner")
            .select("station", "city", "country", "year", "month", "arrivals", "departures",
                    F.col("aircraft").cast("long")))


def turn_rates_all(pairs: DataFrame, codes: Iterable[int] = HANDLING_CODES,
                   schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES) -> DataFrame:
    """Turnarounds per carrier and (inbound, outbound) turn-rate pair."""
    rows = with_delay_metrics(pairs, codes)
    rates = schemes["turn_rate"]
    return (rows.groupBy("carrier_out", tier_rate(F.col("early_min"), rates).alias("rate_in"),
                         tier_rate(F.col("net_delay"), rates).alias("rate_out"))
            .agg(F.count(F.lit(1)).alias("turnarounds")))


def tiered_surcharge_all(departures: DataFrame, codes: Iterable[int] = HANDLING_CODES,
                         schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES) -> DataFrame:
    """Departures and net minutes per carrier, month and tiered-surcharge label."""
    rows = with_delay_metrics(departures, codes)
    label = tier_rate(F.col("net_delay"), schemes["tiered_surcharge"])
    return (rows.groupBy("carrier_out", *_ym_keys(), label.alias("surcharge"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.sum("net_delay").cast("long").alias("net_minutes")))


def daytime_surcharge_all(pairs: DataFrame,
                          schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES) -> DataFrame:
    """Turnarounds and real minutes per carrier and daytime-surcharge label."""
    label = daytime_surcharge(F.col("real_delay"), F.col("atd"), F.col("flight_type_in"),
                              F.col("flight_type_out"), schemes["daytime_surcharge"])
    return (pairs.groupBy("carrier_out", label.alias("surcharge"))
            .agg(F.count(F.lit(1)).alias("turnarounds"),
                 F.coalesce(F.sum("real_delay"), F.lit(0)).cast("long").alias("real_minutes")))


# Report rate columns counted by the monthly billing summary.
SUMMARY_MEASURES = {
    "daytime": ("surcharge",),
    "tiered": ("surcharge",),
    "turn_rate": ("turn_rate_in", "turn_rate_out"),
}


# Reports counted by the monthly billing summary, by output name and query name.
SUMMARY_REPORTS = {
    "Delays_DELTA": "report_delta",
    "Delays_ARKIA": "report_arkia",
    "Delays_UNITED": "report_united",
}


def surcharge_totals_monthly(movements: DataFrame, contracts, schemes, codes,
                             reports=SUMMARY_REPORTS, months=range(1, 13)) -> DataFrame:
    """Rows per (month, report, measure, rate label) for the surcharge and turn-rate reports.

    All months are computed together, tagged by month. The movements are parsed
    once and the legs that the reports need are reduced once per (month, id);
    both are kept as files, as later steps read them several times.
    """
    from tarmac.operators.month import scoped_master
    from tarmac.plans.reports import build_report, layout_of, report_input, report_legs
    from tarmac.plans.workspace import saved

    chosen = [c for c in contracts if c.report in reports]
    legs_only = saved(movements.where(F.col("direction").isin("A", "D")), "totals-movements")
    master_in = report_input(scoped_master(legs_only, list(months), "month"))
    legs = saved(report_legs(master_in, chosen, keys=("_scope", "id")), "totals-legs")
    parts = None
    for c in chosen:
        rows = build_report(c, master_in, legs, schemes=schemes, codes=codes, extra=("_scope",))
        # All of a report's rate columns come from one pass over its rows.
        rates = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("rate")) for m in SUMMARY_MEASURES[layout_of(c)]])
        part = rows.select(F.col("_scope").cast("int").alias("month"), F.lit(reports[c.report]).alias("report"),
                           F.inline(rates))
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy("month", "report", "measure", "rate").agg(F.count(F.lit(1)).alias("rows"))


def carrier_delay_attribution(billing: DataFrame) -> DataFrame:
    """Split delayed departures' real minutes by who declared them, per carrier and month.

    Over billing departures with a real delay: ``handling_minutes`` are
    claimed by handling causes, ``other_declared_minutes`` by the other
    declared causes and ``undeclared_minutes`` by none. The three add up to the
    real minutes: where causes claim more than a departure's delay, their
    claims are scaled down to it, and negative claims count as none.
    ``handling_share`` is handling minutes over real minutes (NULL when real
    minutes are 0).
    """
    declared = F.coalesce(number("delay_min_1"), F.lit(0.0)) + F.coalesce(number("delay_min_2"), F.lit(0.0))
    handling = F.greatest(F.col("h1") + F.col("h2"), F.lit(0.0)).cast("double")
    rows = (billing.where(F.col("real_delay").isNotNull() & F.col("std").isNotNull())
            .select("carrier", *_ym_keys(), "real_delay", handling.alias("h"), declared.alias("declared"))
            .withColumn("other", F.greatest(F.col("declared") - F.col("h"), F.lit(0.0)))
            .withColumn("scale", F.coalesce(F.least(F.lit(1.0), F.try_divide("real_delay", F.col("h") + F.col("other"))),
                                            F.lit(1.0))))
    out = rows.groupBy("carrier", "year", "month").agg(
        F.count(F.lit(1)).alias("departures"),
        F.sum("real_delay").cast("long").alias("real_minutes"),
        F.sum(F.col("h") * F.col("scale")).alias("handling_minutes"),
        F.sum(F.col("other") * F.col("scale")).alias("other_declared_minutes"),
        F.sum(F.col("real_delay") - (F.col("h") + F.col("other")) * F.col("scale")).alias("undeclared_minutes"))
    # A group whose delays all round to 0 minutes has no share (NULL).
    return out.withColumn("handling_share", F.try_divide(F.col("handling_minutes"), F.col("real_minutes")))
