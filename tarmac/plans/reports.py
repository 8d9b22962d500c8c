"""Airline reports built from the monthly master table and a contract.

Every pairing report filters its legs by carrier first and then applies the
latest-leg rule, so a turnaround that changes airline between legs is
dropped by inner pairing (both legs filtered) but kept by the one-sided
pairings (only the driving leg filtered). All legs any set of reports needs
are reduced in a single aggregation over the master (see
:func:`report_legs`), so a whole monthly run shuffles the master once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import HANDLING_CODES, real_delay
from tarmac.functions.flags import flag_rate
from tarmac.functions.tariffs import STANDARD_SCHEMES, Tier, daytime_surcharge, tier_rate
from tarmac.functions.text import code_key
from tarmac.functions.times import actual_text, parse_timestamp
from tarmac.operators.departures import delay_metric_columns, with_handling
from tarmac.operators.legs import latest_legs_by_id, pair_frame
from tarmac.operators.month import month_departures, monthly_movements
from tarmac.operators.normalize import MASTER_COLUMNS
from tarmac.plans.contracts import CarrierContract

HEAD = ("id", "transport_in", "transport_out", "flight_type_in", "flight_type_out",
        "registration", "model", "mtow", "stand")
CAUSES = ("delay_code_1", "delay_min_1", "delay_code_2", "delay_min_2")

LAYOUTS = {
    "daytime": HEAD + ("carrier", "origin", "destination", "flight_no_in", "sta", "ata",
                       "flight_no_out", "std", "atd", "real_delay") + CAUSES
    + ("surcharge", "flagged"),
    "turn_rate": HEAD + ("origin", "destination", "carrier_in", "flight_no_in", "sta", "ata",
                         "early_min", "carrier_out", "flight_no_out", "std", "atd", "real_delay",
                         "net_delay") + CAUSES
    + ("turn_rate_in", "turn_rate_out", "info_required", "flag_rate_in", "flag_rate_out",
       "flag_code_1", "flag_code_2"),
    "departures": HEAD + ("carrier", "origin", "destination", "flight_no_in", "sta", "ata",
                          "flight_no_out", "std", "atd", "real_delay") + CAUSES
    + ("net_delay", "flagged"),
    "tiered": HEAD + ("carrier", "origin", "destination", "flight_no_in", "sta", "ata",
                      "flight_no_out", "std", "atd", "real_delay") + CAUSES
    + ("net_delay", "surcharge", "flagged"),
    "arrivals": HEAD + ("carrier", "origin", "destination", "flight_no_in", "sta", "ata",
                        "early_min", "flight_no_out", "std", "atd") + CAUSES + ("flagged",),
    "all_departures": MASTER_COLUMNS + ("flagged",),
}

TURN_RATE_FLAGS = ("flag_rate_in", "flag_rate_out", "flag_code_1", "flag_code_2")


def layout_of(contract: CarrierContract) -> str:
    if contract.kind == "departures" and contract.tier_scheme:
        return "tiered"
    return contract.kind


def flag_columns(contract: CarrierContract) -> tuple[str, ...]:
    """Columns whose truth marks a row as flagged for the run manifest."""
    return TURN_RATE_FLAGS if contract.kind == "turn_rate" else ("flagged",)


# Columns a report needs from the master table.
REQUIRED_COLUMNS = ("id", "direction", "transport", "flight_type", "registration", "model", "mtow",
                    "stand", "carrier", "flight_no", "origin", "destination", "std", "atd",
                    "delay_code_1", "delay_min_1", "delay_code_2", "delay_min_2")


def report_input(master: DataFrame) -> DataFrame:
    """Master rows with carrier and direction read trimmed and upper-cased, and times given as text parsed.

    Raises ``KeyError`` listing the required columns the input lacks.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in master.columns]
    if missing:
        raise KeyError(f"input lacks required columns: {missing}")
    out = master.withColumn("carrier", code_key("carrier")).withColumn("direction", code_key("direction"))
    # One projection for the text, one for the times, so that the text is prepared once.
    texts = [c for c in ("std", "atd") if dict(master.dtypes)[c] == "string"]
    out = out.withColumns({c: actual_text(c) for c in texts}).withColumns({c: parse_timestamp(c) for c in texts})
    for c in MASTER_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("bigint" if c == "real_delay" else "string"))
    if "real_delay" not in master.columns:
        out = out.withColumn("real_delay", real_delay("std", "atd"))
    return out


def _spec_name(direction: str, aliases: tuple[str, ...] | None) -> str:
    return f"leg_{direction}_" + ("any" if aliases is None else "_".join(aliases))


def _spec(direction: str, aliases: tuple[str, ...] | None) -> tuple[str, Column]:
    cond = F.col("direction") == F.lit(direction)
    if aliases is not None:
        cond = cond & F.col("carrier").isin(*aliases)
    return _spec_name(direction, aliases), cond


def leg_specs(contract: CarrierContract) -> tuple[tuple[str, Column], tuple[str, Column]]:
    """(arrival spec, departure spec) that the contract's pairing needs."""
    mine = tuple(contract.aliases)
    if contract.pairing == "inner":
        return _spec("A", mine), _spec("D", mine)
    if contract.pairing == "from_departure":
        return _spec("A", None), _spec("D", mine)
    if contract.pairing == "from_arrival":
        return _spec("A", mine), _spec("D", None)
    raise ValueError(f"contract {contract.report} has no paired legs")


def report_legs(master_in: DataFrame, contracts: Iterable[CarrierContract],
                keys: Sequence[str] = ("id",)) -> DataFrame:
    """One row per id with every leg struct the given contracts need."""
    specs: dict[str, Column] = {}
    for c in contracts:
        if c.pairing == "none":
            continue
        for name, cond in leg_specs(c):
            specs[name] = cond
    if not specs:
        return master_in.select(*keys).distinct()
    columns = [c for c in MASTER_COLUMNS if c in master_in.columns]
    return latest_legs_by_id(master_in, specs, columns, keys=keys)


def build_report(contract: CarrierContract, master_in: DataFrame, legs: DataFrame | None = None,
                 schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES,
                 codes: Iterable[int] = HANDLING_CODES, extra: Sequence[str] = ()) -> DataFrame:
    """Rows of one contract's report (unsorted), with its flag columns.

    ``master_in`` is the output of :func:`report_input`; ``legs`` may be a
    shared :func:`report_legs` frame, otherwise the needed legs are reduced
    here. ``extra`` names grouping columns (such as a scope) to carry along.
    """
    codes = tuple(codes)
    layout = layout_of(contract)
    if contract.kind == "all_departures":
        rows = master_in.where((F.col("direction") == "D")
                               & F.col("carrier").isin(*contract.aliases))
        flagged = F.coalesce(F.col("real_delay") >= F.lit(contract.threshold_min), F.lit(False))
        return rows.select(*extra, *MASTER_COLUMNS, flagged.alias("flagged"))

    if legs is None:
        legs = report_legs(master_in, [contract], keys=(*extra, "id"))
    (arr_name, _), (dep_name, _) = leg_specs(contract)
    # The report names the contract's carrier code, not the legs' spellings.
    p = pair_frame(legs, arr_name, dep_name, contract.pairing, extra=extra).drop(
        "carrier_in", "carrier_out")
    lit_carrier = F.lit(contract.carrier)
    t = F.col

    if layout == "daytime":
        surcharge = daytime_surcharge(t("real_delay"), t("atd"), t("flight_type_in"),
                                      t("flight_type_out"), schemes["daytime_surcharge"])
        p = p.select("*", lit_carrier.alias("carrier"), surcharge.alias("surcharge"))
        p = p.select("*", (t("surcharge") != F.lit("")).alias("flagged"))
    elif layout == "turn_rate":
        rates = schemes["turn_rate"]
        p = with_handling(p, codes).select(
            "*", *delay_metric_columns(codes), lit_carrier.alias("carrier_in"),
            lit_carrier.alias("carrier_out"), tier_rate(t("early_min"), rates).alias("turn_rate_in"))
        p = p.select("*", tier_rate(t("net_delay"), rates).alias("turn_rate_out"),
                     flag_rate(t("turn_rate_in")).alias("flag_rate_in"))
        p = p.select("*", flag_rate(t("turn_rate_out")).alias("flag_rate_out"))
    elif layout in ("departures", "tiered"):
        p = with_handling(p, codes).select("*", delay_metric_columns(codes)[0],
                                           lit_carrier.alias("carrier"))
        if layout == "tiered":
            surcharge = tier_rate(t("net_delay"), schemes[contract.tier_scheme])
            p = p.select("*", surcharge.alias("surcharge"))
            p = p.select("*", F.coalesce(t("surcharge") != F.lit(""), F.lit(False)).alias("flagged"))
        else:
            p = p.select("*", F.coalesce(t("net_delay") >= F.lit(contract.threshold_min),
                                         F.lit(False)).alias("flagged"))
    elif layout == "arrivals":
        p = p.select("*", lit_carrier.alias("carrier"),
                     F.coalesce(t("early_min") >= F.lit(contract.threshold_min), F.lit(False)).alias("flagged"))
    return p.select(*extra, *LAYOUTS[layout])


def report_order(contract: CarrierContract) -> list[Column]:
    """Ascending by the contract's schedule column, NULL last, then by id."""
    return [F.col(contract.order_by).asc_nulls_last(), F.col("id").asc_nulls_last()]


def sorted_report(contract: CarrierContract, master: DataFrame, **kw) -> DataFrame:
    """One contract's report from a master table, in presentation order."""
    return build_report(contract, report_input(master), **kw).orderBy(*report_order(contract))


def report_master(movements: DataFrame, contract: CarrierContract, month: int) -> DataFrame:
    """The part of the month's master table that one contract's report can use.

    Inner, departure-driven and unpaired reports only ever use the carrier's
    departures of the month and the arrivals linked to them, so the carrier
    filter is applied before the arrival lookup. Arrival-driven reports use the
    carrier's arrivals, and departures of the month, by any carrier, that have one of them.
    """
    if contract.pairing == "from_arrival":
        mine = movements.where((F.col("direction") == "A") & code_key("carrier").isin(*contract.aliases))
        departures = month_departures(movements, month).join(mine.select("id").distinct(), "id", "left_semi")
        return monthly_movements(mine.unionByName(departures), month)
    mine = movements.where(code_key("carrier").isin(*contract.aliases)
                           | (F.col("direction") == F.lit("A")))
    return monthly_movements(mine, month)
