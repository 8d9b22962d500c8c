"""Airline billing contracts as data.

Each standard monthly report is one ``CarrierContract``: which carrier (and
spellings) it bills, how its legs are paired, which measure is compared with
which threshold or tier scheme, and how rows are ordered. The same contracts
can be read from a ``carrier_rules`` table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tarmac.sources.tables import collect_rule_rows


@dataclass(frozen=True)
class CarrierContract:
    report: str
    carrier: str
    aliases: tuple[str, ...]
    pairing: str  # none, inner, from_departure, from_arrival
    measure: str
    threshold_min: int | None
    tier_scheme: str | None
    order_by: str
    run_order: int

    @property
    def kind(self) -> str:
        """Report layout: all_departures, daytime, turn_rate, departures, arrivals."""
        if self.pairing == "none":
            return "all_departures"
        if self.pairing == "inner":
            return "turn_rate" if self.tier_scheme == "turn_rate" else "daytime"
        if self.pairing == "from_departure":
            return "departures"
        if self.pairing == "from_arrival":
            return "arrivals"
        raise ValueError(f"unknown pairing {self.pairing!r}")


# The nine standard monthly reports, in run order.
STANDARD_CONTRACTS = (
    CarrierContract("Delays_DELTA", "DL", ("DL",), "inner", "real_delay", 180,
                    "daytime_surcharge", "std", 2),
    CarrierContract("Delays_ETHIAD", "EY", ("EY", "ETIHAD", "ETHIAD"), "none", "real_delay", 60,
                    None, "std", 3),
    CarrierContract("Delays_UNITED", "UA", ("UA",), "inner", "early_min,net_delay", None,
                    "turn_rate", "std", 4),
    CarrierContract("Delays_ARKIA", "IZ", ("IZ",), "from_departure", "net_delay", None,
                    "tiered_surcharge", "std", 5),
    CarrierContract("Delays_SICHUAN", "3U", ("3U",), "from_departure", "net_delay", 60,
                    None, "std", 6),
    CarrierContract("Delays_CHINA_SOUTHERN", "CZ", ("CZ",), "from_departure", "net_delay", 120,
                    None, "std", 7),
    CarrierContract("Delays_CHINA_EASTERN", "MU", ("MU",), "from_departure", "net_delay", 120,
                    None, "std", 8),
    CarrierContract("Advance_AEROLINAS_ARGENTINAS", "AR", ("AR",), "from_arrival", "early_min",
                    120, None, "sta", 9),
    CarrierContract("Advance_CHINA_AIRLINES", "CI", ("CI",), "from_arrival", "early_min", 60,
                    None, "sta", 10),
)

MASTER_OUTPUT = "output"


def contract_by_report(report: str, contracts=STANDARD_CONTRACTS) -> CarrierContract:
    for c in contracts:
        if c.report == report:
            return c
    raise KeyError(report)


def late_departures_contract(carrier: str, minutes: int, report: str | None = None) -> CarrierContract:
    """Contract of a generic late-departure report on net delay."""
    code = carrier.strip().upper()
    return CarrierContract(report or f"Delays_{code}_{minutes}", code, (code,), "from_departure",
                           "net_delay", minutes, None, "std", 0)


def early_arrivals_contract(carrier: str, minutes: int, report: str | None = None) -> CarrierContract:
    """Contract of a generic early-arrival report."""
    code = carrier.strip().upper()
    return CarrierContract(report or f"Early_{code}_{minutes}", code, (code,), "from_arrival",
                           "early_min", minutes, None, "sta", 0)


def load_contracts(carrier_rules: DataFrame) -> tuple[CarrierContract, ...]:
    """Contracts from a ``carrier_rules`` table, in run order (size-checked)."""
    rows = collect_rule_rows(carrier_rules)
    out = []
    for r in rows:
        out.append(CarrierContract(
            r["report"], r["carrier"].strip().upper(),
            tuple(a.strip().upper() for a in r["aliases"]), r["pairing"], r["measure"],
            r["threshold_min"], r["tier_scheme"], r["order_by"], r["run_order"]))
    return tuple(sorted(out, key=lambda c: (c.run_order, c.report)))
