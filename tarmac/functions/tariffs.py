"""Tariff tiers as data, compiled to native ``CASE WHEN`` expressions.

A tier scheme is a list of ``Tier(above_min, up_to_min, rate, ferry)``: a
value ``x`` falls in a tier when ``above_min < x <= up_to_min`` (a missing
bound is open). A NULL value falls in the lowest, open-below tier. Schemes
can be read from the ``tariff_tiers`` table; the standard schemes are also
declared here so that the column functions work without it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    above_min: int | None
    up_to_min: int | None
    rate: str
    ferry: bool | None = None


# Turn rate billed on early-arrival minutes and on net delay.
TURN_RATE = (
    Tier(None, 60, "0%"),
    Tier(60, 120, "15%"),
    Tier(120, 180, "25%"),
    Tier(180, 240, "50%"),
    Tier(240, None, "100%"),
)

# Tiered surcharge on net departure delay.
TIERED_SURCHARGE = (
    Tier(None, 90, ""),
    Tier(90, 120, "20%"),
    Tier(120, 180, "30%"),
    Tier(180, None, "45%"),
)

# Daytime surcharge on real delay: rate by whether either leg is a ferry.
DAYTIME_SURCHARGE = (
    Tier(None, 180, ""),
    Tier(180, None, "30%", False),
    Tier(180, None, "15%", True),
)

STANDARD_SCHEMES = {
    "turn_rate": TURN_RATE,
    "tiered_surcharge": TIERED_SURCHARGE,
    "daytime_surcharge": DAYTIME_SURCHARGE,
}

# Hours of the actual time (inclusive) in which the daytime surcharge applies.
DAYTIME_HOURS = (7, 21)


def load_schemes(tiers: DataFrame) -> dict[str, tuple[Tier, ...]]:
    """Read tier schemes from a ``tariff_tiers`` table, which is configuration of a few rows."""
    rows = (tiers.select("scheme", "tier_no", "above_min", "up_to_min", "rate", "ferry")
            .dropDuplicates(["scheme", "tier_no"]).collect())
    schemes: dict[str, list[tuple[int, Tier]]] = {}
    for r in rows:
        schemes.setdefault(r["scheme"], []).append(
            (r["tier_no"], Tier(r["above_min"], r["up_to_min"], r["rate"] or "", r["ferry"])))
    return {k: tuple(t for _, t in sorted(v, key=lambda p: p[0])) for k, v in schemes.items()}


def _in_tier(x: Column, tier: Tier) -> Column:
    cond = F.lit(True)
    if tier.above_min is not None:
        cond = cond & (x > F.lit(tier.above_min))
    if tier.up_to_min is not None:
        cond = cond & (x <= F.lit(tier.up_to_min))
    if tier.above_min is None:
        cond = x.isNull() | cond
    return cond


def tier_rate(x: Column, scheme: tuple[Tier, ...]) -> Column:
    """Rate label of the tier that ``x`` falls in (NULL falls in the lowest)."""
    expr = None
    for tier in scheme:
        cond = _in_tier(x, tier)
        expr = F.when(cond, F.lit(tier.rate)) if expr is None else expr.when(cond, F.lit(tier.rate))
    return expr.otherwise(F.lit(None).cast("string"))


def in_daytime(actual: Column, hours: tuple[int, int] = DAYTIME_HOURS) -> Column:
    """True when the hour of the actual time is within ``hours``; false if missing."""
    return F.coalesce(F.hour(actual).between(hours[0], hours[1]), F.lit(False))


def daytime_surcharge(real: Column, actual: Column, type_in: Column, type_out: Column,
                      scheme: tuple[Tier, ...] = DAYTIME_SURCHARGE) -> Column:
    """Ferry or standard surcharge rate for a real delay in the daytime window, else ''."""
    ferry = (F.coalesce(F.upper(type_in) == F.lit("FERRY"), F.lit(False))
             | F.coalesce(F.upper(type_out) == F.lit("FERRY"), F.lit(False)))
    expr = None
    for tier in scheme:
        if tier.ferry is None:
            continue
        cond = _in_tier(real, tier) & real.isNotNull() & in_daytime(actual) & (ferry == F.lit(tier.ferry))
        expr = F.when(cond, F.lit(tier.rate)) if expr is None else expr.when(cond, F.lit(tier.rate))
    base = [t.rate for t in scheme if t.ferry is None]
    default = F.lit(base[0] if base else "")
    return default if expr is None else expr.otherwise(default)
