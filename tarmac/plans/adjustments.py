"""What lines received after a month's end have changed in its airline reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import HANDLING_CODES
from tarmac.functions.tariffs import STANDARD_SCHEMES, Tier
from tarmac.operators.legs import latest_legs_by_id
from tarmac.operators.normalize import MASTER_COLUMNS
from tarmac.plans.contracts import STANDARD_CONTRACTS, CarrierContract
from tarmac.plans.reports import build_report, layout_of, leg_specs, report_input
from tarmac.plans.workspace import saved

#: The two looks at a month: as billed at its end, and as known now.
VIEWS = ("billed", "current")
_KEYS = ("month", "id")


def _month_rows(movements: DataFrame) -> DataFrame:
    """Departures with an id by month of one year and the arrivals linked to them; ``billed``: received in time."""
    month = F.trunc("std", "month")
    named = movements.where(F.col("id").isNotNull())
    departures = named.where((F.col("direction") == "D") & F.col("std").isNotNull()).withColumn("month", month)
    arrivals = named.where(F.col("direction") == "A").join(departures.select(*_KEYS).distinct(), "id")
    in_time = F.col("received_at") < F.add_months("month", 1).cast("timestamp_ntz")
    columns = ["month", *MASTER_COLUMNS, in_time.alias("billed"), F.lit(True).alias("current")]
    return departures.select(*columns).unionByName(arrivals.select(*columns))


def _label(contract: CarrierContract) -> Column:
    """What a report row charges, as text; '' if nothing."""
    layout = layout_of(contract)
    if layout in ("daytime", "tiered"):
        return F.col("surcharge")
    if layout == "turn_rate":
        rates = F.concat_ws("/", "turn_rate_in", "turn_rate_out")
        return F.when(rates != "0%/0%", rates).otherwise("")
    return F.when(F.col("flagged"), "YES").otherwise("")


def billing_adjustments(movements: DataFrame, contracts: Sequence[CarrierContract] = STANDARD_CONTRACTS,
                        schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES,
                        codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """(year, month, report, id, billed_label, current_label) where the two labels differ, over all months.

    One aggregation finds the legs that every report needs, both among the
    rows received before the month was over and among all. Both looks then
    go through the same report rules. An id without a report row has label ''.
    """
    codes = tuple(codes)
    # Parsed once: the month's rows read the movements three times, and the reports read those rows again.
    legs_only = saved(movements.where(F.col("id").isNotNull() & F.col("direction").isin("A", "D")), "adjustments-movements")
    rows = saved(report_input(_month_rows(legs_only)), "adjustments-rows")
    paired = [c for c in contracts if c.pairing != "none"]
    specs = {name: cond for c in paired for name, cond in leg_specs(c)}
    both = {f"{view}_{name}": cond & F.col(view) for name, cond in specs.items() for view in VIEWS}
    legs = saved(latest_legs_by_id(rows, both, MASTER_COLUMNS, keys=_KEYS), "adjustments-legs")

    labels = []
    for contract in contracts:
        for view in VIEWS:
            if contract in paired:
                arrival, departure = (name for name, _ in leg_specs(contract))
                # An arrival is only billed in a month that has a departure of its turnaround.
                own = legs.select(*_KEYS, *[F.col(f"{view}_{n}").alias(n) for n in (arrival, departure)]).where(
                    F.col(departure).isNotNull())
                report = build_report(contract, rows, own, schemes=schemes, codes=codes, extra=("month",))
            else:
                report = build_report(contract, rows.where(F.col(view)), schemes=schemes, codes=codes, extra=("month",))
            labels.append(report.select(*_KEYS, F.lit(contract.report).alias("report"), F.lit(view).alias("view"),
                                        _label(contract).alias("label")))
    of = lambda view: F.coalesce(F.max(F.when(F.col("view") == view, F.col("label"))), F.lit("")).alias(f"{view}_label")
    return (reduce(DataFrame.union, labels).groupBy(*_KEYS, "report").agg(*map(of, VIEWS))
            .where("billed_label <> current_label")
            .select(F.year("month").alias("year"), F.month("month").alias("month"), "report", "id", "billed_label", "current_label"))
