"""Latest-leg reduction and arrival/departure pairing.

The latest-leg rule keeps, per turnaround id and direction, the row with the
greatest scheduled time (an undated row wins), ties going to the greatest
``flight_no``, then the greatest ``received_at``, then the greatest value of
each remaining column (NULL greatest).

Both steps are written as one aggregation rather than a window plus a join:
``max`` over a struct whose leading fields are the ordering keys. Pairing
conditions each direction inside the same ``groupBy('id')``, which pairs the
two legs without a join and with a single shuffle of the input. Rows are
sorted for it only after that shuffle (see :func:`best_by_id`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.delays import early_minutes

# Leading ordering keys of the latest-leg rule.
ORDER_KEYS = ("std", "flight_no", "received_at")


def ranking_struct(columns: Sequence[str], order_keys: Sequence[str] = ORDER_KEYS) -> Column:
    """Struct that orders rows by the latest-leg rule and carries every column.

    Each column contributes ``(is_null, value)`` so that NULL compares as
    greater than any value; ordering keys come first, the remaining columns
    follow in their given order.
    """
    keys = [c for c in order_keys if c in columns]
    ordered = keys + [c for c in columns if c not in keys]
    fields = []
    for c in ordered:
        fields.append(F.col(c).isNull().alias(f"_null_{c}"))
        fields.append(F.col(c).alias(c))
    return F.struct(*fields)


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes, ``h1`` and ``h2``, that stand for a whole row where distinct rows are told apart."""
    # Hashes skip nulls, so where they are counts too.
    parts = [*map(F.col, columns), *[F.col(c).isNull() for c in columns]]
    return [F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2")]


def best_by_id(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """``df.groupBy(*keys).agg(*aggs)`` for maxima of whole rows, where ``keys`` include ``id``.

    Spark sorts rows by key to find such maxima. Few ids repeat, so doing that before the
    shuffle as well saves nothing, and takes memory for all rows of an input split. Only rows
    without an id, which form one large group, are reduced on both sides of the shuffle.
    """
    known = df.where(F.col("id").isNotNull()).repartition(*keys)
    return known.groupBy(*keys).agg(*aggs).union(df.where(F.col("id").isNull()).groupBy(*keys).agg(*aggs))


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   columns: Sequence[str] | None = None,
                   order_keys: Sequence[str] = ORDER_KEYS) -> DataFrame:
    """One row per ``keys`` group (``id`` and others), chosen by the latest-leg rule (or ``order_keys``)."""
    columns = list(columns or df.columns)
    best = best_by_id(df, keys, [F.max(ranking_struct(columns, order_keys)).alias("_best")])
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in columns])


def latest_leg_per_id(movements: DataFrame) -> DataFrame:
    """Latest arrival and latest departure per id over normalised movements.

    Rows whose direction is neither ``A`` nor ``D`` are left out; NULL ids
    form one group per direction.
    """
    legs = movements.where(F.col("direction").isin("A", "D"))
    return latest_per_key(legs, ["direction", "id"], movements.columns)


def latest_legs_by_id(df: DataFrame, specs: Mapping[str, Column],
                      columns: Sequence[str] | None = None,
                      keys: Sequence[str] = ("id",)) -> DataFrame:
    """Per id, the latest row satisfying each named filter, as struct columns.

    ``specs`` maps an output name to a boolean filter (for example departures
    of one carrier). The result has ``keys`` plus one struct column per spec
    (NULL when no row of the id passes that filter). All specs share one
    aggregation and therefore one shuffle.
    """
    columns = list(columns or df.columns)
    rank = ranking_struct(columns)
    aggs = [F.max(F.when(cond, rank)).alias(name) for name, cond in specs.items()]
    return best_by_id(df, keys, aggs)


def paired(arrival: Column, departure: Column, how: str) -> Column:
    """Row filter for a pairing mode over legs from :func:`latest_legs_by_id`.

    ``inner``: both legs and a non-NULL id. ``from_departure``: every kept
    departure. ``from_arrival``: every kept arrival.
    """
    if how == "inner":
        return arrival.isNotNull() & departure.isNotNull() & F.col("id").isNotNull()
    if how == "from_departure":
        return departure.isNotNull()
    if how == "from_arrival":
        return arrival.isNotNull()
    raise ValueError(f"unknown pairing mode {how!r}")


def partner(leg: Column) -> Column:
    """The opposite leg of a pair, NULL for the NULL-id group (NULL ids never pair)."""
    return F.when(F.col("id").isNotNull(), leg)


# Pair columns and the leg they come from ("a" arrival, "d" departure).
PAIR_COLUMNS = (
    ("id", None), ("transport_in", ("a", "transport")), ("transport_out", ("d", "transport")),
    ("flight_type_in", ("a", "flight_type")), ("flight_type_out", ("d", "flight_type")),
    ("registration", ("d", "registration")), ("model", ("d", "model")),
    ("mtow", ("d", "mtow")), ("stand", ("d", "stand")), ("origin", ("d", "origin")),
    ("destination", ("d", "destination")), ("carrier_in", ("a", "carrier")),
    ("flight_no_in", ("a", "flight_no")), ("sta", ("a", "std")), ("ata", ("a", "atd")),
    ("early_min", None), ("carrier_out", ("d", "carrier")), ("flight_no_out", ("d", "flight_no")),
    ("std", ("d", "std")), ("atd", ("d", "atd")), ("real_delay", ("d", "real_delay")),
    ("delay_code_1", ("d", "delay_code_1")), ("delay_min_1", ("d", "delay_min_1")),
    ("delay_code_2", ("d", "delay_code_2")), ("delay_min_2", ("d", "delay_min_2")),
)


def pair_frame(legs: DataFrame, arrival: str, departure: str, how: str,
               extra: Sequence[str] = ()) -> DataFrame:
    """Turnaround rows from two leg structs, with ``early_min`` derived.

    Output columns follow ``PAIR_COLUMNS``; ``extra`` names further grouping
    columns of ``legs`` to carry along (for example a scope column).
    """
    a, d = F.col(arrival), F.col(departure)
    if how == "from_departure":
        a = partner(a)
    elif how == "from_arrival":
        d = partner(d)
    base = legs.where(paired(F.col(arrival), F.col(departure), how)).select(
        *[F.col(c) for c in extra], F.col("id"), a.alias("a"), d.alias("d"))
    out = []
    for name, src in PAIR_COLUMNS:
        if name == "id":
            out.append(F.col("id"))
        elif name == "early_min":
            out.append(early_minutes(F.col("a.std"), F.col("a.atd")).alias("early_min"))
        else:
            out.append(F.col(f"{src[0]}.{src[1]}").alias(name))
    return base.select(*[F.col(c) for c in extra], *out)


def turnaround_legs(movements: DataFrame) -> DataFrame:
    """Per id, the latest arrival ``a`` and latest departure ``d`` (one shuffle)."""
    d = F.col("direction")
    return latest_legs_by_id(movements, {"a": d == "A", "d": d == "D"}, movements.columns)


def turnaround_pairs(movements: DataFrame) -> DataFrame:
    """Kept arrival paired with kept departure for every non-NULL id having both."""
    return pair_frame(turnaround_legs(movements), "a", "d", "inner")


def departures_with_arrivals(movements: DataFrame) -> DataFrame:
    """Every kept departure (NULL-id group included) with its kept arrival if any."""
    return pair_frame(turnaround_legs(movements), "a", "d", "from_departure")


def arrivals_with_departures(movements: DataFrame) -> DataFrame:
    """Every kept arrival (NULL-id group included) with its kept departure if any."""
    return pair_frame(turnaround_legs(movements), "a", "d", "from_arrival")
