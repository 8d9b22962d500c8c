"""Delay metrics: real delay, early arrival, handling minutes and net delay.

All rounding is half-to-even (``bround``), so 90 and 150 seconds both give
2 minutes. Numbers in the delay-cause fields are read strictly: Spark's own
cast accepts text such as ``12D`` or ``NaN``, so a regular expression decides
what counts as a number first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.times import minutes_between, seconds_between

# Delay-cause codes attributable to ground handling (IATA delay code list).
HANDLING_CODES = (12, 13, 15, 18, 31, 32, 33, 34, 35, 39, 52)

# Optional white space and sign, digits with an optional decimal point, an
# optional exponent. "12.0" and "1e1" are numbers; "31A", "12D", "1,5" are not.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c: Column | str) -> Column:
    """The text's numeric value as DOUBLE, or NULL when it is not a number."""
    c = _col(c)
    return F.when(c.rlike(NUMBER), F.regexp_replace(c, r"^\s+|\s+$", "").try_cast("double"))


def real_delay(std: Column | str, atd: Column | str) -> Column:
    """Minutes late (``atd - std``, half-even) when strictly late, else NULL."""
    secs = seconds_between(std, atd)
    return F.when(secs > 0, F.bround(minutes_between(std, atd), 0).cast("long"))


def early_minutes(sta: Column | str, ata: Column | str) -> Column:
    """Minutes early (``sta - ata``, half-even); 0 when late; NULL if a time is missing."""
    m = minutes_between(ata, sta)
    return F.when(m < 0, F.lit(0).cast("long")).otherwise(F.bround(m, 0).cast("long"))


def is_handling_code(code: Column | str, codes: Iterable[int] = HANDLING_CODES) -> Column:
    """True when the code text is a number equal to an integer handling code."""
    return F.coalesce(number(code).isin(*[float(x) for x in codes]), F.lit(False))


def handling_minutes(code: Column | str, minutes: Column | str,
                     codes: Iterable[int] = HANDLING_CODES) -> Column:
    """Minutes claimed by a handling cause: the numeric minutes, else 0."""
    return F.when(is_handling_code(code, codes), F.coalesce(number(minutes), F.lit(0.0))
                  ).otherwise(F.lit(0.0))


def net_delay(real: Column | str, h1: Column, h2: Column) -> Column:
    """Real delay less handling minutes, floored at 0, half-even; never NULL."""
    gross = F.coalesce(_col(real).cast("double"), F.lit(0.0))
    return F.bround(F.greatest(gross - h1 - h2, F.lit(0.0)), 0).cast("long")


def declared_minutes(min1: Column | str, min2: Column | str) -> Column:
    """Half-even rounded sum of both cause minutes, non-numbers counting 0."""
    total = F.coalesce(number(min1), F.lit(0.0)) + F.coalesce(number(min2), F.lit(0.0))
    return F.bround(total, 0).cast("long")


def info_required(real: Column | str, min1: Column | str, min2: Column | str) -> Column:
    """NULL without a real delay; 'YES' when declared minutes differ from it; else ''."""
    r = _col(real)
    return F.when(r.isNotNull(),
                  F.when(declared_minutes(min1, min2) != r, F.lit("YES")).otherwise(F.lit("")))


def flag_handling_code(code: Column | str, codes: Iterable[int] = HANDLING_CODES) -> Column:
    """True when the first run of digits in the code is a handling code."""
    digits = F.regexp_extract(_col(code), r"([0-9]+)", 1)
    value = F.when(digits != F.lit(""), digits).try_cast("long")
    return F.coalesce(value.isin(*list(codes)), F.lit(False))
