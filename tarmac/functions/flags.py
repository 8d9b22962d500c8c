"""Exception flags: boolean columns that mark rows or cells for review.

Flags never filter rows; a report keeps every row and adds these columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.delays import number


def flag_at_least(value: Column, threshold: float) -> Column:
    """True when the value (decimal comma accepted) is at least ``threshold``."""
    text = F.translate(value.cast("string"), ",", ".")
    return F.coalesce(number(text) >= F.lit(float(threshold)), F.lit(False))


def flag_nonempty(value: Column) -> Column:
    """True when the value is neither NULL nor blank."""
    return F.coalesce(value.rlike(r"(?U)\S"), F.lit(False))


def flag_rate(rate: Column, zero: str = "0%") -> Column:
    """True when a rate label is present and not the zero rate."""
    return F.coalesce(F.trim(rate) != F.lit(zero), F.lit(False))
