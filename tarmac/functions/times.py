"""Parsing of wall-clock times and minute arithmetic.

Log times carry no zone, so everything stays ``TIMESTAMP_NTZ`` and no
daylight-saving shift is ever applied. Parsing avoids the zone-aware
``to_timestamp`` family: accepted forms are rewritten to ISO text with
anchored regular expressions and cast with ``try_cast``, which yields NULL for
impossible dates instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import missing_to_null, strip_unicode

_TIME = r"(?: +([0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?))?"

# Day, month, year with one separator used twice ('/', '-' or '.') and a
# four-digit year, then an optional H:mm or H:mm:ss time.
DAY_FIRST = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{4})" + _TIME + r"\z"
# The same with a two-digit year, meaning 20yy.
DAY_FIRST_SHORT_YEAR = r"^([0-9]{1,2})([/.-])([0-9]{1,2})\2([0-9]{2})" + _TIME + r"\z"
# ISO year-month-day, then the same optional time.
YEAR_FIRST = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + r"\z"


def canonical_time_text(text: Column | str) -> Column:
    """Rewrite an accepted form as ISO ``yyyy-M-d H:mm[:ss]`` text; other text gives NULL.

    A cheap anchored match picks the form first, so each value runs at most
    one rewrite.
    """
    t = F.col(text) if isinstance(text, str) else text
    return (F.when(t.rlike(DAY_FIRST), F.regexp_replace(t, DAY_FIRST, "$4-$3-$1 $5"))
            .when(t.rlike(DAY_FIRST_SHORT_YEAR), F.regexp_replace(t, DAY_FIRST_SHORT_YEAR, "20$4-$3-$1 $5"))
            .when(t.rlike(YEAR_FIRST), F.regexp_replace(t, YEAR_FIRST, "$1-$2-$3 $4")))


def parse_timestamp(text: Column | str) -> Column:
    """Parse day-first or ISO date text with an optional time; bad text gives NULL.

    The accepted forms are rewritten to ISO text and cast with ``try_cast``
    to ``TIMESTAMP_NTZ``, which checks the calendar and the clock (31 February,
    hour 24 or second 60 give NULL) and applies no time zone.
    """
    return canonical_time_text(text).try_cast("timestamp_ntz")


def scheduled_text(sched_date: Column | str, sched_time: Column | str) -> Column:
    """Date, a space and time; NULL when either part is missing."""
    return F.concat(missing_to_null(sched_date), F.lit(" "), missing_to_null(sched_time))


def actual_text(atd: Column | str) -> Column:
    """Actual-time text without surrounding white space; NULL when missing."""
    return strip_unicode(missing_to_null(atd))


def scheduled_time(sched_date: Column | str, sched_time: Column | str) -> Column:
    """Scheduled timestamp from separate date and time text; a missing part gives NULL."""
    return parse_timestamp(scheduled_text(sched_date, sched_time))


def actual_time(atd: Column | str) -> Column:
    """Actual timestamp from text with surrounding white space removed."""
    return parse_timestamp(actual_text(atd))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds (DECIMAL, exact to the microsecond)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e - s).cast("decimal(20,6)")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional minutes as DOUBLE."""
    return (seconds_between(start, end) / F.lit(60)).cast("double")
