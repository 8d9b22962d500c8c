"""Text cleaning for raw log fields.

Raw movement logs arrive as text in which a value may be missing in many
spellings, codes carry stray padding or lower case, and two vocabularies are
in Italian. These helpers turn such fields into clean values with native
Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field spellings of a missing value, read as NULL together with the
# empty field (the usual spreadsheet/CSV "not available" tokens).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Italian traffic categories and their English billing names.
TRANSPORT_MAP = {
    "PASSEGGERI": "PASSENGERS",
    "SCALO TECNICO": "PASSENGERS",
    "VARI": "PASSENGERS",
    "CARGO": "FREIGHTER",
    "POSTALE": "FREIGHTER",
}

# Italian service types and their English billing names.
FLIGHT_TYPE_MAP = {
    "LINEA": "SCHEDULE",
    "BIS": "EXTRA",
    "STATO": "STATE",
    "VOLO TECNICO": "TECHNICAL",
    "FERRY/POSIZIONAMENTO": "FERRY",
    "FERRY / POSIZIONAMENTO": "FERRY",
    "FERRY-POSIZIONAMENTO": "FERRY",
    "POSIZIONAMENTO": "FERRY",
    "FERRY": "FERRY",
}

# Unicode white space (tabs, line breaks, no-break and typographic spaces),
# plus the four information separators that Python's str.strip also removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """NULL when the field is empty or exactly one of ``MISSING_TOKENS``."""
    c = _col(c)
    return F.when(~c.isin("", *MISSING_TOKENS), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs included.

    ``trim`` only removes the ASCII space, so a tab-padded code would survive.
    """
    c = _col(c)
    # Most values begin and end with a visible ASCII character; that is seen faster than it is trimmed.
    return F.when(F.ascii(c).between(33, 126) & F.ascii(F.substring(c, -1, 1)).between(33, 126), c).otherwise(
        F.btrim(c, F.lit(WHITE_SPACE)))


def code_key(c: Column | str) -> Column:
    """Upper case of the value without surrounding Unicode white space."""
    return F.upper(strip_unicode(c))


def map_values(c: Column, mapping: dict[str, str]) -> Column:
    """Replace listed values by their target; other values pass through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def direction_of_key(key: Column | str) -> Column:
    """Direction code of a trimmed, upper-cased value: ``P`` is read as departure ``D``."""
    key = _col(key)
    return F.when(key == F.lit("P"), F.lit("D")).otherwise(key)


def normalize_direction(c: Column | str) -> Column:
    """Direction code: trimmed, upper-cased, ``P`` read as departure ``D``."""
    return direction_of_key(code_key(c))


def normalize_transport(c: Column | str) -> Column:
    """Traffic category mapped to PASSENGERS / FREIGHTER where listed."""
    return map_values(code_key(c), TRANSPORT_MAP)


def normalize_flight_type(c: Column | str) -> Column:
    """Service type mapped to SCHEDULE / EXTRA / STATE / TECHNICAL / FERRY."""
    return map_values(code_key(c), FLIGHT_TYPE_MAP)


def is_listed(c: Column | str, mapping: dict[str, str]) -> Column:
    """True when the trimmed, upper-cased value is a source spelling of ``mapping``."""
    return F.coalesce(code_key(c).isin(*mapping.keys()), F.lit(False))
