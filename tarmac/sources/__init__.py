"""Readers: the landed movement log, rule tables and raw export files."""

from tarmac.sources.export_files import (
    FIELD_POSITIONS,
    MIN_HEADER_FIELDS,
    check_files,
    parse_movement_lines,
    read_text_files,
    rejected_files,
)
from tarmac.sources.tables import (
    handling_codes,
    read_handling_codes,
    read_movement_log,
    read_table,
)

__all__ = [
    "FIELD_POSITIONS", "MIN_HEADER_FIELDS", "check_files", "handling_codes",
    "parse_movement_lines", "read_handling_codes", "read_movement_log", "read_table",
    "read_text_files", "rejected_files",
]
