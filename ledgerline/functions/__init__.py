"""Column functions: typed parsing of untrusted text, dates, money and keys.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation with no Python evaluation.
"""

from ledgerline.functions.parse import (
    date_to_serial, edit_distance, parse_flag, parse_iso_utc, payload_field, plain_decimal,
    plain_decimal_text, serial_to_date, strict_date, utc_date,
)

__all__ = [
    "date_to_serial", "edit_distance", "parse_flag", "parse_iso_utc", "payload_field",
    "plain_decimal", "plain_decimal_text", "serial_to_date", "strict_date", "utc_date",
]
