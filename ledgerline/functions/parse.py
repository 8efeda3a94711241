"""Column expressions for parsing hand-typed and delivered text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

# Spreadsheet serial days count from this date, so 45292 is 2024-01-01.
SERIAL_EPOCH = _dt.date(1899, 12, 30)

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_decimal_text(text) -> Column:
    """True when the text is a plain decimal number (no grouping, units or blanks)."""
    return _col(text).rlike(PLAIN_NUMBER)


def plain_decimal(text, trim: bool = False) -> Column:
    """Money from text, null unless the text is a plain decimal number."""
    t = F.trim(_col(text)) if trim else _col(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(MONEY))


def strict_date(text, fmt: str) -> Column:
    """A date from text in exactly ``fmt``; null when it does not read."""
    t = _col(text)
    return F.try_to_date(t, fmt)


def serial_to_date(number) -> Column:
    """Date from a spreadsheet serial day; the fraction of a day is dropped."""
    n = _col(number)
    whole = F.floor(n)
    ok = n.isNotNull() & ~F.isnan(n) & (F.abs(n) < F.lit(3.0e6))
    return F.when(ok, F.date_add(F.lit(SERIAL_EPOCH), whole.cast("int")))


def date_to_serial(date) -> Column:
    """Spreadsheet serial day of a date (days since 1899-12-30)."""
    return F.datediff(_col(date), F.lit(SERIAL_EPOCH))


def parse_flag(text) -> Column:
    """True for exactly 'True', false for exactly 'False', otherwise null."""
    t = _col(text)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def parse_iso_utc(text) -> Column:
    """Instant from ISO text ending in 'Z'; fractional seconds before the Z are dropped."""
    cleaned = F.regexp_replace(_col(text), r"\.[0-9]*Z$", "Z")
    return F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def edit_distance(left, right, threshold: int | None = None) -> Column:
    """Unit-cost Levenshtein distance over code points, case and blank sensitive.

    With ``threshold`` the distance is computed in a band and comes back as
    -1 when it exceeds the threshold, which is much cheaper for far pairs.
    """
    if threshold is None:
        return F.levenshtein(_col(left), _col(right))
    return F.levenshtein(_col(left), _col(right), threshold)


def payload_field(json_text, path: str) -> Column:
    """A string field of a JSON payload; null if missing, JSON null or unreadable."""
    return F.try_variant_get(F.try_parse_json(_col(json_text)), path, "string")
