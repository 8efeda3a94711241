"""Find and mask personal data in texts.

Patterns propose spans, validators confirm them (Luhn for card numbers,
mod 97 for bank accounts, the ranges of address parts and numbers), and
words near a span raise or lower its score.  The kinds with a validator of
their own stand on it alone; looser kinds need a supporting word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

#: The order of kinds that begin at the same place.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Number patterns are tried only on stretches of number characters.  A pattern
# never gives back what it took, so a text of digits alone costs linear time.
_STRETCH = re.compile(r"[0-9][\x20().0-9-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
#: Characters in the account numbers of each country, without blanks.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: Base score and the words within CONTEXT characters before a span that add to it or take from it.
CONTEXT = 40
HINTS = {
    "email": (0.9, "mail contact write reach", "example"),
    "ip": (0.7, "ip address host server login", "version release build"),
    "card": (0.8, "card visa mastercard amex credit debit payment", "order invoice tracking isbn"),
    "phone": (0.8, "phone call tel mobile fax contact", "order invoice"),
    "iban": (0.9, "iban account bank transfer", "order invoice"),
    "ssn": (0.3, "ssn social security taxpayer", "part order invoice model"),
    "local_phone": (0.3, "phone call tel mobile fax contact", "part order invoice model"),
}
CONTEXT_WEIGHT = 0.3
ACCEPTED = 0.5
#: Kinds that a validator settles, whatever stands around them.
SETTLED = frozenset(("email", "ip", "card", "phone", "iban"))


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for match in _AT_DOMAIN.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < match.start():
            last = match.end()
            yield start, last


def _numbers(text: str, begin: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Proposals within one stretch of number characters."""
    for match in _IP.finditer(text, begin, end):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", *match.span()
    for match in _CARD.finditer(text, begin, end):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *match.span()
    if match := _PHONE.match(text, begin, end):
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            yield "phone", *match.span()
    for kind, pattern in (("ssn", _SSN), ("local_phone", _LOCAL_PHONE)):
        for match in pattern.finditer(text, begin, end):
            yield kind, *match.span()


def _account_end(text: str, start: int) -> int | None:
    """Where the bank account number that begins at ``start`` ends; capitals and numbers may follow it."""
    match = _IBAN.match(text, start)
    if not match:
        return None
    length = ACCOUNT_LENGTHS.get(match[0][:2])
    blanks = [k for k, c in enumerate(match[0]) if c == " "]
    sizes = {end: end - k for k, end in enumerate([*blanks, len(match[0])])}
    # The country's length goes first; where it is unknown, any end at a blank may be right.
    ends = [end for end, size in sizes.items() if size == length] + [len(match[0])] + ([] if length else blanks[::-1])
    return next((start + end for end in ends if mod97(match[0][:end])), None)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    account_end = 0
    for stretch in _STRETCH.finditer(text):
        begin, end = stretch.span()
        if begin >= max(2, account_end) and (found := _account_end(text, begin - 2)):
            account_end = found
            yield "iban", begin - 2, found
        if end - begin >= 7:  # the shortest address
            yield from _numbers(text, begin - (begin > 0 and text[begin - 1] in "+("), end)


def _score(text: str, kind: str, start: int) -> float:
    base, helping, opposing = HINTS[kind]
    words = set(re.findall("[a-z]+", text[max(0, start - CONTEXT):start].lower()))
    nudge = CONTEXT_WEIGHT * (bool(words & set(helping.split())) - bool(words & set(opposing.split())))
    return round(min(1.0, max(0.0, base + nudge)), 2)


def find_spans(text: str) -> list[Span]:
    """All accepted spans of a text, by start and then by kind; offsets count code points.

    Looser kinds are left out where a settled one already covers the place.
    """
    found: list[Span] = []
    taken = bytearray()
    for kind, start, end in _proposed(text):
        score = _score(text, kind, start)
        if kind in SETTLED or score >= ACCEPTED and taken.find(1, start, end) < 0:
            taken = taken or bytearray(len(text))
            taken[start:end] = b"\1" * (end - start)
            found.append(Span(start, end, kind, score))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def mask_text(text: str) -> str:
    """The text with a placeholder such as ``<EMAIL>`` for every run of overlapping spans."""
    parts, at = [], 0
    for span in find_spans(text):
        if span.start >= at:
            parts += [text[at:span.start], f"<{span.kind.upper()}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]]) if parts else text


def personal_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans``, an array of (start, end, kind, score), to ``doc_id`` of every row.

    Null and empty texts have no spans; repeated rows are handled each on
    its own, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<struct<start:long,end:long,kind:string,score:double>>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))
        return pa.array([[s._asdict() for s in find_spans(t)] for t in texts.to_pylist()], kind)

    return docs.select("doc_id", spans(F.coalesce("text", F.lit(""))).alias("spans"))


def masked(docs: DataFrame, text: str = "text") -> Column:
    """A column with the text of ``docs`` masked; null stays null."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([t and mask_text(t) for t in texts.to_pylist()], pa.string())

    return mask(docs[text])
