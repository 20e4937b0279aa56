"""Pseudonyms for personal data that keep its format.

Mail names, phone, card, account and social security numbers, IP addresses and dates are found by their
form and validated.  Each valid value has a place among all values of its format; a Feistel network under a
secret key permutes those places.  So a card number becomes another valid card number, equal values become
equal pseudonyms in every document without a table of them, and the key holder can turn them back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.words import texts

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73049
# Calling codes of one or two digits; every other country has three.
SHORT_CODE = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]")
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def permuted(value: int, size: int, key: bytes, use: str, back: bool = False) -> int:
    """The partner of ``value`` among ``range(size)``: a Feistel network, repeated until it hits the range."""
    half = (max(4, (size - 1).bit_length()) + 1) // 2
    mask, order = (1 << half) - 1, range(ROUNDS)[:: -1 if back else 1]

    def mixed(turn: int, part: int) -> int:
        data = f"{use}:{size}:{turn}:{part}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in order:
            left, right = (right ^ mixed(turn, left), left) if back else (right, left ^ mixed(turn, right))
        value = left << half | right
        if value < size:
            return value


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def refilled(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    new = iter(digits)
    return re.sub("[0-9]", lambda _: next(new), text)


def luhn_digit(body: str) -> str:
    """The check digit of a card number."""
    doubled = (int(d) * 2 if place % 2 == 0 else int(d) for place, d in enumerate(reversed(body)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


class Place(NamedTuple):
    """A value's place among ``size`` values of its format, and how to write the value of another place.

    ``write`` gives None for a place that has no value in this very format.
    """

    value: int
    size: int
    write: Callable[[int], str | None]


def mail(text: str) -> Place:
    """Letters and digits of the name change within their kind; other characters and the domain stay."""
    name, at, domain = text.partition("@")
    kinds = [next((kind for kind in (LOWER, UPPER, DIGITS) if c in kind), c) for c in name]
    value, size = 0, 1
    for c, kind in zip(name, kinds, strict=True):
        value, size = value * len(kind) + kind.index(c), size * len(kind)

    def write(place: int) -> str:
        out = []
        for kind in reversed(kinds):
            place, at_kind = divmod(place, len(kind))
            out.append(kind[at_kind])
        return "".join(reversed(out)) + at + domain

    return Place(value, size, write)


def card(text: str) -> Place | None:
    digits = digits_of(text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = len(digits) - 1
    return Place(int(digits[:-1]), 10**body, lambda place: refilled(text, (new := str(place).zfill(body)) + luhn_digit(new)))


def phone(text: str) -> Place | None:
    """The country code after ``+`` stays, so a number has one pseudonym however its digits are grouped."""
    digits = digits_of(text)
    short = SHORT_CODE.match(digits)
    code = 0 if text[0] != "+" else short.end() if short else 3
    rest = len(digits) - code
    if not 7 <= rest <= 14:
        return None
    return Place(int(digits[code:]), 10**rest, lambda place: refilled(text, digits[:code] + str(place).zfill(rest)))


def national(text: str) -> Place:
    """The first digits stay, which mark the number as one: a zero and the next digit, or one other digit."""
    digits = digits_of(text)
    kept = 2 if digits[0] == "0" else 1
    rest = len(digits) - kept
    return Place(int(digits[kept:]), 10**rest, lambda place: refilled(text, digits[:kept] + str(place).zfill(rest)))


def trunk(text: str) -> Place | None:
    return national(text) if 9 <= len(digits_of(text)) <= 12 else None


def social(text: str) -> Place | None:
    """Areas 000, 666 and 9xx, group 00 and serial 0000 are never given out."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None

    def write(place: int) -> str:
        rest, last = divmod(place, 9999)
        first, middle = divmod(rest, 99)
        return f"{first + 1 + (first >= 665):03}-{middle + 1:02}-{last + 1:04}"

    return Place(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, write)


def address(text: str) -> Place:
    return Place(
        int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, lambda place: ".".join(map(str, place.to_bytes(4, "big")))
    )


def account(text: str) -> Place | None:
    """An IBAN: country and letters stay, digits change, the check digits follow."""
    bare = text.replace(" ", "")

    def check(body: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in body + bare[:2] + '00')) % 97:02}"

    digits = digits_of(bare[4:])
    if check(bare[4:]) != bare[2:4] or not digits:
        return None

    def write(place: int) -> str:
        new = str(place).zfill(len(digits))
        return refilled(text, check(refilled(bare[4:], new)) + new)

    return Place(int(digits), 10 ** len(digits), write)


def date_class(day: dt.date) -> tuple[bool, int]:
    """What decides how a date can be written: a month of one digit; a day of one digit, up to 12, or above."""
    return day.month < 10, (day.day > 9) + (day.day > 12)


def date(text: str) -> Place | None:
    """Year first, else day first if that is a date, else month first; from 1900 to 2099.

    The new date is of the same class, so every way to write a date leads to the same pseudonym and back.
    """
    mark = re.search("[^0-9]", text)[0]
    widths = [len(part) for part in text.split(mark)]
    for order in ("%Y{0}%m{0}%d",) if widths[0] == 4 else ("%d{0}%m{0}%Y", "%m{0}%d{0}%Y"):
        shape = order.format(mark)
        try:
            old = dt.datetime.strptime(text, shape).date()
        except ValueError:
            continue

        def write(place: int) -> str | None:
            new = dt.date.fromordinal(FIRST_DAY + place)
            if date_class(new) != date_class(old):
                return None
            return mark.join(part[-width:] for part, width in zip(new.strftime(shape).split(mark), widths, strict=True))

        day = old.toordinal() - FIRST_DAY
        return Place(day, DAYS, write) if 0 <= day < DAYS else None
    return None


# Where several forms fit at one place, the first valid one counts.
FORMS: dict[str, tuple[str, Callable[[str], Place | None]]] = {
    "mail": (r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+", mail),
    "account": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", account),
    "address": (rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?[0-9])", address),
    "date": (r"(?<![0-9])(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![0-9])", date),
    "social": (r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", social),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])", card),
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{1,4}(?:[ .-]?[0-9]{2,4}){1,4})"
        r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
        phone,
    ),
    # French numbers in pairs, and Spanish ones, which have no leading zero.
    "national": (
        r"(?<![0-9][.,])(?<!\w)(?:0[1-9](?:[ .-]?[0-9]{2}){4}|[6-9][0-9]{2}(?:[ .-][0-9]{2}){3}|9[0-9][ .-][0-9]{3}(?:[ .-][0-9]{2}){2}"
        r"|(?<![0-9][ .,-])[6-9][0-9]{2}(?:[ -][0-9]{3}){2})(?!\w)",
        national,
    ),
    # German and British numbers: an area or mobile code with its zero, then the rest in up to three groups.
    "trunk": (
        r"(?<!\w)(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}[ /-])[0-9]{3,8}(?:[ -][0-9]{2,4}){0,2}(?!\w)",
        trunk,
    ),
}
PATTERNS = [(name, re.compile(pattern, re.ASCII), read) for name, (pattern, read) in FORMS.items()]
# Every form has a digit or an @ within its first characters.
LIKELY = re.compile("[0-9@]")


def valid_values(text: str, pattern: re.Pattern[str], read: Callable[[str], Place | None]) -> Iterator[tuple[int, int, Place]]:
    """Start, end and place of each valid value.

    A number may be followed or preceded by others that are not part of it, so groups are left out from
    the end, and then from the start, until the rest is valid.
    """
    at = 0
    while match := pattern.search(text, at):
        start, at = match.span()
        gaps = [gap.start() for gap in re.finditer("[ -]", text[start:at])]
        for end in (at, *(start + gap for gap in reversed(gaps))):
            shorter = pattern.match(text, start, end)
            if shorter and shorter.end() == end and (place := read(shorter[0])):
                yield start, end, place
                at = end
                break
        else:
            at = start + gaps[0] + 1 if gaps else at


def pseudonym(name: str, place: Place, key: bytes, back: bool) -> str:
    value = place.value
    while True:
        value = permuted(value, place.size, key, name, back)
        if (text := place.write(value)) is not None:
            return text


def with_pseudonyms(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, or with the values behind them, and how many of each form changed."""
    counts: dict[str, int] = {}
    if not LIKELY.search(text):
        return text, counts
    parts = [(text, False)]
    for name, pattern, read in PATTERNS:
        after = []
        for part, done in parts:
            end = 0
            for start, stop, place in () if done else valid_values(part, pattern, read):
                after += [(part[end:start], False), (pseudonym(name, place, key, back), True)]
                counts[name] = counts.get(name, 0) + 1
                end = stop
            after.append((part[end:], done))
        parts = after
    return "".join(part for part, _ in parts), counts


def pseudonyms(text: Column, key: bytes, back: bool = False) -> Column:
    """``text`` with pseudonyms, and ``found``: how many values of each form it had.  Null texts stay null."""

    @arrow_udf("struct<text: string, found: map<string, int>>")
    def replaced(column: pa.Array) -> pa.Array:
        out = [with_pseudonyms(data.decode(errors="replace"), key, back) for data in texts(column)]
        found = pa.array([list(counts.items()) for _, counts in out], pa.map_(pa.string(), pa.int32()))
        new = pc.if_else(column.is_valid(), pa.array([new for new, _ in out], pa.string()), None)
        return pa.StructArray.from_arrays([new, found], ["text", "found"])

    return replaced(text.cast("binary"))


def pseudonymised(docs: DataFrame, key: bytes, text: str = "text", back: bool = False) -> DataFrame:
    """The documents with pseudonyms in their texts, all other columns unchanged.

    ``key`` holds up to 64 secret bytes; ``back`` restores the original texts.  Null texts stay null.
    """
    rows = docs.select(F.struct("*").alias("row"), pseudonyms(F.col(text), key, back)["text"].alias("text"))
    return rows.select(F.col("row").withField(text, F.col("text")).alias("row")).select("row.*")
