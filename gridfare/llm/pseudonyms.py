"""Replacing personal numbers, dates and addresses by pseudonyms of the same format.

A value is read as a number below the count of values of its format, and a keyed Feistel network
permutes these numbers. Different values therefore get different pseudonyms, equal ones the same in
every document, and the holder of the key can reverse them. Values that fail validation, such as card
numbers with a wrong check digit, are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b",
    "phone": r"(?<![\w+])\+\d(?:[ ()-]{0,3}\d){7,14}(?!\d)",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",
    "date": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
}
KINDS = tuple(PATTERNS)
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()), re.ASCII)


def _round(value: int, turn: int, size: int, key: bytes, tweak: str) -> int:
    text = f"{tweak}:{turn}:{value}".encode()
    return int.from_bytes(blake2b(text, key=key, digest_size=64).digest()) % size


def permute(value: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """The keyed permutation of 0 to ``size - 1``, or with ``back`` its inverse.

    The network works on pairs that number slightly more than ``size``; a result beyond it is
    permuted again.
    """
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if turn % 2:
                right = (right + sign * _round(left, turn, right_size, key, tweak)) % right_size
            else:
                left = (left + sign * _round(right, turn, left_size, key, tweak)) % left_size
        value = left * right_size + right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The last digit of a card number, which makes the weighted digit sum a multiple of ten."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _digits(value: str, digits: str) -> str:
    """``value`` with its digits replaced in turn; its separators stay."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), value)


def _card(value: str, move: Callable[[int, int, str], int]) -> str:
    digits = re.sub(r"\D", "", value)
    if check_digit(digits[:-1]) != digits[-1]:
        return value
    n = len(digits) - 1
    moved = str(move(int(digits[:-1]), 10 ** n, f"card{n}")).zfill(n)
    return _digits(value, moved + check_digit(moved))


def _phone(value: str, move: Callable[[int, int, str], int]) -> str:
    digits = re.sub(r"\D", "", value)  # the first one belongs to the country code and stays
    n = len(digits) - 1
    return _digits(value, digits[0] + str(move(int(digits[1:]), 10 ** n, f"phone{digits[0]}{n}")).zfill(n))


def _address(value: str, move: Callable[[int, int, str], int]) -> str:
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255 or any(str(n) != p for n, p in zip(parts, value.split("."))):
        return value
    return ".".join(map(str, move(int.from_bytes(parts), 1 << 32, "address").to_bytes(4)))


def _date(value: str, move: Callable[[int, int, str], int]) -> str:
    year_first = value[4] == "-"
    mark = value[4] if year_first else value[2]
    fields = [int(x) for x in value.split(mark)]
    try:
        day = date(*(fields if year_first else fields[::-1])).toordinal()
    except ValueError:
        return value
    if not FIRST_DAY <= day <= LAST_DAY:
        return value
    new = date.fromordinal(FIRST_DAY + move(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
    return new.isoformat() if year_first else new.strftime(f"%d{mark}%m{mark}%Y")


def _email(value: str, move: Callable[[int, int, str], int]) -> str:
    """Permutes the letters and digits before the last dot among those of their kind; marks stay."""
    body, dot, top = value.rpartition(".")
    sets = ["0123456789" if c.isdigit() else "ABCDEFGHIJKLMNOPQRSTUVWXYZ" if c.isupper() else
            "abcdefghijklmnopqrstuvwxyz" if c.isalpha() else c for c in body]
    number, size = 0, 1
    for c, options in zip(body, sets):
        number, size = number * len(options) + options.index(c), size * len(options)
    shape = re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"\d", "9", body)))
    number = move(number, size, f"email{shape}")
    new = []
    for options in reversed(sets):
        number, at = divmod(number, len(options))
        new.append(options[at])
    return "".join(reversed(new)) + dot + top


_REPLACE = {"email": _email, "phone": _phone, "address": _address, "date": _date, "card": _card}


def pseudonym(kind: str, value: str, key: bytes, back: bool = False) -> str:
    """The pseudonym of a value of one of ``KINDS``, or the value behind a pseudonym; invalid values stay."""
    return _REPLACE[kind](value, lambda number, size, tweak: permute(number, size, key, tweak, back))


def pseudonymise(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, n_email, n_phone, n_address, n_date, n_card)``: every row with its values replaced.

    The counts are of replaced values. NULL texts stay NULL, with counts of 0. Rows with the same id
    keep a row each. Other columns are not read. ``key`` has 16 to 64 bytes and must be kept secret.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=100_000)(lambda kind, value: pseudonym(kind, value, key))
        counts: dict[str, int] = {}

        def swap(match: re.Match) -> str:
            new = known(match.lastgroup, match[0])
            counts[match.lastgroup] += new != match[0]
            return new

        for batch in batches:
            texts, found = [], []
            for value in batch.column(1):
                counts.update(dict.fromkeys(KINDS, 0))
                old = value.as_py()
                texts.append(old and _ANY.sub(swap, old))
                found.append(tuple(counts[kind] for kind in KINDS))
            numbers = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(KINDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), *numbers],
                                             ["doc_id", "text", *(f"n_{kind}" for kind in KINDS)])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        replaced, f"doc_id {kind}, text string, " + ", ".join(f"n_{kind} long" for kind in KINDS))
