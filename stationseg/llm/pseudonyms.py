"""Format-preserving pseudonyms for personal data.

Validated card, phone, account, social security and address numbers, dates,
e-mail names and labelled secrets are replaced by a keyed permutation of the
values of the same format (a Feistel network). Equal values get equal
pseudonyms in every document, so links survive; without the key they cannot be undone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from stationseg.llm.arrow import replace_last, text_blocks

ROUNDS = 10
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
HEX = "0123456789abcdef"
#: Letters and digits permuted as one number; longer values are permuted in pieces.
PIECE = 256


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of range(size): a Feistel network, walked until it lands inside."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for n in range(ROUNDS):
            seed = b"%s:%d:%d:" % (kind.encode(), size, n) + right.to_bytes(width, "big")
            # One digest covers 512 bits; longer halves stretch it.
            digest = b"".join(hashlib.blake2b(seed + bytes([i]), key=key).digest() for i in range(width // 64 + 1))
            left, right = right, left ^ (int.from_bytes(digest[:width], "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _permute_places(places: list[int], bases: list[int], key: bytes, kind: str) -> list[int]:
    """Permute the number whose digits, each with its own base, are ``places``."""
    value, size = 0, 1
    for place, base in zip(places, bases):
        value, size = value * base + place, size * base
    value, out = permute(value, size, key, kind), []
    for base in reversed(bases):
        value, place = divmod(value, base)
        out.append(place)
    return out[::-1]


def permute_characters(text: str, key: bytes, kind: str, hexadecimal: bool = False) -> str:
    """Permute letters and digits, each staying a letter of its case or a digit; the rest stays.

    Hexadecimal values stay hexadecimal, in the same case. The pieces of a long value
    are permuted from first to last and back, each depending on those before it, so
    every piece depends on the whole value.
    """
    def alphabet(c: str) -> str:
        if hexadecimal and c.lower() in HEX:
            return HEX
        return string.digits if c in string.digits else string.ascii_lowercase if c.lower() in string.ascii_lowercase else ""

    alphabets = [alphabet(c) for c in text]
    places = [letters.index(c.lower()) for c, letters in zip(text, alphabets) if letters]
    bases = [len(letters) for letters in alphabets if letters]
    count = max(1, -(-len(places) // PIECE))
    pieces = [slice(len(places) * i // count, len(places) * (i + 1) // count) for i in range(count)]
    if count == 1:
        places = _permute_places(places, bases, key, kind)
    else:
        for way, order in (("on", pieces), ("back", pieces[::-1])):
            before = hashlib.blake2b(key=key)
            for piece in order:
                old = places[piece]
                places[piece] = _permute_places(old, bases[piece], key, f"{kind}:{way}:{before.hexdigest()}")
                before.update(bytes(old))
    left = iter(places)
    out = [letters[next(left)] if letters else c for c, letters in zip(text, alphabets)]
    return "".join(new.upper() if c.isupper() else new for c, new in zip(text, out))


def _check_digit(digits: str) -> str:
    """The digit that completes ``digits`` by the Luhn rule."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _with_digits(layout: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c in string.digits else c for c in layout)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or _check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute_characters(digits[:-1], key, "card")
    return _with_digits(text, body + _check_digit(body))


def _phone(text: str, key: bytes) -> str:
    country = re.match(r"\+\d{1,3}", text)
    head = country.group() if country else ""
    return head + permute_characters(text[len(head):], key, "phone")


def _address(text: str, key: bytes) -> str | None:
    try:
        value = int(ipaddress.IPv4Address(text))
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(permute(value, 1 << 32, key, "ipv4")))


def _account(text: str, key: bytes) -> str | None:
    """An IBAN: country and layout stay, the check digits are computed anew."""
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 15 <= len(plain) <= 34 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = permute_characters(plain[4:], key, "account")
    left = iter(plain[:2] + f"{98 - number(body + plain[:2] + '00') % 97:02d}" + body)
    return "".join(c if c == " " else next(left) for c in text)


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = text.split("-")
    return None if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000" else permute_characters(text, key, "social")


def _date(text: str, key: bytes) -> str | None:
    for layout in ("%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y"):
        try:
            day = dt.datetime.strptime(text, layout).date().toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        return dt.date.fromordinal(day).strftime(layout)
    return None


def _mail(text: str, key: bytes) -> str:
    """The name and all of the domain but its last part; signs before the name stay."""
    body, dot, last = text.rpartition(".")
    name = body.lstrip("._+%-")
    return body[:len(body) - len(name)] + permute_characters(name, key, "mail") + dot + last


def _secret(text: str, key: bytes) -> str:
    return permute_characters(text, key, "secret", hexadecimal=re.fullmatch("[0-9a-fA-F]+", text) is not None)


#: Each kind of value: where it may stand, and the function that validates and replaces it.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"(?<![\w.+%-])[\w.+%-]*[\w]@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    "account": (r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _account),
    "address": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", _address),
    "phone": (r"(?:(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})|(?<![\w(])\(\d{3}\)|(?<![\w-])\d{3}(?=[ .-]\d{3}[ .-]))[ .-]?\d{3}[ .-]?\d{4}(?!\w)", _phone),
    "social": (r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    "date": (r"(?<![\w/.-])(?:\d{4}([-/])\d{2}\1\d{2}|\d{2}([./])\d{2}\2\d{4})(?![\w/-])", _date),
    "card": (r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{5})(?![\w-])", _card),
}
#: A value counts as a secret only behind such a label.
_LABEL = re.compile(r"""(?i)\b(?:api[_-]?key|access[_-]?key|secret(?:[_-]?key)?|token|password|passwd)\b\s*[:=]\s*[\"']?([A-Za-z0-9+/_\-]{12,})""")
_FINDERS = {kind: (re.compile(pattern, re.ASCII), replace) for kind, (pattern, replace) in KINDS.items()}
_MAY_HOLD = re.compile(r"\d|@|[:=]")


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """The text with personal data replaced, and the number of replacements."""
    if not _MAY_HOLD.search(text):
        return text, 0
    done: list[tuple[int, int, str]] = []
    taken: set[int] = set()

    def note(start: int, stop: int, new: str | None) -> None:
        if new is not None and taken.isdisjoint(range(start, stop)):
            taken.update(range(start, stop))
            done.append((start, stop, new))

    for m in _LABEL.finditer(text):
        note(*m.span(1), _secret(m.group(1), key))
    for pattern, replace in _FINDERS.values():
        for m in pattern.finditer(text):
            note(*m.span(), replace(m.group(), key))
    out, at = [], 0
    for start, stop, new in sorted(done):
        out += [text[at:start], new]
        at = stop
    return "".join([*out, text[at:]]), len(done)


def _replace_batches(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for block, texts in text_blocks(batches):
        found = [pseudonymise(t, key) for t in texts]
        there = block.columns[-1].is_valid().to_pylist()
        yield replace_last(
            block,
            clean_text=pa.array([t if ok else None for (t, _), ok in zip(found, there)], pa.string()),
            n_replaced=pa.array([n for _, n in found], pa.int64()),
        )


def replace_personal_data(docs: DataFrame, key: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of each row with ``clean_text`` and ``n_replaced``.

    A null text stays null; a text without personal data stays as it is. Rows
    map one to one, repeated ones too. ``key`` (up to 64 bytes) must be kept secret.
    """
    rows = docs.select(*keep, F.col(text).cast("binary").alias("text_bytes"))
    schema = docs.select(*keep).schema.add("clean_text", StringType()).add("n_replaced", LongType())
    return rows.mapInArrow(lambda it: _replace_batches(it, key), schema)
