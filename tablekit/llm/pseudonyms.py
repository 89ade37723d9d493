"""Pseudonyms that keep the format of personal identifiers.

Card numbers, account numbers, phone numbers, network addresses, social security numbers, dates and
mail addresses are found by pattern and validated (check digits, ranges, the calendar). A valid value is
numbered among all valid values of its kind, the number is permuted by a keyed Feistel network, and
the value with the new number takes its place. Equal values therefore get equal pseudonyms in all
documents, also when they are written with other separators, and different values stay different.
"""

from __future__ import annotations

import datetime
import re
import secrets
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"


def permute(number: int, size: int, key: bytes, kind: str) -> int:
    """Keyed permutation of ``range(size)``: a Feistel network over two halves, repeated until in range."""
    half = isqrt(size - 1) + 1 if size > 1 else 1
    width = half.bit_length() // 8 + 9
    while True:
        left, right = divmod(number, half)
        for step in range(8):
            mixed = blake2b(f"{kind}:{size}:{step}:{right}".encode(), key=key, digest_size=min(64, width)).digest()
            left, right = right, (left + int.from_bytes(mixed, "big")) % half
        number = left * half + right
        if number < size:
            return number


def _keep_layout(shape: str, symbols: str) -> str:
    """Put new digits into the digit positions of the original text."""
    fresh = iter(symbols)
    return "".join(next(fresh) if c in _DIGITS else c for c in shape)


def _digits(text: str) -> str:
    return "".join(c for c in text if c in _DIGITS)


def _luhn(digits: str) -> int:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if not 13 <= len(digits) <= 19 or _luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card")).zfill(len(digits) - 1)
    return _keep_layout(text, body + str(_luhn(body)))


def _bank_account(text: str, key: bytes) -> str | None:
    """IBAN: country and length stay, digits of the account change, check digits are computed anew."""
    plain = text.replace(" ", "")
    check = lambda country, rest: int("".join(str(int(c, 36)) for c in rest + country + "00")) % 97
    country, rest = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or 98 - check(country, rest) != int(plain[2:4]):
        return None
    if not (digits := _digits(rest)):
        return None
    rest = _keep_layout(rest, str(permute(int(digits), 10 ** len(digits), key, "iban")).zfill(len(digits)))
    fresh = iter(f"{country}{98 - check(country, rest):02d}{rest}")
    return "".join(c if c == " " else next(fresh) for c in text)


def _phone(text: str, key: bytes) -> str | None:
    """The last ten digits change; a country code stays."""
    digits = _digits(text)
    if not 10 <= len(digits) <= 15:
        return None
    return _keep_layout(text, digits[:-10] + str(permute(int(digits[-10:]), 10**10, key, "phone")).zfill(10))


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _social_security(text: str, key: bytes) -> str | None:
    """Areas 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(permute(number, 898 * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _date(text: str, key: bytes) -> str | None:
    """Year-month-day, day-month-year, or month-day-year where only that is a date; 1900 to 2099.

    Days and months get a leading zero unless the original has one of a single digit.
    """
    first, a, second, b = re.split(r"([-/.])", text)[:4]
    third = re.split(r"[-/.]", text)[2]
    if a != b:
        return None
    width = min(len(first), len(second), len(third))
    orders = ["ymd"] if len(first) == 4 else ["dmy", "mdy"]
    for order in orders:
        named = dict(zip(order, (first, second, third), strict=True))
        try:
            day = datetime.date(int(named["y"]), int(named["m"]), int(named["d"])).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            fresh = datetime.date.fromordinal(_FIRST_DAY + permute(day, _DAYS, key, "date"))
            return a.join({"y": f"{fresh.year}", "m": f"{fresh.month:0{width}d}", "d": f"{fresh.day:0{width}d}"}[part] for part in order)
    return None


def _mail(text: str, key: bytes) -> str | None:
    """Letters become letters and digits digits, before and after the @; capitals and the last domain label stay."""
    name, ending = text.lower().rsplit(".", 1)
    sets = [s for c in name for s in (_LETTERS, _DIGITS) if c in s]
    number, size = 0, 1
    for symbol, allowed in zip((c for c in name if c in _LETTERS + _DIGITS), sets, strict=True):
        number, size = number * len(allowed) + allowed.index(symbol), size * len(allowed)
    number, fresh = permute(number, size, key, "mail"), []
    for allowed in reversed(sets):
        number, index = divmod(number, len(allowed))
        fresh.append(allowed[index])
    mail = "".join(fresh.pop() if c in _LETTERS + _DIGITS else c for c in name) + "." + ending
    return "".join(new.upper() if old.isupper() else new for new, old in zip(mail, text, strict=True))


Rewrite = Callable[[str, bytes], str | None]

#: Kind, pattern and rewriting of each identifier; the first kind that is valid at a place wins.
KINDS: tuple[tuple[str, str, Rewrite], ...] = (
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _bank_account),
    ("card", r"(?<![\w.])\d(?:[ -]?\d){12,18}(?!\w)", _card),
    ("ssn", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", _social_security),
    ("date", r"(?<![\w.-])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?:(?![\w-])|(?=[Tt]\d\d))", _date),
    ("address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    ("phone", r"(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)", _phone),
    ("phone", r"(?<!\w)\+\d{1,3}(?:[ .-]?\d){9,12}(?!\w)", _phone),
)
_MAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9_%+-][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_NUMBERED = re.compile(r"[+(]?\d|[A-Z]{2}\d\d")
_COMPILED = tuple((kind, re.compile(pattern, re.ASCII), rewrite) for kind, pattern, rewrite in KINDS)


def _ends(kind: str, value: str) -> list[int]:
    """Lengths at which a matched value may end, likeliest first.

    An expiry date, a security code or a currency may follow a number with only a space between, and the
    match then holds both. A card that is complete after groups of four or more digits ends there; lists of
    shorter numbers are only taken whole, since some part of them nearly always has a right check digit.
    """
    inner = [i for i, c in enumerate(value) if c in " -"]
    if kind == "card":
        return [*(i for i in inner if min(map(len, re.split("[ -]", value[:i]))) >= 4), len(value)]
    return [len(value), *reversed(inner)] if kind == "iban" else [len(value)]


@lru_cache(maxsize=1 << 16)
def _rewritten(rewrite: Rewrite, value: str, key: bytes) -> str | None:
    return rewrite(value, key)


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with its valid identifiers replaced, and how many there were."""
    parts, count, kept, place = [], 0, 0, _NUMBERED.search(text)
    while place:
        at = place.start()
        # Behind a bracket or plus sign, a value may still start at the digit.
        following = at + 1 if text[at] in "(+" else place.end()
        for kind, pattern, rewrite in _COMPILED:
            match = pattern.match(text, at)
            tried = ((end, _rewritten(rewrite, match[0][:end], key)) for end in _ends(kind, match[0])) if match else ()
            end, fresh = next((t for t in tried if t[1]), (0, None))
            if fresh:
                parts += [text[kept:at], fresh]
                kept = following = at + end
                count += 1
                break
        place = _NUMBERED.search(text, following)
    text = "".join([*parts, text[kept:]])
    if "@" in text:
        text, mails = _MAIL.subn(lambda m: _rewritten(_mail, m[0], key), text)
        count += mails
    return text, count


def secret_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.tablekit.pseudonymKey``, or else a random one for this call."""
    return spark.conf.get("spark.tablekit.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """Replace personal identifiers in ``text_column`` of every row; all other columns stay.

    ``count_column`` adds the number of values replaced. NULL stays NULL with a count of 0. The same
    ``key`` gives the same pseudonyms in every run; keep it secret, since it can undo them. A column
    named ``_done`` is lost.
    """
    secret = blake2b(key.encode()).digest()

    @F.pandas_udf("text string, found int")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        pairs = [(None, 0) if t is None else pseudonymise_text(t, secret) for t in texts]
        return pd.DataFrame(pairs, columns=["text", "found"])

    done = docs.withColumn("_done", rewrite(F.col(text_column)))
    extra = {count_column: F.col("_done.found")} if count_column else {}
    return done.withColumns({text_column: F.col("_done.text"), **extra}).drop("_done")
