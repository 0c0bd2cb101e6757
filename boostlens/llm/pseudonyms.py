"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, account numbers, addresses and dates are found by pattern,
checked, and replaced by another valid value of the same format.  The replacement is a keyed
permutation (a Feistel network) of all values of that format: equal values stay equal across
documents, different values stay different, and the holder of the key can undo it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
LETTERS, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
FIRST_DAY, DAYS = dt.date(1900, 1, 1), 73049  # 1900-01-01 to 2099-12-31

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"\b(?:AKIA[A-Z0-9]{16}|(?:password|passwd|token|secret|api_key)\s*[=:]\s*\"?[A-Za-z0-9_/+-]{8,})",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "date": r"(?<![\d-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d-])",
    "card": r"(?<![\d.])\d(?:(?: (?!\d{1,4}[/.]\d)|-)?\d){12,}",
    "phone": r"(?<![\d.])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}"
             r"|\+\d{1,3}[ .-]?(?:\d{7,12}|(?:\(\d{1,4}\) ?)?\d{1,4}(?:[ .-]\d{2,4}){2,4})"
             r"|0\d{1,3}(?:(?:[ .-]\d{2}){4}|[ .-]\d{3}(?:[ .-]\d{2}){2}|(?:[ .-]\d{2}){3}))(?!\d)",
}
FOUND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
BESIDE_CARDS = re.compile("|".join(f"(?P<{kind}>{PATTERNS[kind]})" for kind in ("date", "phone")))
ISSUED_CARD = re.compile(r"(?<!\d)(?=(3\d{3}([ -])\d{6}\2\d{4,5}(?!\d)))")
USUAL_CARD = re.compile(r"(?<!\d)(?=(\d{16}(?!\d)|\d{4}([ -])\d{4}\2\d{4}\2\d{4}(?!\d)))")
# Characters of an account number by country.
IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18 FR27 GB22 "
    "GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 MC27 MD24 ME22 MK19 "
    "MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 "
    "VG24 XK20").split()}
DATE_FORMATS = {"-": "%Y-%m-%d", "/": "%d/%m/%Y", ".": "%d.%m.%Y"}


class Permutation:
    """A keyed permutation of 0 .. size-1 for every size, and its inverse."""

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, domain: bytes, turn: int, half: int) -> int:
        data = domain + bytes([turn]) + half.to_bytes(32, "big")
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def apply(self, value: int, size: int, kind: str, undo: bool = False) -> int:
        """Values that land outside the range are permuted again until one is inside."""
        if size < 2:
            return value
        bits = (max(2, (size - 1).bit_length()) + 1) // 2
        mask, domain = (1 << bits) - 1, f"{kind}:{size}:".encode()
        while True:
            left, right = value >> bits, value & mask
            for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
                if undo:
                    left, right = right ^ (self._mix(domain, turn, left) & mask), left
                else:
                    left, right = right, left ^ (self._mix(domain, turn, right) & mask)
            value = left << bits | right
            if value < size:
                return value


def luhn_digit(payload: str) -> str:
    """The check digit of a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _permute_characters(text: str, permute: Callable[[int, int], int]) -> str:
    """Permutes a text's letters and digits as one number, keeping each one's kind and place."""
    sets = [next((s for s in (DIGITS, LETTERS, LETTERS.upper()) if c in s), "") for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets, strict=True):
        if s:
            value, size = value * len(s) + s.index(c), size * len(s)
    value, out = permute(value, size), []
    for c, s in zip(reversed(text), reversed(sets), strict=True):
        if s:
            value, place = divmod(value, len(s))
            c = s[place]
        out.append(c)
    return "".join(reversed(out))


def _fill(form: str, characters: str) -> str:
    """``form`` with its letters and digits replaced in order."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in form)


def pseudonym(kind: str, value: str, permutation: Permutation, undo: bool = False) -> str | None:
    """The replacement for a value found as ``kind``, or None if the value is not valid.

    Card numbers of 16 digits count even if their check digit is wrong, and keep it as wrong as it was.
    """
    def permute(number: int, size: int) -> int:
        return permutation.apply(number, size, kind, undo)

    plain = re.sub(r"[^A-Za-z0-9]", "", value)
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1] and len(plain) != 16:
            return None
        payload = plain[0] + _permute_characters(plain[1:-1], permute)
        shift = (int(plain[-1]) - int(luhn_digit(plain[:-1]))) % 10
        return _fill(value, payload + str((int(luhn_digit(payload)) + shift) % 10))
    if kind == "iban":
        country, account = plain[:2], plain[4:]
        if iban_check(country, account) != plain[2:4]:
            return None
        account = _permute_characters(account, permute)
        return _fill(value, country + iban_check(country, account) + account)
    if kind == "phone":
        digits = len(plain)
        if digits < 9 or digits > 15:
            return None
        kept = max(1, digits - 9)  # The first digit tells the format.
        return _fill(value, plain[:kept] + _permute_characters(plain[kept:], permute))
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        number = permute(int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        form = DATE_FORMATS[next(c for c in value if not c.isdigit())]
        try:
            day = (dt.datetime.strptime(value, form).date() - FIRST_DAY).days
        except ValueError:
            return None
        return (FIRST_DAY + dt.timedelta(permute(day, DAYS))).strftime(form) if 0 <= day < DAYS else None
    if kind == "email":
        name, _, site = value.rpartition("@")
        site, _, top = site.rpartition(".")
        return f"{_permute_characters(name, permute)}@{_permute_characters(site, permute)}.{top}"
    head = re.match(r"AKIA|\w+\s*[=:]\s*\"?", value)[0]
    return head + _permute_characters(value[len(head):], permute)


def account_end(found: str) -> int:
    """Where an account number ends in a match that may have run on into the next words.

    Most countries' numbers have a fixed length.  Others end at the last group with which the check
    digits are right.
    """
    ends = [i + 1 for i, c in enumerate(found) if c.isalnum()]
    if length := IBAN_LENGTHS.get(found[:2]):
        return ends[min(length, len(ends)) - 1]
    for end in sorted((m.end() for m in re.finditer(r"[A-Z0-9]+", found)), reverse=True):
        plain = found[:end].replace(" ", "")
        if len(plain) > 4 and iban_check(plain[:2], plain[4:]) == plain[2:4]:
            return end
    return len(found)


def card_places(run: str) -> list[tuple[int, int]]:
    """Where card numbers stand in a run of digit groups, which may hold other numbers too.

    Numbers of 16 digits in their usual form come first, those that start like a card and are valid before
    others, then shorter cards in their issuers' groups, then the longest valid numbers of 13 to 19 digits that
    start and end with a group.  What decides first stays as it is in a pseudonym: form, first digit, validity.
    """
    def valid(a: int, b: int) -> bool:
        plain = re.sub(r"\D", "", run[a:b])
        return 13 <= len(plain) <= 19 and luhn_digit(plain[:-1]) == plain[-1]

    usual = sorted((m.span(1) for m in USUAL_CARD.finditer(run)), key=lambda place: (run[place[0]] not in "3456", not valid(*place)))
    issued = [m.span(1) for m in ISSUED_CARD.finditer(run) if valid(*m.span(1))]
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    others = [(a, b) for i, (a, _) in enumerate(groups) for _, b in groups[i:i + 19] if valid(a, b)]
    places: list[tuple[int, int]] = []
    for a, b in [*usual, *issued, *sorted(others, key=lambda place: place[0] - place[1])]:
        if all(b <= c or d <= a for c, d in places):
            places.append((a, b))
    if not places and len(re.sub(r"\D", "", run)) == 16:
        return [(0, len(run))]
    return sorted(places)


def _parts(run: str, permutation: Permutation) -> list[tuple[int, int, str]]:
    """The card numbers of a run of digit groups, and the dates and phone numbers beside them."""
    parts, at = [], 0
    for a, b in [*card_places(run), (len(run), len(run))]:
        parts += [(*m.span(), m.lastgroup) for m in BESIDE_CARDS.finditer(run, at, a)
                  if pseudonym(m.lastgroup, m[0], permutation) is not None]
        if a < b:
            parts.append((a, b, "card"))
        at = b
    return parts


def _replace_run(run: str, permutation: Permutation, undo: bool) -> tuple[str, list[tuple[int, int, str]]]:
    """A run with its parts replaced.  Each value gets the pseudonym that it has anywhere else."""
    parts, new = _parts(run, permutation), run
    for a, b, kind in parts:
        new = new[:a] + pseudonym(kind, new[a:b], permutation, undo) + new[b:]
    return new, parts


def replace_personal_data(text: str, permutation: Permutation, undo: bool = False) -> tuple[str, list[str]]:
    """The text with pseudonyms, and the kinds of the values replaced, in order."""
    kinds: list[str] = []
    done, at = [], 0
    while m := FOUND.search(text, at):
        done.append(text[at:m.start()])
        at = m.end()
        if m.lastgroup == "card":
            new, parts = _replace_run(m[0], permutation, undo)
            kinds += [kind for _, _, kind in parts]
        else:
            value = m[0]
            if m.lastgroup == "iban":
                value = value[:account_end(value)]
                at = m.start() + len(value)
            new = pseudonym(m.lastgroup, value, permutation, undo)
            if new is None:
                new = value
            else:
                kinds.append(m.lastgroup)
        done.append(new)
    return "".join([*done, text[at:]]), kinds


def pseudonymise(df: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``df`` with personal data in ``text`` replaced, and the ``replaced`` kinds in order.

    Values that fail their check (no such date, wrong account check digits) stay.  Null texts stay
    null with nothing replaced.  A column named ``replaced`` is overwritten; all others, whatever
    their names, are kept.  Repeated rows stay repeated; an empty table gives no rows.
    """
    key = hashlib.blake2b(secret.encode()).digest()

    @F.pandas_udf("text string, replaced array<string>")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        permutation = Permutation(key)
        for batch in batches:
            done = [(None, []) if t is None else replace_personal_data(t, permutation) for t in batch]
            yield pd.DataFrame(done, columns=["text", "replaced"])

    return (df.withColumn("_new", replace(F.col(text))).withColumn("replaced", F.col("_new.replaced"))
            .withColumn(text, F.col("_new.text")).drop("_new"))
