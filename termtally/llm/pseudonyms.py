"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value is read as a number below the count of values of its format, and that number is
permuted by a keyed Feistel network (cycle-walking where the count is no product of two
equal halves).  So a pseudonym is a valid value again (card numbers and IBANs keep valid
check digits, dates stay dates), two different values never meet, and an equal value gets
an equal pseudonym in every document and every run with the same key.

No value is its own pseudonym: the permutation is pi^-1(pi(x) + 1).
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
LETTERS, HEX = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"

PATTERN = re.compile(
    r"""(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)
    |(?<![\w.])(?:
      (?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\d))
      |(?P<ymd>\d{4}([-/.])\d{1,2}\4\d{1,2}(?:(?!\w)|(?=[Tt]\d)))
      |(?P<dmy>\d{1,2}([-/.])\d{1,2}\6\d{4}(?!\w))
      |(?P<card>(?:\d{13,19}|\d{4}([ -])\d{4}\8\d{4}\8\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))
      |(?P<social>\d{3}-\d{2}-\d{4}(?!\w))
      |(?P<phone>\+\d++(?:[ .-]?\(\d{1,5}\)|[ .-]\d++){0,5}(?!\w)|(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?!\w))
      |(?P<iban>[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
    )
    |(?P<secret>(?i:token|key|secret|password)["']?\s*[:=]\s*["']?(?P<value>[0-9a-f]{16,}|[0-9A-F]{16,}))""",
    re.VERBOSE,
)
#: Country calling codes of one and two digits; all others have three.
SHORT_CODES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
    "81 82 84 86 90 91 92 93 94 95 98".split()
)
MOST_PHONE_DIGITS = 15
#: Texts with none of these hold nothing to replace.
_HINT = re.compile(r"[0-9@]")


class Pseudonyms:
    """Keyed permutations for each kind of value."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _walk(self, x: int, count: int, kind: str, rounds: range) -> int:
        half = max(1, ((count - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        back = rounds.step < 0
        while True:
            a, b = x >> half, x & mask
            for r in rounds:
                seen = a if back else b
                h = hashlib.blake2b(f"{kind} {count} {r} {seen}".encode(), key=self.key, digest_size=(half + 7) // 8)
                f = int.from_bytes(h.digest()) & mask
                a, b = (b ^ f, a) if back else (b, a ^ f)
            x = a << half | b
            if x < count:
                return x

    def permuted(self, x: int, count: int, kind: str) -> int:
        """Another number below ``count``, which must be 2 at least."""
        turned = (self._walk(x, count, kind, range(ROUNDS)) + 1) % count
        return self._walk(turned, count, kind, range(ROUNDS - 1, -1, -1))

    def symbols(self, text: str, kind: str) -> str:
        """Permute the digits among digits and the letters a-z, A-Z among letters, in place."""
        sets = [next((s for s in ("0123456789", LETTERS, LETTERS.upper()) if c in s), "") for c in text]
        x, count = 0, 1
        for c, s in zip(text, sets):
            if s:
                x, count = x * len(s) + s.index(c), count * len(s)
        if count < 2:
            return text
        x = self.permuted(x, count, kind + "".join(s[:1] or c for c, s in zip(text, sets)))
        out = []
        for c, s in zip(reversed(text), reversed(sets)):
            if s:
                x, i = divmod(x, len(s))
                c = s[i]
            out.append(c)
        return "".join(reversed(out))

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if luhn(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        body = str(self.permuted(int(digits[:-1]), 10 ** (len(digits) - 1), "card")).zfill(len(digits) - 1)
        new = iter(body + luhn(body))
        return re.sub(r"\d", lambda _: next(new), text)

    def ip(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.permuted(int.from_bytes(bytes(parts)), 1 << 32, "ip").to_bytes(4)))

    def date(self, text: str, year_first: bool) -> str | None:
        """Day and month keep their order; where only the other order is a date, that one counts."""
        mark = re.search(r"\D", text)[0]
        parts = text.split(mark)
        year, *rest = parts if year_first else [parts[2], *parts[:2]]
        orders = ((0, 1), (1, 0)) if year_first else ((1, 0), (0, 1))
        for month, day in orders:
            try:
                at = datetime.date(int(year), int(rest[month]), int(rest[day])).toordinal()
            except ValueError:
                continue
            if FIRST_DAY <= at <= LAST_DAY:
                new = datetime.date.fromordinal(FIRST_DAY + self.permuted(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"))
                rest[month], rest[day] = (str(n).zfill(len(p)) for n, p in ((new.month, rest[month]), (new.day, rest[day])))
                return mark.join([str(new.year), *rest] if year_first else [*rest, str(new.year)])
        return None

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        body = self.symbols(plain[4:], "iban")
        new = iter(plain[:2] + iban_check(plain[:2], body) + body)
        return "".join(c if c == " " else next(new) for c in text)

    def folded(self, text: str, kind: str) -> str:
        """Like ``symbols``, but equal for equal texts in any letter case; capitals stay where they are."""
        new = self.symbols(text.lower(), kind)
        return "".join(n.upper() if old.isupper() else n for old, n in zip(text, new))

    def email(self, text: str) -> str:
        """The name and the first part of the host change; the rest of the host stays."""
        name, host = text.split("@")
        first, dot, rest = host.partition(".")
        return f"{self.folded(name, 'name')}@{self.folded(first, 'host')}{dot}{rest}"

    def phone(self, text: str) -> str | None:
        """The digits after the country code change, however they are grouped.

        Groups that would make an international number too long belong to what follows it.
        """
        rest = ""
        if text[0] == "+":
            while sum(map(str.isdigit, text)) > MOST_PHONE_DIGITS and (cut := re.search(r"[ .-]*\(?\d+\)?$", text)) and cut.start():
                text, rest = text[: cut.start()], text[cut.start() :] + rest
        digits = re.sub(r"\D", "", text)
        if text[0] == "+" and not 8 <= len(digits) <= MOST_PHONE_DIGITS:
            return None
        code = next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_CODES), digits[:3]) if text[0] == "+" else ""
        new = iter(code + self.symbols(digits[len(code) :], f"phone{code}"))
        return re.sub(r"\d", lambda _: next(new), text) + rest

    def secret(self, text: str) -> str:
        at = HEX if text.lower() == text else HEX.upper()
        return format(self.permuted(int(text, 16), 16 ** len(text), "secret"), f"0{len(text)}{'x' if at == HEX else 'X'}")

    def replaced(self, text: str) -> tuple[str, int]:
        """The text with all validated values replaced, and how many there were."""
        found = 0

        def new(m: re.Match) -> str:
            nonlocal found
            kind, old = m.lastgroup, m[0]
            if m["value"]:
                out = old[: -len(m["value"])] + self.secret(m["value"])
            elif m["ymd"] or m["dmy"]:
                out = self.date(old, bool(m["ymd"]))
            elif m["social"]:
                out = self.symbols(old, "social")
            else:
                out = getattr(self, kind)(old)
            found += out is not None
            return old if out is None else out

        return PATTERN.sub(new, text), found


def luhn(digits: str) -> str:
    """The check digit that a card number with these first digits ends in."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, body: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02d}"


def pseudonymised(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """The documents with personal values in their texts replaced; all other columns stay.

    Replaced are e-mail addresses, IPv4 addresses, card numbers (valid check digit), IBANs
    (valid check digits), dates from 1900 to 2099, phone numbers written with separators or
    a plus sign, social security numbers and hexadecimal secrets after a word such as token,
    in capitals or not.
    One value in two notations (a phone number with other gaps, an address in capitals) gets one
    pseudonym.  Whoever has ``key`` can compute the values back, so it must stay secret.
    Numbers that fail their check stay.  A null text stays null.  ``count_column`` names a
    column to add with the number of values replaced.  Every row stays one row.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = key.encode()

    @F.arrow_udf("struct<text: string, n: int>")
    def replace(texts: pa.Array) -> pa.Array:
        names = Pseudonyms(secret)
        new, counts = [], []
        for t in texts.to_pylist():
            t, n = names.replaced(t) if t and _HINT.search(t) else (t, 0)
            new.append(t)
            counts.append(n)
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(counts, pa.int32())], ["text", "n"])

    out = docs.withColumn("__new", replace(F.col(text_column).cast("string")))
    if count_column:
        out = out.withColumn(count_column, F.col("__new.n"))
    return out.withColumn(text_column, F.col("__new.text")).drop("__new")
