"""Personal data: find and mask addresses, card numbers, phone numbers and identifiers.

Regular expressions propose spans, checks confirm them (value ranges, digit counts, the
Luhn sum for cards, the remainder modulo 97 for bank accounts), and words near a span raise
its score. Email, network address, card and phone spans stand once they are confirmed;
bank accounts and social security numbers must also reach ``MIN_SCORE``, so a number of the
same shape without such context is left alone.

All patterns read a text in linear time, so one very long run of digits or letters does no
harm. A null or empty text has no spans. Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
BASE_KINDS = KINDS[:4]
MIN_SCORE = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

# Characters of a bank account number by country code, as registered under ISO 13616.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern(groups: str, rest: str) -> re.Pattern[str]:
    return re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){%s}%s(?![A-Za-z0-9])" % (groups, rest))


_IBANS = {code: _iban_pattern(str(length // 4 - 1), " ?[A-Z0-9]{%d}" % (length % 4) if length % 4 else "")
          for length, codes in _IBAN_LENGTHS.items() for code in codes.split()}
_OTHER_IBAN = _iban_pattern("2,7", "(?: ?[A-Z0-9]{1,3})?")  # country codes that are not registered

# Score of a confirmed span without context, and the words that raise it when they stand
# within CONTEXT_CHARS before it or half as many after it.
_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}
_CONTEXT = {
    "email": ("mail", "email", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "carte", "karte", "tarjeta"),
    "phone": ("phone", "telephone", "call", "tel", "mobile", "fax", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security", "tax id"),
}
# Context words count as whole words, also with an s at their end.
_CONTEXT_WORDS = {kind: re.compile(rf"(?<!\w)(?:{'|'.join(words)})s?(?!\w)", re.IGNORECASE) for kind, words in _CONTEXT.items()}
_LONGEST = max(len(word) for words in _CONTEXT.values() for word in words) + 2
CONTEXT_CHARS = 48
CONTEXT_GAIN = 0.3

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international bank account number leaves the remainder 1."""
    moved = account[4:] + account[:4]
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # The name before an @ is found by walking left from it, which keeps long runs linear.
    at = text.find("@")
    done = 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # The country sets the length, so words and numbers that follow are not taken in.
    start = _IBAN_START.search(text)
    while start:
        found = _IBANS.get(start[0][:2], _OTHER_IBAN).match(text, start.start())
        confirmed = found and passes_mod97(found[0].replace(" ", ""))
        if confirmed:
            yield found.span()
        start = _IBAN_START.search(text, found.end() if confirmed else start.end())


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = _digits(found)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


_CHECKED = {
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, lambda found: 9 <= len(_digits(found)) <= 15),
    "ssn": (_SSN, lambda found: True),
}


def _score(text: str, kind: str, start: int, end: int) -> float:
    words, after = _CONTEXT_WORDS[kind], end + CONTEXT_CHARS // 2
    near = words.search(text, max(0, start - CONTEXT_CHARS), start)
    if not near:
        near = words.search(text, end, after + _LONGEST)
        near = near if near and near.start() < after else None
    return min(1.0, _SCORES[kind] + CONTEXT_GAIN * bool(near))


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of one text, by start and then by the order of ``KINDS``."""
    if not text:
        return []
    spans = [("email", start, end) for start, end in _emails(text)] + [("iban", start, end) for start, end in _ibans(text)]
    for kind, (pattern, confirmed) in _CHECKED.items():
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if confirmed(m[0])]
    scored = [(kind, start, end, _score(text, kind, start, end)) for kind, start, end in spans]
    kept = [span for span in scored if span[0] in BASE_KINDS or span[3] >= MIN_SCORE]
    return sorted(kept, key=lambda span: (span[1], KINDS.index(span[0])))


def mask_spans(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; spans that overlap become
    one mask, named after the first. A null text stays null."""
    spans = find_spans(text)
    if not spans:
        return text
    parts, at, i = [], 0, 0
    while i < len(spans):
        kind, start, end, _ = spans[i]
        i += 1
        while i < len(spans) and spans[i][1] < end:
            end = max(end, spans[i][2])
            i += 1
        parts += [text[at:start], f"[{kind.upper()}]"]
        at = end
    return "".join([*parts, text[at:]])


def personal_spans(text: Column) -> Column:
    """The personal data of a text column as an array of (kind, start, end, score)."""

    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([find_spans(text) for text in texts], dtype=object)

    return F.pandas_udf(find, SPANS).asNondeterministic()(text)


def without_personal_data(text: Column) -> Column:
    """A text column with its personal data masked."""

    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([mask_spans(text) for text in texts], dtype=object)

    return F.pandas_udf(mask, "string").asNondeterministic()(text)
