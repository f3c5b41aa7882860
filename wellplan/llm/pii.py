"""Personal data by anchor expansion.

An Aho-Corasick automaton finds the characters and cues that personal data cannot do
without: at-signs, plus signs, digits, URL schemes and account cues.  A small parser then
expands from each anchor to the boundaries of the value and validates it.  Text between
anchors is never looked at twice, so the cost follows the text and not its layout.

Kinds ``email``, ``ip``, ``card`` and ``phone`` never overlap within their kind and are
found leftmost first; a value that fails its check is passed over as a whole.  ``login``
(a URL with a user name before its host) and ``iban`` (an account number behind the cue, as
long as its country prescribes and with a right check sum) come on top.
"""

from __future__ import annotations

import re
from itertools import product

import ahocorasick
from pyspark.sql import Column
from pyspark.sql import types as T

from wellplan.llm.frames import text_struct

KINDS = ("email", "ip", "card", "phone", "login", "iban")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
ADDRESS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
IBAN = re.compile(r"(?i:iban)[ :.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
# Characters of an account number by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
        27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor, kind in {"@": "at", "+": "plus", "://": "scheme"}.items():
        found.add_word(anchor, (kind, len(anchor)))
    for cue in map("".join, product("iI", "bB", "aA", "nN")):
        found.add_word(cue, ("iban", len(cue)))
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Check sum of payment cards: every second digit from the right counts double."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Check sum of international account numbers: letters count 10 to 35, country last."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def account_length(run: str) -> int:
    """Characters of ``run``, spaces included, that its country's account numbers have.

    All of them for a country without a known length, and 0 when there are too few.
    """
    places = [i for i, c in enumerate(run) if c != " "]
    size = IBAN_LENGTHS.get(run[:2], len(places))
    return places[size - 1] + 1 if size <= len(places) else 0


def _small(part: str) -> bool:
    short = part.lstrip("0")
    return len(short) <= 3 and int(short or 0) <= 255


def _count_digits(text: str) -> int:
    return sum("0" <= c <= "9" for c in text)


def personal_data(text: str, anchors: ahocorasick.Automaton | None = None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every value, by kind as listed in ``KINDS``, then start."""
    found: list[tuple[str, int, int]] = []
    passed = dict.fromkeys(KINDS, 0)
    run_end = 0
    for last, (anchor, size) in (anchors or _automaton()).iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at < run_end:
                continue
            run_end = DIGITS.match(text, at).end()
            if at >= passed["ip"] and (match := ADDRESS.match(text, at)):
                passed["ip"] = match.end()
                if all(map(_small, match.groups())):
                    found.append(("ip", *match.span()))
            if at >= passed["card"] and (match := CARD.match(text, at)):
                passed["card"] = match.end()
                digits = match[0].replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", *match.span()))
        elif anchor == "at":
            start = at
            while start > passed["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (match := DOMAIN.match(text, at + 1)):
                passed["email"] = match.end()
                found.append(("email", start, match.end()))
        elif anchor == "plus":
            if at >= passed["phone"] and (match := PHONE.match(text, at)):
                passed["phone"] = match.end()
                if 9 <= _count_digits(match[0]) <= 15:
                    found.append(("phone", *match.span()))
        elif anchor == "scheme":
            if match := LOGIN.match(text, last + 1):
                found.append(("login", *match.span()))
        elif match := IBAN.match(text, at):
            size = account_length(match[1])
            if size and passes_mod_97(match[1][:size].replace(" ", "")):
                found.append(("iban", match.start(1), match.start(1) + size))
    found.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
    return found


def _scanner():
    anchors = _automaton()

    def scan(text: str) -> tuple:
        return ([{"kind": k, "start": s, "end": e} for k, s, e in personal_data(text, anchors)],)

    return scan


SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
_spans = text_struct(_scanner, T.StructType().add("spans", T.ArrayType(SPAN)))


def personal_data_spans(text: Column) -> Column:
    """Array of ``(kind, start, end)`` structs; positions are code points, end exclusive."""
    return _spans(text)["spans"]
