"""Column expressions for text: cleaning, tokens, keys, first-match replacement, numbers.

Every function returns a ``Column`` built from Spark's own expressions, so the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of white space, a dash or a slash: each occurrence becomes one space.
CLEAN_PATTERN = r"\s+|-|/"

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Surrounding white space that number parsing ignores.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Replace each white-space run, ``-`` and ``/`` by a single space; no trimming."""
    return F.regexp_replace(col_of(c), CLEAN_PATTERN, " ")


def as_text(c: str | Column, data_type: str) -> Column:
    """Render a value as text: integers in plain digits, timestamps to the second."""
    c = col_of(c)
    if data_type == "timestamp_ntz":
        # Its own text, as a format call would first read it in the session's time zone.
        return F.substring(c.cast("string"), 1, 19)
    if data_type == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if data_type in ("double", "float"):
        return number_text(c)
    return c.cast("string")


def number_text(c: str | Column) -> Column:
    """A double as short text: ``7500.0`` becomes ``7500``, ``2.08`` stays ``2.08``."""
    t = col_of(c).cast("string")
    return F.when(t.endswith(".0"), F.substring(t, F.lit(1), F.length(t) - 2)).otherwise(t)


def dash_slash_to_space(c: str | Column) -> Column:
    """Replace every ``-`` and ``/`` by a space, one for one."""
    return F.translate(col_of(c), "-/", "  ")


def tokens(c: str | Column) -> Column:
    """Split at every single space; doubled spaces give empty tokens."""
    return F.split(col_of(c), " ", -1)


def word(tok: Column, n: int) -> Column:
    """The n-th token (1-based); a negative n counts from the end; null when absent."""
    return F.try_element_at(tok, F.lit(n))


def first_char(c: Column) -> Column:
    return F.substring(c, 1, 1)


def na_text(c: Column) -> Column:
    """A key part: its text, or ``NA`` when it is null."""
    return F.coalesce(c.cast("string"), F.lit("NA"))


def compose_key(parts: Sequence[str | Column], sep: str = "_") -> Column:
    """Join the parts with ``sep``; a null part is written ``NA``."""
    return F.concat_ws(sep, *[na_text(col_of(p)) for p in parts])


def replace_first(c: str | Column, old: str, new: str) -> Column:
    """Replace only the first occurrence of the literal ``old`` by ``new``."""
    c = col_of(c)
    pos = F.instr(c, old)
    return F.when(pos > 0, F.overlay(c, F.lit(new), pos, F.lit(len(old)))).otherwise(c)


def replace_first_in_order(c: str | Column, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply :func:`replace_first` pair after pair, each on the previous result."""
    out = col_of(c)
    for old, new in pairs:
        out = replace_first(out, old, new)
    return out


def to_number(c: str | Column) -> Column:
    """Text to double; surrounding spaces ignored; anything but a plain number is null."""
    t = F.regexp_replace(col_of(c).cast("string"), EDGE_SPACE_PATTERN, "")
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def any_pattern(c: str | Column, patterns: Sequence[str]) -> Column:
    """True when the text matches any of the unanchored regular expressions."""
    c = col_of(c)
    if not patterns:
        return F.lit(False)
    return c.rlike("|".join(f"(?:{p})" for p in patterns))


def matches(c: str | Column, any_of: Sequence[str], none_of: Sequence[str] = ()) -> Column:
    """Matches one of ``any_of`` and none of ``none_of``; a null text never matches."""
    c = col_of(c)
    cond = any_pattern(c, any_of)
    if none_of:
        cond = cond & ~any_pattern(c, none_of)
    return F.coalesce(cond, F.lit(False))


_R_ILLEGAL = re.compile(r"[^A-Za-z0-9._]")


def csv_header_name(raw: str) -> str:
    """What a headed-CSV reader that repairs names makes of a raw header."""
    return _R_ILLEGAL.sub(".", raw)


def normalize_name(raw: str, csv_names: bool = True) -> str:
    """Lower-case column name from an export header.

    With ``csv_names`` every character other than a letter, digit, ``.`` or ``_`` first
    becomes ``.``.  Then ``-``, ``(``, ``)`` and ``%`` are deleted, space, ``.`` and ``/``
    become ``_``, and the result is lower-cased.
    """
    name = csv_header_name(raw) if csv_names else raw
    name = name.replace("-", "")
    name = name.replace(" ", "_")
    name = name.replace(".", "_")
    name = name.replace("(", "").replace(")", "")
    name = name.replace("/", "_")
    name = name.replace("%", "")
    return name.lower()


def header_name(c: str | Column) -> Column:
    """:func:`normalize_name` with ``csv_names``, as an expression over a column of headers."""
    return F.lower(F.regexp_replace(col_of(c), "[^A-Za-z0-9_]", "_"))
