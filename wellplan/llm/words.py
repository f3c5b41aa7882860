"""Words of a text as UTF-8 bytes, split without a pattern."""

from __future__ import annotations

import string

_LETTERS = string.ascii_letters.encode()
_KEPT = set(string.digits.encode()) | set(_LETTERS) | set(range(0x80, 0x100))
_TABLE = bytes(b if b in _KEPT else 0x20 for b in range(0x100)).translate(
    bytes.maketrans(_LETTERS, _LETTERS.lower())
)


def plain_words(text: str) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A to Z in lower case."""
    return text.encode("utf-8", "replace").translate(_TABLE).split()
