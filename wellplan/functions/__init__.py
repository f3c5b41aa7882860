"""Column expressions used by the operators and jobs."""

from wellplan.functions.dates import month_end
from wellplan.functions.text import (
    clean_text,
    compose_key,
    matches,
    normalize_name,
    replace_first,
    replace_first_in_order,
    to_number,
    tokens,
    word,
)

__all__ = [
    "clean_text",
    "compose_key",
    "matches",
    "month_end",
    "normalize_name",
    "replace_first",
    "replace_first_in_order",
    "to_number",
    "tokens",
    "word",
]
