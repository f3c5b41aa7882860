"""General DataFrame operators, usable on any table."""

from wellplan.operators.aggregation import (
    pivot_positions,
    repeat_groups,
)
from wellplan.operators.cleaning import (
    classify,
    clean_cells,
    drop_incomplete,
    in_set,
    normalize_columns,
    null_columns,
    null_counts,
    split_incomplete,
    timestamps_first,
)
from wellplan.operators.numbering import (
    first_n,
    global_row_number,
    group_row_number,
    running_max_before,
)
from wellplan.operators.relational import (
    fan_out,
    first_per_key,
    lookup_first,
    update_from,
)

__all__ = [
    "classify",
    "clean_cells",
    "drop_incomplete",
    "fan_out",
    "first_n",
    "first_per_key",
    "global_row_number",
    "group_row_number",
    "in_set",
    "lookup_first",
    "normalize_columns",
    "null_columns",
    "null_counts",
    "pivot_positions",
    "repeat_groups",
    "running_max_before",
    "split_incomplete",
    "timestamps_first",
    "update_from",
]
