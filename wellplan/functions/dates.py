"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellplan.functions.text import col_of


def month_end(c: str | Column) -> Column:
    """Last calendar day of the month of a date or timestamp; time of day ignored."""
    return F.last_day(F.to_date(col_of(c)))
