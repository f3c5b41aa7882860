"""Aggregations: sums, first appearances, repeats and the positional pivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def repeat_groups(df: DataFrame, exclude: Sequence[str], order: str) -> DataFrame:
    """Group rows equal in every column but ``exclude`` (nulls equal to nulls).

    Gives the group's columns, ``first_row`` (smallest ``order``) and ``copies``.
    """
    cols = [c for c in df.columns if c not in set(exclude)]
    return df.groupBy(*cols).agg(
        F.min(order).alias("first_row"), F.count(F.lit(1)).alias("copies")
    )


def pivot_positions(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    cells: Mapping[str, tuple[int, str]],
    max_position: int,
    count: str = "_rows",
) -> DataFrame:
    """One wide row per ``key`` from (position, column) cells.

    Rows are numbered within their group in ``order_by`` order; rows after
    ``max_position`` are ignored, and an absent row gives null.  The filter on
    ``row_number`` is pushed below the shuffle as a partial per-group limit, so a group
    of any size sends at most ``max_position`` rows per task to the exchange.
    ``count`` holds ``min(group size, max_position)``.
    """
    pos = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    top = df.withColumn("_wp_k", pos).filter(F.col("_wp_k") <= max_position)
    aggs = [
        F.max(F.when(F.col("_wp_k") == p, F.col(c))).alias(name) for name, (p, c) in cells.items()
    ]
    return top.groupBy(key).agg(*aggs, F.count(F.lit(1)).alias(count))
