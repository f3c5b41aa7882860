"""Lookups, keyed updates and multi-rule fan-out.

Lookups reduce the right side to one row per key with a partial (map-side) aggregate
first, so a join never multiplies rows and its small side is as small as it can be.
The joins are plain: Spark broadcasts a side it knows to be small and shuffles the rest, and
adaptive execution splits skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, on: Sequence[str], right_names: Mapping[str, str] | None = None) -> Column:
    names = right_names or {k: k for k in on}
    cond = None
    for k in on:
        c = left[k].eqNullSafe(right[names[k]])
        cond = c if cond is None else cond & c
    return cond


def first_per_key(right: DataFrame, on: Sequence[str], values: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key of ``on``: the ``values`` of the row first in ``order_by`` order."""
    if list(values) == list(order_by) and len(values) == 1:
        # The value is its own order: a plain minimum, hash-aggregated map-side.
        return right.groupBy(*on).agg(F.min(values[0]).alias(values[0]))
    order = F.struct(*[F.col(c) for c in order_by])
    picked = F.min_by(F.struct(*[F.col(v) for v in values]), order)
    return right.groupBy(*on).agg(picked.alias("_wp_first")).select(*on, "_wp_first.*")


def lookup_first(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    values: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``values`` from the first matching right row, else nulls; never multiplies rows."""
    firsts = first_per_key(right, on, values, order_by)
    renamed = firsts.select(*[F.col(k).alias(f"_wp_k_{k}") for k in on], *values)
    cond = _null_safe_on(left, renamed, on, {k: f"_wp_k_{k}" for k in on})
    joined = left.join(renamed, cond, "left")
    return joined.select(*[left[c] for c in left.columns], *[renamed[v] for v in values])


def update_from(
    target: DataFrame,
    source: DataFrame,
    target_key: str,
    source_key: str,
    mapping: Mapping[str, str],
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Overwrite ``target`` columns from the matching ``source`` row.

    ``mapping`` maps target column to source column.  On a matched row every mapped
    column takes the source value, a null included; ``constants`` are set on matched rows.
    Unmatched rows keep all their values.  ``source_key`` must be unique.

    A plain join: with updates read from a written table, Spark broadcasts them by file size.
    """
    constants = dict(constants or {})
    src_cols = list(dict.fromkeys(mapping.values()))
    aliased = source.select(
        F.col(source_key).alias("_wp_key"),
        F.lit(True).alias("_wp_hit"),
        *[F.col(c).alias(f"_wp_s_{i}") for i, c in enumerate(src_cols)],
    )
    index = {c: f"_wp_s_{i}" for i, c in enumerate(src_cols)}
    joined = target.join(aliased, target[target_key] == aliased["_wp_key"], "left")
    hit = F.coalesce(F.col("_wp_hit"), F.lit(False))
    types = dict(target.dtypes)
    out = []
    for c in target.columns:
        if c in mapping:
            new = F.col(index[mapping[c]]).cast(types[c])
            out.append(F.when(hit, new).otherwise(target[c]).alias(c))
        elif c in constants:
            out.append(F.when(hit, F.lit(constants[c]).cast(types[c])).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)


def fan_out(
    df: DataFrame,
    rules: Sequence[tuple[Column, Mapping[str, Column]]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One output row for every rule a row meets, in rule order, from a single scan.

    Each rule is (condition, {column: expression}); all rules must give the same
    columns.  A null condition counts as false.
    """
    names = list(rules[0][1].keys())
    for _, exprs in rules:
        if list(exprs.keys()) != names:
            raise ValueError("every rule must produce the same columns in the same order")
    branches = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(*[exprs[n].alias(n) for n in names]))
                for cond, exprs in rules
            ]
        )
    )
    cols = list(keep) if keep is not None else df.columns
    return df.select(*cols, F.explode(branches).alias("_wp_rule")).select(*cols, "_wp_rule.*")
