"""Order-dependent operators: gap-free numbering, per-group positions, sorts, first n,
and running maxima.

A plain ``row_number()`` over an unpartitioned window moves the whole table into one task.
Here the sort keys alone are range-partitioned first (sampled bounds, so a hot leading key is
split across many partitions), which gives the first key and the row count of every range: a
table of at most ``spark.sql.shuffle.partitions`` rows.  With these bounds fixed, each row's
range follows from its key, so the full rows are shuffled and sorted once, and a row's number
is its place in its range plus the rows of the ranges before.  No copy of the table is
written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

_B = "_wp_part"
_K = "_wp_key"
# Column metadata that tells how many rows a numbering gave numbers to.
_ROWS = "numbered_rows"


def sort_key(c: str | Column) -> Column:
    """Ascending with nulls last, unless the column already carries an order."""
    if isinstance(c, str):
        return F.col(c).asc_nulls_last()
    return c


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _comparable(order_by: Sequence[str]) -> Column:
    """A struct that compares like the columns sort: ascending, nulls last."""
    parts = [(F.col(c).isNull().alias(f"absent{i}"), F.col(c).alias(f"value{i}")) for i, c in enumerate(order_by)]
    return F.struct(*[column for pair in parts for column in pair])


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of a table's sort keys in order.  Rows with equal keys are in the same range."""

    order_by: tuple[str, ...]
    # How many rows come before each range, and in all.
    before: list[int]
    rows: int
    # The same as one array for Spark, with the ``first`` key of each range.
    starts: Column

    def find(self, df: DataFrame, out: str) -> DataFrame:
        """``df`` with the place of each row's range, by binary search among the first keys."""
        found = df.withColumns({_K: _comparable(self.order_by), out: F.lit(0)})
        step = 1 << max(0, len(self.before) - 1).bit_length()
        while step := step >> 1:
            middle = F.col(out) + F.lit(step)
            later = F.get(self.starts, middle)["first"] <= F.col(_K)
            found = found.withColumn(out, F.when(later, middle).otherwise(F.col(out)))
        return found.drop(_K)


def key_ranges(df: DataFrame, order_by: Sequence[str], partitions: int | None = None) -> KeyRanges:
    """Cut the sort keys of ``df`` into even ranges, shuffling only the keys.

    The keys are cached meanwhile, as Spark reads them twice: to sample the bounds, then to
    deal them out.
    """
    keys = df.select(*order_by).persist()
    sizes = (
        keys.repartitionByRange(_partitions(df, partitions), *map(sort_key, order_by))
        .withColumns({_B: F.spark_partition_id(), _K: _comparable(order_by)})
        .groupBy(_B)
        .agg(F.min(_K).alias("first"), F.count(F.lit(1)).alias("rows"))
    )
    ranges = sorted(sizes.collect(), key=lambda r: r[_B])
    keys.unpersist()
    before = [0, *accumulate(r["rows"] for r in ranges)]
    total = before.pop()
    item = StructType([sizes.schema["first"]]).add("before", LongType())
    starts = [(r["first"], b) for r, b in zip(ranges, before, strict=True)]
    table = df.sparkSession.createDataFrame([(starts,)], StructType().add("starts", ArrayType(item)))
    return KeyRanges(tuple(order_by), before, total, table.scalar())


def _number(df: DataFrame, ranges: KeyRanges, out: str, start: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(_B).orderBy(*map(sort_key, ranges.order_by)))
    number = (F.get(ranges.starts, F.col(_B))["before"] + place + F.lit(start - 1)).cast("long")
    found = ranges.find(df, _B).repartitionById(max(1, len(ranges.before)), _B)
    return found.withColumn(out, number).drop(_B).withMetadata(out, {_ROWS: ranges.rows})


def numbered_rows(df: DataFrame, column: str) -> int | None:
    """How many rows were numbered into ``column``, known without reading ``df``.

    None when :func:`global_row_number` did not make it.  Stored tables keep the figure, and so
    do filters and unions, after which it is no longer the number of rows.
    """
    return df.schema[column].metadata.get(_ROWS)


def global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    out: str = "n",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number all rows ``start .. start + N - 1`` in ``order_by`` order without gaps.

    The key should be unique; among equal keys the numbers are gap-free but arbitrary.  The
    rows come back in order: sorted within each partition, and partition after partition.
    ``df`` is read for its keys first and then as a whole, so it must give the same rows both
    times.
    """
    return _number(df, key_ranges(df, order_by, partitions), out, start)


def group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    out: str = "pos",
    numbered: str | None = None,
) -> DataFrame:
    """Position 1..k of each row within its group of ``keys``, in ``order_by`` order.

    Built from a global numbering over ``keys + order_by`` minus the group's first
    number, so one group holding most rows never lands in a single task.  Pass
    ``numbered`` when ``df`` already carries such a global number.
    """
    tmp = numbered or "_wp_global"
    if numbered is None:
        df = global_row_number(df, [*keys, *order_by], out=tmp)
    renamed = {k: f"_wp_g{i}" for i, k in enumerate(keys)}
    firsts = df.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(
        F.min(tmp).alias("_wp_group_first")
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(renamed[k]))
        cond = c if cond is None else cond & c
    res = df.join(firsts, cond).withColumn(out, F.col(tmp) - F.col("_wp_group_first") + 1)
    res = res.drop("_wp_group_first", *renamed.values())
    return res.drop(tmp) if numbered is None else res


def first_n(df: DataFrame, order_by: Sequence[str], n: int, out: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their place ``1..n``.

    Only the key ranges that hold them are shuffled and sorted.
    """
    ranges = key_ranges(df, order_by)
    used = sum(before < n for before in ranges.before)
    if used < len(ranges.before):
        df = df.where(_comparable(order_by) < F.get(ranges.starts, F.lit(used))["first"])
    return _number(df, ranges, out, start=1).filter(F.col(out) <= n)


def running_max_before(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    partitions: int | None = None,
    dense: bool = False,
) -> DataFrame:
    """For each row, the greatest ``value`` among rows with a smaller integer ``order``.

    Rows are cut into equal-width ranges of ``order``; the range maxima form a table of
    at most ``partitions`` rows whose running maximum is broadcast back, and each range
    is scanned by its own window task.  ``order`` must be unique.  Equal-width ranges are
    even only when ``order`` has no large gaps (file positions); with ``dense`` the rows
    are first numbered 1..N in ``order`` order, so the ranges are even for any order.
    """
    if dense:
        numbered = global_row_number(df, [order], out="_wp_dense", partitions=partitions)
        return running_max_before(numbered, "_wp_dense", value, out, partitions).drop("_wp_dense")
    p = _partitions(df, partitions)
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"))
    width = F.greatest(F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(p)), F.lit(1))
    # One-row bounds table joined on a constant: bounded broadcast, no shuffle.
    bounds = bounds.select(F.lit(1).alias("_wp_one"), "lo", width.alias("_wp_w"))
    tagged = (
        df.withColumn("_wp_one", F.lit(1))
        .join(F.broadcast(bounds), "_wp_one")
        .withColumn(_B, F.floor((F.col(order) - F.col("lo")) / F.col("_wp_w")))
        .drop("_wp_one", "lo", "_wp_w")
    )
    range_max = tagged.groupBy(_B).agg(F.max(value).alias("_wp_rmax"))
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    prior = range_max.select(_B, F.max("_wp_rmax").over(before).alias("_wp_prior"))
    inside = Window.partitionBy(_B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        tagged.withColumn("_wp_inside", F.max(value).over(inside))
        .join(F.broadcast(prior), _B)
        .withColumn(out, F.greatest("_wp_prior", "_wp_inside"))
        .drop(_B, "_wp_prior", "_wp_inside")
    )
