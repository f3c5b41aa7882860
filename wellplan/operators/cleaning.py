"""Row and column cleaning: completeness, cell text, names, casts, classification.

All operators are narrow transformations (no shuffle) except :func:`null_counts`, which
is one global aggregate with map-side partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from wellplan.functions.text import as_text, clean_text, col_of, normalize_name


def _data_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def complete_condition(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when none of ``columns`` (default: all) is null.  Empty text is a value."""
    cols = list(columns) if columns is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column; NaN is a value."""
    return df.filter(complete_condition(df, columns))


def null_columns(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Array of the names of the null columns, in table order."""
    cols = list(columns) if columns is not None else df.columns
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))


def split_incomplete(
    df: DataFrame, columns: Sequence[str] | None = None, out: str = "null_columns"
) -> tuple[DataFrame, DataFrame]:
    """Split into (complete rows, incomplete rows with the list of their null columns)."""
    complete = drop_incomplete(df, columns)
    quarantined = df.filter(~complete_condition(df, columns)).withColumn(
        out, null_columns(df, columns)
    )
    return complete, quarantined


def clean_cells(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every column but ``keep`` becomes text, then white-space runs, dashes and slashes
    each become one space.  Nulls stay null; nothing is trimmed."""
    types = dict(df.dtypes)
    exprs = []
    for c in df.columns:
        if c in keep:
            exprs.append(F.col(c))
        else:
            exprs.append(clean_text(as_text(F.col(c), types[c])).alias(c))
    return df.select(*exprs)


def normalize_columns(df: DataFrame, csv_names: bool = True) -> DataFrame:
    """Rename columns to lower-case job names; two headers giving one name is an error."""
    names = [normalize_name(c, csv_names) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both map to {name!r}")
        seen[name] = raw
    return df.toDF(*names)


def column_name_report(df: DataFrame, csv_names: bool = True) -> DataFrame:
    """One row per column: ``pos`` (1-based), ``raw_name`` and the normalized ``name``."""
    normalized = normalize_columns(df, csv_names)
    rows = [(i, raw, new) for i, (raw, new) in enumerate(zip(df.columns, normalized.columns), start=1)]
    return df.sparkSession.createDataFrame(rows, "pos int, raw_name string, name string")


def timestamps_first(df: DataFrame) -> DataFrame:
    """Move date and timestamp columns to the front, keeping order within each group."""
    temporal = (TimestampType, TimestampNTZType, DateType)
    first = [f.name for f in df.schema.fields if isinstance(f.dataType, temporal)]
    rest = [f.name for f in df.schema.fields if not isinstance(f.dataType, temporal)]
    return df.select(*first, *rest)


def classify(
    cases: Sequence[tuple[Column, Column | str | float]], default: Column | str | float | None
) -> Column:
    """First true condition picks the value; a null condition falls through."""
    expr = None
    for cond, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def in_set(c: str | Column, values: Sequence, negate: bool = False) -> Column:
    """Set membership that is never null: a null value is simply not in the set."""
    member = F.coalesce(col_of(c).isin(list(values)), F.lit(False))
    return ~member if negate else member


def null_counts(df: DataFrame, columns: Sequence[str] | None = None, with_rows: bool = False) -> DataFrame:
    """One row per column: ``column``, ``nulls`` (and ``rows``), from a single aggregate."""
    cols = list(columns) if columns is not None else df.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    wide = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    keep = ["rows"] if with_rows else []
    return wide.select(F.inline(pairs), *keep)
