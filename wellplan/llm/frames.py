"""Shared plumbing: run a text function inside tasks, cut lineage, pick unused names."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.runtime import checkpoint_root


def text_struct(make: Callable[[], Callable[[str], tuple]], schema: T.StructType, once: bool = False) -> Callable[[Column], Column]:
    """Column function that turns a text into one struct of ``schema``.

    ``make`` runs once per task and returns the function applied to every text, so tables
    and caches it builds live as long as the task.  A null text is read as an empty one.

    Spark runs it once for a filter on its result and again for the result, in a Python process
    each.  With ``once`` it does not, as the function then counts as non-deterministic; refer
    to its result by a column name, since every other mention is a run of its own.
    """
    return texts_struct(lambda: partial(map, make()), schema, once)


def texts_struct(
    make: Callable[[], Callable[[Iterable[str]], Iterable[tuple]]], schema: T.StructType, once: bool = False
) -> Callable[[Column], Column]:
    """``text_struct`` for a function that takes many texts and gives a tuple for each, in order."""
    names = schema.fieldNames()

    @F.pandas_udf(schema)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scan = make()
        for texts in batches:
            rows = list(scan(text or "" for text in texts))
            yield pd.DataFrame(rows, columns=names)

    function = run.asNondeterministic() if once else run
    return lambda text: function(text.cast("string"))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
