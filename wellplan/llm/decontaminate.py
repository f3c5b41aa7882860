"""Benchmark passages in documents, by a prefix-filtered set join.

A window of an item can only occur in a document that has all its shingles, so it is enough
to look for one: the window's rarest.  The join meets documents and windows on those
shingles alone, checks that the window fits between the ends of the document, and compares
the words of the few places left.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellplan.llm.frames import cut, unused_name

WINDOW = 10
LONGEST_SHINGLE = 3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_WINDOWS = 500_000


def text_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, with A to Z in lower case."""
    parts = F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER), BETWEEN_WORDS)
    return F.array_remove(parts, "")


def _shingle(words: Column, at: Column, size: int) -> Column:
    """Hash of ``size`` words from zero-based position ``at``; hashes of other sizes differ."""
    return F.xxhash64(F.lit(size), *(F.get(words, at + i) for i in range(size)))


def item_windows(items: DataFrame, item: str, text: str, window: int = WINDOW) -> DataFrame:
    """Distinct windows of each item: ``item`` and ``window``, an array of words.

    An item shorter than a window is one window; one without words has none.
    """
    words = items.select(F.col(item).alias("item"), text_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (
        words.where(F.size("words") > 0)
        .select("item", "words", F.explode(starts).alias("start"))
        .select("item", F.slice("words", F.col("start") + 1, window).alias("window"))
        .distinct()
    )


def _shingle_size(window: Column) -> Column:
    return F.least(F.size(window), F.lit(LONGEST_SHINGLE))


def rarest_shingles(windows: DataFrame) -> DataFrame:
    """Each distinct window with its items, rarest ``shingle`` and that one's ``offset``.

    A shingle is as long as its window allows.  Rarity is the number of windows with the
    shingle; ties go to the one with more letters.
    """
    each = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    each = each.withColumn("size", _shingle_size(F.col("window")))
    offsets = F.sequence(F.lit(0), F.size("window") - F.col("size"))
    shingle = reduce(
        lambda other, size: F.when(F.col("size") == size, _shingle(F.col("window"), F.col("offset"), size)).otherwise(other),
        range(1, LONGEST_SHINGLE + 1),
        F.lit(None).cast("long"),
    )
    shingles = each.select("window", "items", "size", F.explode(offsets).alias("offset")).select(
        "window",
        "items",
        "offset",
        shingle.alias("shingle"),
        F.length(F.array_join(F.slice("window", F.col("offset") + 1, F.col("size")), "")).alias("letters"),
    )
    known = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("windows"))
    order = F.struct("windows", -F.col("letters"), "offset")
    return (
        shingles.join(known, "shingle")
        .groupBy("window")
        .agg(F.min_by(F.struct("items", "shingle", "offset"), order).alias("r"))
        .select("window", "r.*")
    )


def occurrences(docs: DataFrame, windows: DataFrame, key: str, text: str, block: int = BLOCK_WINDOWS) -> DataFrame:
    """Places where windows occur: ``key``, ``start``, ``end`` (in words) and ``items``.

    The windows are dealt by item into blocks of about ``block``, each broadcast for one pass
    over the documents, so a task never holds more whatever the size of the benchmark.
    """
    windows = cut(windows)
    sizes = windows.groupBy(_shingle_size(F.col("window"))).count().collect()
    blocks = max(1, math.ceil(sum(count for _, count in sizes) / block))
    words, at = F.col("words"), F.col("at")
    shingles = F.array(*(_shingle(words, at, size) for size in sorted(size for size, _ in sizes) or [1]))
    places = (
        docs.select(F.col(key).alias(key), text_words(F.col(text)).alias("words"))
        .select(key, "words", F.posexplode_outer("words").alias("at", "word"))
        .select(key, "words", "at", (F.explode(shingles) if len(sizes) > 1 else shingles[0]).alias("shingle"))
    )
    start = at - F.col("offset")
    length = F.size("window")
    fits = (start >= 0) & (start + length <= F.size("words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")

    def found(number: int) -> DataFrame:
        rare = cut(rarest_shingles(windows.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number)))
        return (
            places.join(F.broadcast(rare), "shingle")
            .where(fits & same)
            .select(key, start.alias("start"), (start + length).alias("end"), "items")
        )

    return reduce(DataFrame.union, map(found, range(blocks)))


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the spans, which are sorted by start."""
    begin = F.struct(F.lit(0).alias("count"), F.lit(0).alias("upto"))

    def step(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], state["upto"]), F.lit(0))
        return F.struct(
            (state["count"] + new).alias("count"), F.greatest(state["upto"], span["end"]).alias("upto")
        )

    return F.aggregate(spans, begin, step, lambda state: state["count"])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside a benchmark window, and ``items``.

    Documents without hits, null texts included, have no hits and an empty list of items.
    """
    found = occurrences(docs, item_windows(benchmark, item, item_text, window), key, text, block)
    hits = found.groupBy(key).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    sizes = docs.select(F.col(key).alias(key), F.size(text_words(F.col(text))).cast("long").alias("n_words"))
    none = F.array().cast(hits.schema["items"].dataType)
    return sizes.join(hits, key, "left").select(
        key,
        "n_words",
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without any benchmark window, with all their columns.

    Rows with the same key, null included, are one document and go together.
    """
    name = unused_name(docs, "contaminated_key")
    found = occurrences(docs, item_windows(benchmark, "item_id", "text"), key, text)
    bad = found.select(F.col(key).alias(name)).distinct()
    return docs.join(bad, docs[key].eqNullSafe(bad[name]), "left_anti")
