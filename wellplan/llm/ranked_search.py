"""Best documents for each item of a query set, by reversed search.

The index is built over the items, not over the documents: it lists, for every term of any
item, the items that hold it.  It is small, so every task gets a copy and streams its
documents through it once.  A task keeps a bounded heap of the best documents per item, and
the heaps of all tasks are merged in two rounds.  Documents are never indexed or shuffled.

An item set too large for one index is cut into blocks by item, each with an index of
bounded size; every block reads the documents again.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm.decontaminate import text_words
from wellplan.llm.frames import cut
from wellplan.llm.words import plain_words

BEST = 20
INDEX_ENTRIES = 1_000_000
MERGE_PARTS = 64

Postings = dict[bytes, tuple[int, np.ndarray, np.ndarray]]


class Hit:
    """A document on an item's heap; the smaller of two hits is the one to give up first."""

    __slots__ = ("score", "doc")

    def __init__(self, score: int, doc: object):
        self.score = score
        self.doc = (doc is None, doc)

    def __lt__(self, other: Hit) -> bool:
        return (self.score, other.doc) < (other.score, self.doc)


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def item_terms(items: DataFrame, item: str, text: str) -> DataFrame:
    """``item``, ``term`` and its ``times`` in the item's text."""
    terms = items.select(F.col(item).alias("item"), F.explode(text_words(F.col(text))).alias("term"))
    return terms.groupBy("item", "term").agg(F.count(F.lit(1)).alias("times"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[bytes]]]:
    for batch in batches:
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist(), strict=True):
            yield doc, plain_words(text or "")


def _document_counts(terms):
    """Per task: how many documents hold each term, and (as terms -1 and -2) how many hold any
    term and how many terms there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, filled, length = Counter(), 0, 0
        for _, words in _texts(batches):
            holding.update(terms.value.keys() & set(words))
            filled += bool(words)
            length += len(words)
        counts = {terms.value[term]: count for term, count in holding.items()} | {-1: filled, -2: length}
        yield pa.RecordBatch.from_pydict(
            {"term": pa.array(counts.keys(), pa.int32()), "count": pa.array(counts.values(), pa.int64())}
        )

    return run


def _heaps(index, items: int, documents: int, length: int, best: int):
    """Per task: the best documents of every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings: Postings = index.value
        heaps: list[list[Hit]] = [[] for _ in range(items)]
        enough = np.ones(items, np.int64)
        kind = None
        for batch in batches:
            kind = batch["doc"].type
            for doc, words in _texts([batch]):
                scores = np.zeros(items, np.int64)
                if words:
                    slack = 12 * (75 + 25 * len(words) * documents // length)
                    for term, times in Counter(words).items():
                        if term in postings:
                            weight, holders, repeats = postings[term]
                            scores[holders] += repeats * (weight * (10**9 * times // (1000 * times + slack)))
                for item in np.flatnonzero(scores >= enough).tolist():
                    heap, hit = heaps[item], Hit(int(scores[item]), doc)
                    if len(heap) < best:
                        heapq.heappush(heap, hit)
                    else:
                        heapq.heappushpop(heap, hit)
                    if len(heap) == best:
                        enough[item] = heap[0].score
        for item, heap in enumerate(heaps):
            if heap:
                yield pa.RecordBatch.from_pydict(
                    {
                        "place": pa.array([item] * len(heap), pa.int32()),
                        "doc": pa.array([hit.doc[1] for hit in heap], kind),
                        "score": pa.array([hit.score for hit in heap], pa.int64()),
                    }
                )

    return run


def _best(hits: DataFrame, group: list[str | Column], best: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search(docs: DataFrame, terms: DataFrame, best: int) -> DataFrame:
    """Best documents for the items of ``terms``, whose index every task can hold."""
    spark = docs.sparkSession
    held = terms.withColumn("term", F.encode("term", "utf-8")).toArrow().to_pydict()
    places = {item: place for place, item in enumerate(dict.fromkeys(held["item"]))}
    numbers = {term: number for number, term in enumerate(dict.fromkeys(held["term"]))}
    counted = docs.mapInArrow(_document_counts(spark.sparkContext.broadcast(numbers)), "term int, count long")
    counts = dict(counted.groupBy("term").agg(F.sum("count")).collect())
    documents, length = counts.get(-1, 0), counts.get(-2, 0)
    holders: dict[bytes, list[tuple[int, int]]] = {term: [] for term in numbers}
    for item, term, times in zip(held["item"], held["term"], held["times"], strict=True):
        holders[term].append((places[item], times))
    index: Postings = {
        term: (term_weight(documents, counts.get(numbers[term], 0)), *np.array(each, np.int64).T)
        for term, each in holders.items()
    }
    doc = T.StructField("doc", docs.schema["doc"].dataType)
    schema = T.StructType([T.StructField("place", T.IntegerType()), doc, T.StructField("score", T.LongType())])
    search = _heaps(spark.sparkContext.broadcast(index), len(places), documents, length, best)
    part = F.pmod(F.xxhash64("doc"), F.lit(MERGE_PARTS))
    hits = _best(_best(docs.mapInArrow(search, schema), ["place", part], best), ["place"], best)
    named = T.StructType([T.StructField("place", T.IntegerType()), terms.schema["item"]])
    items = spark.createDataFrame([(place, item) for item, place in places.items()], named)
    return hits.join(items, "place").select("item", "rank", "doc", "score")


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    best: int = BEST,
    index_entries: int = INDEX_ENTRIES,
) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: ``item``, ``rank``, ``doc``, ``score``.

    A document's score sums, over the item's terms with repeats, the term's weight times a
    share that grows with its occurrences and falls with the document's length.  All whole
    texts count; scores are integers above zero and ties go to the smaller key, a null key
    last.  Rows of ``items`` with the same item are one item with the terms of them all.  Null
    and empty texts have no terms: such documents are never found, such items find nothing.
    """
    terms = cut(item_terms(items, item, item_text))
    sizes = terms.agg(F.count(F.lit(1)).alias("terms"), F.count_distinct(F.struct("item")).alias("items")).first()
    blocks = max(1, math.ceil((sizes["terms"] + best * sizes["items"]) / index_entries))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    return reduce(DataFrame.union, (_search(rows, terms.where(block == b), best) for b in range(blocks)))
