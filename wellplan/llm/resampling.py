"""Draw documents in proportion to how much they resemble a target set.

Texts are reduced to hashed counts of words and word pairs.  How much more often a bucket
occurs in the target than in the corpus gives its gain, the mean gain of a document's
features gives its weight, and the highest of weight plus Gumbel noise are a weighted draw
without replacement.

Most features of a corpus are a few frequent ones.  Their checksums are computed once: every
task gets the checksum state of each frequent word, from which a pair's checksum goes on, and
the bucket of each frequent pair.  Rare features are hashed on the spot.  Either way leads
to the same bucket, so totals and weights are exact whatever the tables hold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm.frames import cut, text_struct
from wellplan.llm.words import plain_words
from wellplan.operators.numbering import first_n, global_row_number

BUCKETS = 10_000
FREQUENT_WORDS = 20_000
FREQUENT_PAIRS = 50_000


@dataclass(frozen=True)
class FrequentFeatures:
    """Checksum states of frequent words and buckets of frequent pairs."""

    words: dict[bytes, int]
    pairs: dict[tuple[bytes, bytes], int]
    buckets: int

    def buckets_of(self, words: list[bytes]) -> np.ndarray:
        """Bucket of every word, then of every pair of neighbours."""
        state, bucket = self.words.get, self.pairs.get
        single = [crc32(word) if (known := state(word)) is None else known for word in words]
        double = [
            crc32(b" " + pair[1], before) if (known := bucket(pair)) is None else known
            for pair, before in zip(zip(words, words[1:]), single)
        ]
        return np.array(single + double, np.int64) % self.buckets


def _count_frequent(most: int):
    """Per task: its most frequent words and pairs with their counts.

    Whenever ``4 * most`` features are held, those counted no more than the median are forgotten.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = plain_words(text or "")
                for held, features in zip(counts, (words, map(b" ".join, zip(words, words[1:])))):
                    held.update(features)
                    if len(held) > 4 * most:
                        median = sorted(held.values())[len(held) // 2]
                        kept = {feature: count for feature, count in held.items() if count > median}
                        held.clear()
                        held.update(kept)
        for size, held in enumerate(counts, 1):
            top = dict(held.most_common(most))
            yield pa.RecordBatch.from_pydict(
                {
                    "size": pa.array([size] * len(top), pa.int32()),
                    "feature": pa.array(top.keys(), pa.binary()),
                    "count": pa.array(top.values(), pa.int64()),
                }
            )

    return run


def frequent_features(
    texts: DataFrame, buckets: int = BUCKETS, words: int = FREQUENT_WORDS, pairs: int = FREQUENT_PAIRS
) -> FrequentFeatures:
    """Tables of the most frequent words and pairs of all rows of ``texts``."""
    counted = texts.mapInArrow(_count_frequent(max(words, pairs)), "size int, feature binary, count long")
    totals = cut(counted.groupBy("size", "feature").agg((-F.sum("count")).alias("below")))

    def top(size: int, most: int) -> list[bytes]:
        rows = first_n(totals.where(F.col("size") == size), ["below", "feature"], most)
        return [bytes(row["feature"]) for row in rows.select("feature").collect()]

    return FrequentFeatures(
        {word: crc32(word) for word in top(1, words)},
        {tuple(pair.split()): crc32(pair) % buckets for pair in top(2, pairs)},
        buckets,
    )


def bucket_totals(texts: DataFrame, frequent) -> np.ndarray:
    """Exact number of features per bucket over all rows of ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features: FrequentFeatures = frequent.value
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                totals += np.bincount(features.buckets_of(plain_words(text or "")), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "count": pa.array(totals[used])})

    summed = texts.mapInArrow(run, "bucket long, count long").groupBy("bucket").agg(F.sum("count"))
    totals = np.zeros(frequent.value.buckets, np.int64)
    for bucket, count in summed.collect():
        totals[bucket] = count
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in target and corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def _noise(doc: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise drawn from the seed and the document's key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc.cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(drawn)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    percent: int = 25,
    least_words: int = 20,
    seed: int = 7,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words.

    Returns ``doc``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document:
    ranks count from 1 at the highest score, ties going to the smaller key, and are null for
    documents that were not drawn.  A null text has no words; a text without words has weight
    0.  Rows with the same key are separate documents with the same noise, and a null key
    comes after all others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    texts, wanted = rows.select("text"), target.select(F.col(target_text).cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_features(texts, buckets))
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_totals(texts, frequent), bucket_totals(wanted, frequent)))

    def scanner():
        features, gain = frequent.value, gains.value

        def scan(value: str) -> tuple:
            words = plain_words(value)
            found = features.buckets_of(words)
            return len(words), len(found), int(gain[found].sum()) // max(1, len(found))

        return scan

    schema = T.StructType().add("n_words", "long").add("n_features", "long").add("weight", "long")
    weighed = rows.select("doc", text_struct(scanner, schema)(F.col("text")).alias("w")).select("doc", "w.*")
    scored = cut(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc"), seed)))
    eligible = F.col("n_words") >= least_words
    drawn = percent * scored.where(eligible).count() // 100
    ordered = scored.withColumns({"too_short": ~eligible, "below": -F.col("score")})
    ranked = global_row_number(ordered, ["too_short", "below", "doc"], out="place")
    return ranked.select(
        "doc", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank")
    )
