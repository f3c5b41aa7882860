"""Near duplicates by SimHash and meet-in-the-middle ball hashing.

Two fingerprints within d bits meet halfway: flipping at most d/2 bits of each gives a
common variant, so every fingerprint sends all its variants within half the radius and
only equal variants are compared.  An odd radius leaves one bit over.  Fingerprints are
then read with one of ``d`` equal blocks blanked out: some block holds a differing bit, and
without it an even distance remains.  A pair that meets in several places is kept in one.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm.components import connected_components
from wellplan.llm.frames import cut, text_struct, unused_name

BITS = 64
SEED = 42


def fingerprint(text: str, words: int = 3) -> int:
    """Signed 64-bit SimHash over shingles of ``words`` words, repeats included.

    Words are what ASCII white space separates, with A to Z in lower case.  A shorter text
    is one shingle; a text without words has fingerprint zero.
    """
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(shingle, SEED) for shingle in map(b" ".join, shingles)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int = 3) -> Column:
    """Fingerprint of each whole text; a null text counts as empty."""
    scanner = text_struct(
        lambda: lambda value: (fingerprint(value, words),), T.StructType().add("fingerprint", "long")
    )
    return scanner(text)["fingerprint"]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def _blanked_blocks(radius: int) -> list[int]:
    """Bits to blank out, one block per reading of the fingerprint."""
    if radius % 2 == 0:
        return [0]
    edges = [BITS * i // radius for i in range(radius + 1)]
    return [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]


def close_pairs(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprint`` values at most ``radius`` bits apart.

    Each pair comes once: from the first blanked block that leaves an even remainder small
    enough, and from the variant that takes the lower half of its bits from ``b``.
    """
    half = radius // 2
    blocks = _blanked_blocks(radius)
    masks = []
    for number, blank in enumerate(blocks):
        open_bits = [1 << i for i in range(BITS) if not blank >> i & 1]
        flips = [sum(c) for size in range(half + 1) for c in combinations(open_bits, size)]
        masks.append(
            F.struct(
                F.lit(number).alias("block"),
                F.lit(_signed(~blank & (1 << BITS) - 1)).alias("open"),
                F.array(*map(F.lit, map(_signed, flips))).alias("flips"),
            )
        )
    variants = (
        prints.select("fingerprint")
        .select("fingerprint", F.explode(F.array(*masks)).alias("m"))
        .select(
            "fingerprint",
            F.col("m.block").alias("block"),
            F.col("fingerprint").bitwiseAND(F.col("m.open")).alias("shown"),
            F.explode("m.flips").alias("flip"),
        )
        .select("fingerprint", "block", F.col("shown").bitwiseXOR(F.col("flip")).alias("variant"))
    )
    a, b = variants.alias("a"), variants.alias("b")
    left, right = F.col("a.fingerprint"), F.col("b.fingerprint")
    differing = left.bitwiseXOR(right)

    def outside(blank: int) -> Column:
        return differing.bitwiseAND(F.lit(_signed(~blank & (1 << BITS) - 1)))

    here = reduce(
        lambda later, item: F.when(F.bit_count(outside(item[1])) <= 2 * half, F.lit(item[0])).otherwise(later),
        reversed(list(enumerate(blocks))),
        F.lit(-1),
    )
    shown = reduce(
        lambda later, item: F.when(F.col("a.block") == item[0], outside(item[1])).otherwise(later),
        enumerate(blocks),
        F.lit(0).cast("long"),
    )
    lower, rest = F.lit(0).cast("long"), shown
    for taken in range(half):
        lowest = F.when(rest == F.lit(-(1 << BITS - 1)), rest).otherwise(rest.bitwiseAND(-rest))
        lower = F.when(F.bit_count(shown) > 2 * taken, lower.bitwiseOR(lowest)).otherwise(lower)
        rest = rest.bitwiseXOR(lowest)
    opened = reduce(
        lambda later, item: F.when(
            F.col("a.block") == item[0], left.bitwiseAND(F.lit(_signed(~item[1] & (1 << BITS) - 1)))
        ).otherwise(later),
        enumerate(blocks),
        left,
    )
    meeting = (
        (F.col("a.variant") == F.col("b.variant"))
        & (F.col("a.block") == F.col("b.block"))
        & (left < right)
        & (F.bit_count(differing) <= radius)
        & (F.col("a.block") == here)
        & (F.col("a.variant") == opened.bitwiseXOR(lower))
    )
    return a.join(b, meeting).select(left.alias("a"), right.alias("b"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key reachable over links, a document's own without any.
    Equal fingerprints are compared once, whatever number of copies carries them.
    """
    marked = cut(docs.select(F.col(key).alias("doc"), fingerprints(F.col(text), words).alias("fingerprint")))
    distinct = cut(marked.groupBy("fingerprint").agg(F.min("doc").alias("first")))
    groups = connected_components(close_pairs(distinct, radius))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"
    )
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    resolved = cut(named.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(resolved, "fingerprint").select(
        F.col("doc").alias(key), "fingerprint", "component_id"
    )


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, radius: int = 3) -> DataFrame:
    """The document with the smallest key of each near-duplicate group, with all its columns.

    Rows with the same key are one document and stay or go together.  A null key is no
    smallest one: such a document goes if its group has another, and stays otherwise.
    """
    first = unused_name(docs, "first_of_group")
    groups = near_duplicates(docs, key, text, words, radius)
    firsts = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias(first)).distinct()
    return docs.join(firsts, docs[key].eqNullSafe(firsts[first]), "left_semi")
