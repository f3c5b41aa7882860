"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

Pairs waiting to be merged sit in one bucket per merge rank.  A two-level bitmap marks
the buckets in use, so finding the lowest rank is two find-first-set steps however long
the pre-token is: a pre-token of n bytes costs O(n log n), never O(n * merges).  Positions
are nodes of a linked list; an entry whose pair has changed since it was queued is skipped.

Pre-tokens not seen before go through one queue together, as merges in one never touch
another: the lowest rank is then looked up once for all positions that wait at it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain

import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
GROUP_BITS = 8
CACHED_PIECES = 1_000_000
SPLIT_TOGETHER = 200_000
MERGED_TOGETHER = 20_000
BETWEEN = b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def in_groups(strings: Iterable[str], length: int) -> Iterator[list[str]]:
    """Neighbouring strings in lists that end once they hold ``length`` characters."""
    group, held = [], 0
    for string in strings:
        group.append(string)
        held += len(string)
        if held >= length:
            yield group
            group, held = [], 0
    if group:
        yield group


class RankQueue(dict[int, list[int]]):
    """Pair positions by merge rank, each rank's positions as a heap.

    Looking up a rank without positions adds it; ``remove`` it once its heap is empty.
    """

    def __init__(self) -> None:
        self.summary = 0
        self.groups: dict[int, int] = {}

    def __missing__(self, rank: int) -> list[int]:
        group = rank >> GROUP_BITS
        self.groups[group] = self.groups.get(group, 0) | 1 << (rank & (1 << GROUP_BITS) - 1)
        self.summary |= 1 << group
        bucket = self[rank] = []
        return bucket

    def lowest(self) -> int:
        group = (self.summary & -self.summary).bit_length() - 1
        bits = self.groups[group]
        return group << GROUP_BITS | (bits & -bits).bit_length() - 1

    def remove(self, rank: int) -> None:
        del self[rank]
        group = rank >> GROUP_BITS
        self.groups[group] ^= 1 << (rank & (1 << GROUP_BITS) - 1)
        if not self.groups[group]:
            self.summary ^= 1 << group


class ByteBpe:
    """Encoder and decoder for one rank table and split pattern.

    An empty text has no tokens.  Unpaired surrogates, which UTF-8 cannot hold, are
    encoded as the replacement character.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merges = {token: rank for token, rank in ranks.items() if len(token) > 1 and BETWEEN not in token}
        self.pairs = {tuple(token): rank for token, rank in self.merges.items() if len(token) == 2}
        self.bytes = {token[0]: rank for token, rank in ranks.items() if len(token) == 1} | {BETWEEN[0]: None}
        self.cache: dict[str, tuple[int, ...]] = {}

    def merge(self, pieces: list[bytes]) -> Iterator[tuple[int, ...]]:
        """Merge the bytes of each pre-token, lowest rank first and leftmost within a rank.

        A pre-token that is a token itself stays whole, whether merges lead to it or not.
        No merge crosses the byte between two pre-tokens, as no token in ``merges`` holds it.
        """
        rank_of = self.merges.get
        text = BETWEEN.join([b"", *pieces, b""])
        places = list(range(-1, len(text) + 2))
        before, after = places[:-2], places[2:]
        tokens = list(map(self.bytes.__getitem__, text))
        current = [*map(self.pairs.get, zip(text, text[1:])), None]
        queue = RankQueue()
        for i, rank in enumerate(current):
            if rank is not None:
                queue[rank].append(i)
        while queue:
            rank = lowest = queue.lowest()
            bucket = queue[rank]
            while bucket and lowest >= rank:
                i = heappop(bucket)
                if current[i] != rank:
                    continue
                tokens[i] = current[i]
                gone = after[i]
                after[i] = right = after[gone]
                before[right] = i
                tokens[gone] = current[gone] = None
                current[i] = merged = rank_of(text[i : after[right]])
                if merged is not None:
                    heappush(queue[merged], i)
                    if merged < lowest:
                        lowest = merged
                left = before[i]
                current[left] = merged = rank_of(text[left:right])
                if merged is not None:
                    heappush(queue[merged], left)
                    if merged < lowest:
                        lowest = merged
            if not bucket:
                queue.remove(rank)
        start = 1
        for piece in pieces:
            end = start + len(piece)
            whole = self.ranks.get(piece)
            yield tuple([t for t in tokens[start:end] if t is not None]) if whole is None else (whole,)
            start = end + 1

    def learn(self, pieces: Iterable[str]) -> None:
        """Put the token ids of pre-tokens into the cache."""
        for group in in_groups(pieces, MERGED_TOGETHER):
            self.cache.update(zip(group, self.merge([piece.encode("utf-8", "replace") for piece in group])))

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """Token ids of each text, in order."""
        cache = self.cache
        for group in in_groups(texts, SPLIT_TOGETHER):
            split = list(map(self.split, group))
            new = set().union(*(set(pieces).difference(cache) for pieces in split))
            if len(cache) + len(new) > CACHED_PIECES:
                cache.clear()
                new = set().union(*split)
            self.learn(new)
            for pieces in split:
                yield list(chain.from_iterable(map(cache.__getitem__, pieces)))

    def encode(self, text: str) -> list[int]:
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def shared_coder(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast[ByteBpe]:
    """One coder per Python worker, so its cache of pieces serves all tasks of that worker.

    The vocabulary is the only part that travels, so its size does not grow with the texts.
    """
    return spark.sparkContext.broadcast(ByteBpe(ranks))
