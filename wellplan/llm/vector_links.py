"""Near-duplicate vectors by product quantisation over inverted lists.

Vectors are filed under their nearest coarse centroid; what is left of them is coded in
subspaces of a few dimensions, one byte each.  Only codes travel to the lists nearest to a
vector, where lookup tables estimate their cosines with the vectors filed there.  Vectors
are fetched for the candidates alone and compared exactly, in double precision.  Each code
carries the length of its own rounding error, so the estimate never drops a true link in a
list that is visited.

Centroids closer to each other than linked vectors can be are one list, so a dense group is
not scattered over more lists than its vectors visit.  How many lists a vector visits is
measured on trial links, and a link counts for both its ends when either visits the other.

Equal vectors are compared once.  A list is compared in blocks of bounded size, so no task
holds a whole list, and blocks report counts and spanning links instead of all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm.components import connected_components
from wellplan.llm.frames import cut

WIDTH = 4
CODES = 64
SAMPLE = 20_000
TRIALS = 2_000
FOUND = 0.99
PROBES = 12
BLOCK = 2048
ROUNDING = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """Coarse centroids, and per subspace its dimensions and codebook."""

    centroids: np.ndarray
    dimensions: list[np.ndarray]
    books: list[np.ndarray]


def _cluster(points: np.ndarray, count: int, random: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """K-means; a centroid that loses all its points stays where it was."""
    centers = points[random.permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centers)
        sizes = np.bincount(nearest, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, points)
        centers[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centers


def _nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half = 0.5 * (centers**2).sum(axis=1)
    parts = (points[start : start + 1024] for start in range(0, len(points), 1024))
    return np.concatenate([np.argmax(part @ centers.T - half, axis=1) for part in parts])


def _apart(centers: np.ndarray, sizes: np.ndarray, reach: float) -> np.ndarray:
    """The centers left when each, largest first, takes in those closer than ``reach``."""
    left = np.ones(len(centers), bool)
    for i in np.argsort(-sizes, kind="stable"):
        if left[i]:
            left[((centers - centers[i]) ** 2).sum(axis=1) < reach**2] = False
            left[i] = True
    return centers[left]


def fit(sample: np.ndarray, lists: int, threshold: float, seed: int = 11) -> Quantizer:
    """Fit on unit vectors; there are never more centroids or codes than vectors."""
    random = np.random.default_rng(seed)
    centroids = _cluster(sample, lists, random)
    sizes = np.bincount(_nearest(sample, centroids), minlength=len(centroids))
    centroids = _apart(centroids, sizes, np.sqrt(max(0.0, 2 - 2 * threshold)))
    rest = sample - centroids[_nearest(sample, centroids)]
    dimensions = np.array_split(np.arange(sample.shape[1]), -(-sample.shape[1] // WIDTH))
    return Quantizer(centroids, dimensions, [_cluster(rest[:, d], CODES, random) for d in dimensions])


def probes_needed(centroids: np.ndarray, units: np.ndarray, threshold: float, seed: int = 12) -> int:
    """Lists to visit so that a share ``FOUND`` of links at the threshold is found.

    Every vector gets a partner at just that cosine, moved along the difference of two
    other vectors, so partners spread the way the data does.
    """
    random = np.random.default_rng(seed)
    aside = units[random.permutation(len(units))] - units[random.permutation(len(units))]
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    aside = np.divide(aside, length, out=np.zeros_like(aside), where=length > 1e-9)
    ends = units, threshold * units + np.sqrt(max(0.0, 1 - threshold**2)) * aside
    ranks = []
    for start in range(0, len(units), 256):
        near = [end[start : start + 256] @ centroids.T - 0.5 * (centroids**2).sum(axis=1) for end in ends]
        one, other = (
            (near[i] > np.take_along_axis(near[i], near[1 - i].argmax(axis=1)[:, None], axis=1)).sum(axis=1)
            for i in (0, 1)
        )
        ranks.append(np.minimum(one, other))
    return int(np.quantile(np.concatenate(ranks), FOUND, method="higher")) + 1


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows in double precision at length one; scaled first, so no square over- or underflows."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _unpacked(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _filing(quantizer: Quantizer, probes: int, kind: str):
    """Column function: list, visited lists, code, coding error and packed form of a vector."""

    def file(rows: np.ndarray) -> pd.DataFrame:
        units = unit_rows(rows)
        near = units @ quantizer.centroids.T - 0.5 * (quantizer.centroids**2).sum(axis=1)
        visited = np.argsort(-near, axis=1, kind="stable")[:, :probes].astype(np.int32)
        rest = units - quantizer.centroids[visited[:, 0]]
        codes = np.zeros((len(rows), len(quantizer.books)), np.uint8)
        for k, (d, book) in enumerate(zip(quantizer.dimensions, quantizer.books, strict=True)):
            codes[:, k] = _nearest(rest[:, d], book)
            rest[:, d] -= book[codes[:, k]]
        return pd.DataFrame(
            {
                "list": visited[:, 0],
                "visits": list(visited),
                "code": [code.tobytes() for code in codes],
                "error": np.linalg.norm(rest, axis=1),
                "packed": [row.tobytes() for row in rows.astype(kind)],
            }
        )

    @F.pandas_udf("list int, visits array<int>, code binary, error double, packed binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = (batch.iloc[start : start + 1024] for start in range(0, len(batch), 1024))
            yield pd.concat([file(np.stack(part.to_numpy())) for part in parts], ignore_index=True)

    return run


def _spanning(a: np.ndarray, b: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id each row and column of the link matrix ``pairs`` reaches inside it."""
    top = np.iinfo(np.int64).max
    rows, columns = a.copy(), b.copy()
    while True:
        new_rows = np.minimum(rows, np.where(pairs, columns[None, :], top).min(axis=1, initial=top))
        new_columns = np.minimum(columns, np.where(pairs, new_rows[:, None], top).min(axis=0, initial=top))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _meet(quantizer: Quantizer, threshold: float, kind: str):
    """Which vectors of a block of a list, and which codes visiting it, may link at all."""

    def run(key: tuple, filed: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        x = unit_rows(_unpacked(filed["packed"], kind)).astype(np.float32) if len(filed) else np.zeros((0, 1))
        codes = _unpacked(asking["code"], "u1") if len(asking) else np.zeros((0, 1))
        hit, met = np.zeros(len(x), bool), np.zeros(len(codes), bool)
        if len(x) and len(codes):
            nodes, others = filed["node"].to_numpy(), asking["node"].to_numpy()
            needed = (threshold - ROUNDING - asking["error"].to_numpy()).astype(np.float32)
            homes, home = np.unique(asking["home"].to_numpy(), return_inverse=True)
            coarse = quantizer.centroids[homes].astype(np.float32) @ x.T
            tables = [
                book.astype(np.float32) @ x[:, d].T
                for d, book in zip(quantizer.dimensions, quantizer.books, strict=True)
            ]
            for start in range(0, len(codes), 256):
                part = slice(start, start + 256)
                about = coarse[home[part]]
                for table, code in zip(tables, codes[part].T, strict=True):
                    about += table[code]
                near = (about >= needed[part, None]) & (others[part, None] != nodes)
                met[part] = near.any(axis=1)
                hit |= near.any(axis=0)
        found = pd.concat([filed.loc[hit, ["node"]].assign(asks=False), asking.loc[met, ["node"]].assign(asks=True)])
        return found.assign(list=key[0], filed_block=key[1], asking_block=key[2])

    return run


def _link(lists: int, threshold: float, kind: str):
    """Link counts and spanning links between the candidates of one block, by exact cosines."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        queries, filed = rows[rows["asks"]], rows[~rows["asks"]]
        x, y = (unit_rows(_unpacked(side["packed"], kind)) for side in (queries, filed))
        ids, others = queries["node"].to_numpy(), filed["node"].to_numpy()
        linked = (x @ y.T >= threshold) & (ids[:, None] != others)
        links = linked @ filed["copies"].to_numpy()
        visited = np.zeros((len(y), lists), bool)
        np.put_along_axis(visited, np.stack(filed["visits"].to_numpy()), True, axis=1)
        one_way = linked & ~visited[:, queries["home"].to_numpy()].T
        links_back = queries["copies"].to_numpy() @ one_way
        spans, columns = _spanning(ids, others, linked)
        hit, met = links > 0, linked.any(axis=0)
        return pd.DataFrame(
            {
                "a": np.concatenate([ids[hit], others[met]]),
                "b": np.concatenate([spans[hit], columns[met]]),
                "links": np.concatenate([links[hit], links_back[met]]),
            }
        )

    return run


def _comparable(vector: Column, size: int, element: str) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero.

    Looking for NaN gives null, not false, where a component is null.
    """
    low, high = F.array_min(vector), F.array_max(vector)
    whole = ~F.array_contains(vector, F.lit(float("nan")).cast(element))
    finite = (low > float("-inf")) & (high < float("inf"))
    return F.coalesce((F.size(vector) == size) & whole & finite & ((low != 0) | (high != 0)), F.lit(False))


def _sample(valid: DataFrame, total: int) -> np.ndarray:
    """At most ``SAMPLE + TRIALS`` different unit vectors, drawn by hash, in random order.

    Rows far beyond the sample are left out before they are sorted.
    """
    order, span = F.xxhash64("id", "vector"), 1 << 40
    wanted = min(span, 2 * span * (SAMPLE + TRIALS) // total + 1)
    drawn = valid.where(F.pmod(order, F.lit(span)) < wanted).orderBy(order).limit(SAMPLE + TRIALS)
    rows = drawn.select("vector").toPandas()["vector"]
    if rows.empty:
        return np.zeros((0, 1))
    units = np.unique(unit_rows(np.stack(rows.to_numpy())), axis=0)
    return np.random.default_rng(10).permutation(units)


def linked_vectors(
    vectors: DataFrame, key: str, vector: str, threshold: float = 0.9, probes: int = PROBES
) -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every vector.

    ``key`` holds integers.  ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``; ``component_id`` is the smallest key reachable over links.  Every vector
    visits ``probes`` lists, or more where trial links need them.  A vector that
    is null, zero, holds a null or non-finite component, or is of another length than most,
    links with nothing.  Every row counts as a vector of its own, also where keys repeat; a
    null key is never the smallest.

    Centroids and codes are fitted on at most ``SAMPLE`` vectors, and the lists to visit
    measured on ``TRIALS`` more; all vectors are filed and compared.
    """
    item = vectors.schema[vector].dataType.elementType
    element, kind = ("float", "f4") if isinstance(item, T.FloatType) else ("double", "f8")
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast(f"array<{element}>").alias("vector"))
    common = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    most = common.orderBy(F.desc("count"), "size").first()
    usable = _comparable(F.col("vector"), most["size"] if most else 0, element)
    units = _sample(rows.where(usable), most["count"]) if most else []
    if not len(units):
        return _unlinked(rows, key)
    quantizer = fit(units[:SAMPLE], int(np.ceil(2 * np.sqrt(most["count"]))), threshold)
    probes = max(probes, probes_needed(quantizer.centroids, units[-TRIALS:], threshold))
    digest = F.xxhash64("vector").alias("digest"), F.xxhash64(F.lit("second"), "vector").alias("second")
    filed = cut(
        rows.where(usable)
        .groupBy(*digest, "vector")
        .agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("filed", _filing(quantizer, probes, kind)("vector"))
        .select("digest", "second", "least", "copies", "node", "filed.*")
    )
    asking = filed.select(
        *(F.col(name).alias(name) for name in ("node", "code", "error")),
        F.col("list").alias("home"),
        F.explode("visits").alias("list"),
    )
    sizes = (
        filed.select("list", F.lit(1).alias("filed"), F.lit(0).alias("asking"))
        .union(filed.select(F.explode("visits"), F.lit(0), F.lit(1)))
        .groupBy("list")
        .agg(*(F.ceil(F.sum(side) / BLOCK).cast("int").alias(side) for side in ("filed", "asking")))
        .where("filed > 0")
    )

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        """One copy of each row for every block it is compared with; there are ``SAMPLE`` lists at most."""
        return (
            side.join(F.broadcast(sizes), "list")
            .withColumn(f"{own}_block", F.pmod(F.xxhash64("node"), F.col(own)).cast("int"))
            .withColumn(f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .drop("filed", "asking")
        )

    cell = ["list", "filed_block", "asking_block"]
    candidates = cut(
        spread(filed.select("node", "packed", "list"), "filed", "asking")
        .groupBy(*cell)
        .cogroup(spread(asking, "asking", "filed").groupBy(*cell))
        .applyInPandas(
            _meet(quantizer, threshold, kind), "node long, asks boolean, list int, filed_block int, asking_block int"
        )
    )
    found = cut(
        candidates.join(filed.select("node", "packed", "copies", "visits", F.col("list").alias("home")), "node")
        .groupBy(*cell)
        .applyInPandas(_link(len(quantizer.centroids), threshold, kind), "a long, b long, links long")
    )
    grouped = connected_components(found.select("a", "b"))
    members = grouped.join(filed.select("node", "least"), "node")
    smallest = members.groupBy("component").agg(F.min("least").alias("component_id"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    resolved = (
        filed.select("digest", "second", "least", "copies", "node")
        .join(counts, "node", "left")
        .join(grouped.join(smallest, "component"), "node", "left")
        .select(
            "digest",
            "second",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "least").alias("component_id"),
        )
    )
    linked = rows.where(usable).select("id", *digest).join(resolved, ["digest", "second"])
    return linked.select(F.col("id").alias(key), "n_links", "component_id").union(_unlinked(rows.where(~usable), key))


def _unlinked(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(
        F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")
    )
