"""Toxicity by a subsequence string kernel, robust against gapped and stretched insults.

The kernel counts the character subsequences two strings share, each weighted by how far
it is spread, so ``id-iot``, ``i.d.i.o.t`` and ``idiooot`` stay close to ``idiot``.  A
Nystroem map over landmark strings turns it into features for a linear support vector
machine.  A weighted sum of kernel values against fixed landmarks is itself one weight per
subsequence, so scoring a text needs a table lookup and never the landmarks.

Labels belong to whole texts while insults are single words: training looks for the words
of a toxic text that explain its label, and every word of a clean text is a clean example.
A text scores as its worst word; letters set apart by spaces are read as one word too.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from sys import intern

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplan.llm.frames import text_struct, unused_name

SUBSEQUENCES = tuple(
    steps
    for width in (2, 3)
    for steps in {
        2: [(a, b) for a in range(1, 5) for b in range(a + 1, 5)],
        3: [(a, b, c) for a in range(1, 5) for b in range(a + 1, 5) for c in range(b + 1, 5)],
    }[width]
)
DECAY = 0.6
TABLE = 1 << 21
LONGEST = 48
OVERLAP = 8
CACHED_WORDS = 300_000


def text_words(text: str) -> set[str]:
    """Distinct lower-case words without punctuation, and runs of single letters joined up."""
    words = text.lower().split()
    distinct = {w if w.isalnum() else "".join(filter(str.isalnum, w)) for w in set(words)}
    distinct.discard("")
    if sum(len(w) == 1 for w in distinct) > 2:
        for single, run in groupby(words, key=lambda w: len(w) == 1):
            if single and len(letters := "".join(run)) > 2:
                distinct.add(letters)
    return distinct


def stretched(word: str) -> list[str]:
    """``word`` with one letter doubled or one foreign letter put in, at every place."""
    return [word[:i] + extra + word[i:] for i in range(1, len(word)) for extra in (word[i], "x")]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slot, weight and word index of every subsequence of ``words``.

    A word longer than ``LONGEST`` characters is read in overlapping parts.  Weights of a
    part are scaled to unit length, which keeps long words from outweighing short ones.
    """
    parts, owner = [], []
    for i, word in enumerate(words):
        marked = f"^{word}$"
        for start in range(0, max(1, len(marked) - OVERLAP), LONGEST - OVERLAP):
            parts.append(marked[start : start + LONGEST])
            owner.append(i)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    width = int(sizes.max(initial=0)) + 5
    flat = np.frombuffer("".join(p.ljust(width, "\0") for p in parts).encode("utf-32-le", "replace"), np.uint32)
    letters = flat.reshape(len(parts), width).astype(np.int64)
    slots, weights, rows = [], [], []
    for steps in SUBSEQUENCES:
        code = letters[:, : width - 4]
        inside = code > 0
        for step in steps:
            following = letters[:, step : width - 4 + step]
            inside = inside & (following > 0)
            code = code * 1_000_003 + following
        row, column = np.nonzero(inside)
        code = code[row, column]
        slots.append((code ^ code >> 23) % TABLE)
        weights.append(np.full(len(row), DECAY ** steps[-1]))
        rows.append(row)
    slot, weight, row = map(np.concatenate, (slots, weights, rows))
    norm = np.sqrt(np.bincount(row, weight**2, len(parts)))
    return slot, weight / np.maximum(norm, 1e-12)[row], np.stack([row, np.array(owner, np.int64)[row]])


def score_words(table: np.ndarray, words: list[str]) -> np.ndarray:
    """Decision value of each word: that of its worst part."""
    best = np.full(len(words), -np.inf)
    for start in range(0, len(words), 4000):
        slot, weight, row = subsequences(words[start : start + 4000])
        parts = np.bincount(row[0], weight * table[slot])
        owner = np.zeros(len(parts), np.int64)
        owner[row[0]] = row[1]
        np.maximum.at(best, start + owner, parts)
    return best


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per subsequence slot, and the logistic curve from worst word to score."""

    table: np.ndarray
    slope: float
    offset: float

    def score(self, worst: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30))))


def _features(words: list[str], landmarks: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Kernel values of ``words`` against landmarks given as rows over slots ``columns``."""
    out = np.zeros((len(words), len(landmarks)), np.float64)
    for start in range(0, len(words), 200):
        slot, weight, row = subsequences(words[start : start + 200])
        at = np.minimum(np.searchsorted(columns, slot), len(columns) - 1)
        known = columns[at] == slot
        sparse = np.zeros((min(200, len(words) - start), len(columns)), np.float32)
        np.add.at(sparse, (row[1][known], at[known]), weight[known])
        out[start : start + 200] = sparse @ landmarks.T
    return out


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(20):
        wrong = y * (x @ w) < 1
        active = x[wrong] * cost[wrong, None]
        new = np.linalg.solve(np.eye(len(w)) + active.T @ x[wrong], active.T @ y[wrong])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _fit_table(bad: list[str], clean: list[str], landmarks: int, random: np.random.Generator) -> np.ndarray:
    chosen = [*random.permutation(bad)[: landmarks // 2], *random.permutation(clean)[: landmarks // 2]]
    slot, weight, row = subsequences([str(w) for w in chosen])
    columns, at = np.unique(slot, return_inverse=True)
    rows = np.zeros((len(chosen), len(columns)), np.float32)
    np.add.at(rows, (row[1], at), weight)
    values, vectors = np.linalg.eigh(rows.astype(np.float64) @ rows.T + 1e-6 * np.eye(len(chosen)))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    bad = bad + [s for w in random.permutation(bad)[:landmarks] for s in stretched(str(w))]
    x = _features(bad + clean, rows, columns) @ root
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.array([1.0] * len(bad) + [-1.0] * len(clean))
    cost = np.where(y > 0, 10.0 * max(1.0, len(clean) / len(bad) / 10), 10.0)
    w = _fit_machine(x, y, cost)
    table = np.zeros(TABLE, np.float32)
    table[columns] = (root @ w[:-1]) @ rows
    return table


def _fit_curve(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve through smoothed targets, so separable examples keep it finite."""
    high, low = (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)
    target = np.where(toxic, high, low)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)
    x = np.stack([worst, np.ones(len(worst))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(
            (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
            x.T @ (weight * (target - p)) - 1e-3 * w,
        )
        w = w + np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


def train(
    examples: Iterable[tuple[Iterable[str], int]],
    landmarks: int = 256,
    seed: int = 7,
    clean_words: int = 6000,
    hard_words: int = 3000,
) -> ToxicityModel:
    """Fit on pairs of a text's distinct words and its label; a third only sets the logistic curve.

    A word is blamed when several toxic texts and no clean one have it, where near copies of
    a text count once, or when it is the likeliest culprit of its text.  Without both kinds
    of examples every text scores as the share of toxic ones.

    The machine is fitted on at most ``clean_words`` words of clean texts, drawn at random,
    and in each pass on the ``hard_words`` that the last one came closest to blaming; every
    clean word is scored to find those.
    """
    random = np.random.default_rng(seed)
    bags: dict[bool, list[frozenset[str]]] = {True: [], False: []}
    counts = {True: 0, False: 0}
    seen: set[str] = set()
    for distinct, toxic in examples:
        label, words = bool(toxic), frozenset(map(intern, distinct))
        if words:
            counts[label] += 1
            if label or counts[label] % 3 == 0:
                bags[label].append(words)
            else:
                seen |= words
    if min(counts.values()) < 3:
        share = (counts[True] + 1) / (counts[True] + counts[False] + 2)
        return ToxicityModel(np.zeros(TABLE, np.float32), 0.0, float(np.log(share / (1 - share))))
    held_toxic, fit_toxic = bags[True][::3], bags[True][1::3] + bags[True][2::3]
    innocent = sorted(seen)
    shared: dict[str, int] = {}
    for bag in fit_toxic:
        suspects = bag - seen
        copied = 2 * len(suspects & shared.keys()) > len(suspects) > 4
        for word in suspects:
            shared[word] = shared.get(word, 0) + (not copied)
    blamed = {max(sorted(bag - seen), key=shared.__getitem__) for bag in fit_toxic if bag - seen}
    blamed = {w for w in blamed if shared[w] > 1} or blamed or set(fit_toxic[0])
    blamed |= {w for w, texts in shared.items() if texts >= max(5, len(fit_toxic) / 100)}
    examples_clean = [str(w) for w in random.permutation(innocent)[:clean_words]]
    for _ in range(3):
        table = _fit_table(sorted(blamed), examples_clean, landmarks, random)
        suspects = sorted(shared)
        values = dict(zip(suspects, score_words(table, suspects), strict=True)) if suspects else {}
        hardest = np.array(innocent)[np.argsort(-score_words(table, innocent))[:hard_words]]
        limit = score_words(table, [str(hardest[0])])[0]
        blamed |= {max(sorted(bag - seen), key=values.__getitem__) for bag in fit_toxic if bag - seen}
        blamed |= {w for w, v in values.items() if v > limit}
        examples_clean = sorted({*examples_clean[:clean_words], *map(str, hardest)})
    table = _fit_table(sorted(blamed), examples_clean, landmarks, random)
    held = held_toxic + bags[False]
    worst = np.array([score_words(table, sorted(bag)).max() for bag in held])
    slope, offset = _fit_curve(worst, np.arange(len(held)) < len(held_toxic))
    return ToxicityModel(table, slope, offset)


def train_on(
    docs: DataFrame, labels: DataFrame, key: str, text: str, toxic: str, per_class: int = 2000
) -> ToxicityModel:
    """Fit on at most ``per_class`` texts of each label, drawn by the hash of ``key``.

    Keys and labels alone decide the sample, so texts are never shuffled beyond it, and only
    their distinct words reach the driver.  A key labelled both ways counts as toxic; of several texts
    with one key the greatest is used.  Rows without a key or label are left out.
    """
    present = docs.select(F.col(key).alias("key")).distinct()
    known = (
        labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
        .where(F.col("toxic").isNotNull())
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .join(present, "key", "left_semi")
        .withColumn("order", F.xxhash64(F.col("key").cast("string")))
    )
    clean, bad = (known.where(F.col("toxic") == label).orderBy("order").limit(per_class) for label in (0, 1))
    texts = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(clean.union(bad)), "key")
        .groupBy("toxic", "order", "key")
        .agg(F.max("text").alias("text"))
    )
    schema = T.StructType().add("words", T.ArrayType(T.StringType()))
    words = text_struct(lambda: lambda text: (sorted(text_words(text)),), schema)
    rows = texts.select("toxic", "order", words(F.col("text"))["words"].alias("words")).collect()
    return train((row["words"], row["toxic"]) for row in sorted(rows, key=lambda row: (row["toxic"], row["order"])))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; one without words scores lowest."""

    def scanner():
        cache: dict[str, float] = {}
        lowest = model.score(-1.5)

        def scan(value: str) -> tuple:
            words = text_words(value)
            if len(cache) > CACHED_WORDS:
                cache.clear()
            if new := list(words.difference(cache)):
                cache.update(zip(new, score_words(model.table, new).tolist(), strict=True))
            return (model.score(max(map(cache.__getitem__, words))) if words else lowest,)

        return scan

    return text_struct(scanner, T.StructType().add("score", "double"))(text)["score"]


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Documents whose score is below ``threshold``, with all their columns."""
    score = unused_name(docs, "toxicity")
    return docs.withColumn(score, toxicity_score(model, F.col(text))).where(F.col(score) < threshold).drop(score)
