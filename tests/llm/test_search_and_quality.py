"""Ranked search, repetition rules and resampling against plain versions, on small rows made up
for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from wellplan.llm import ranked_search, repetition, resampling


def _texts(count, pieces, longest, seed):
    chooser = random.Random(seed)
    return ["".join(chooser.choices(pieces, k=chooser.randint(0, longest))) for _ in range(count)]


PIECES = ["river ", "Stone-", "STONE ", "é", "漢 ", "a\n", "12 ", "b_b ", "\t", "green "]


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(docs, items, best):
    """Every document scored against every item."""
    terms = {doc: _terms(text) for doc, text in docs}
    counts = {doc: Counter(own) for doc, own in terms.items()}
    filled, length = sum(map(bool, terms.values())), sum(map(len, terms.values()))
    holding = Counter(term for own in counts.values() for term in own)
    found = []
    for item in {name for name, _ in items}:
        asked = [term for name, text in items if name == item for term in _terms(text)]
        scores = []
        for doc, own in counts.items():
            size = 75 + 25 * len(terms[doc]) * filled // length
            score = sum(
                math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
                * (10**9 * own[term] // (1000 * own[term] + 12 * size))
                for term in asked
                if term in own
            )
            scores += [(-score, doc)] * (score > 0)
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize("entries", [1_000_000, 60])
def test_search_equals_scoring_every_pair(spark, entries):
    texts = _texts(150, PIECES, 30, 1)
    docs = [*enumerate([*texts, *texts[:40]]), (500, None), (501, ""), (502, "zinc " * 3000)]
    items = [*enumerate(_texts(12, PIECES, 12, 2)), (3, "river river"), (None, "green"), (50, None), (51, ""), (52, "quartz")]
    found = ranked_search.best_documents(
        spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        best=7,
        index_entries=entries,
    )
    assert found.columns == ["item", "rank", "doc", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_ranked(docs, items, 7), key=repr)


def test_search_of_empty_tables_finds_nothing(spark):
    docs = spark.createDataFrame([("b", "river"), ("a", "river"), (None, "river"), ("c", "x")], "doc_id string, text string")
    items = spark.createDataFrame([("i", "river")], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranked_search.best_documents(docs, items, best=3).orderBy("rank").collect()] == [
        ("i", 1, "a"), ("i", 2, "b"), ("i", 3, None)
    ]
    assert ranked_search.best_documents(docs.limit(0), items).collect() == []
    assert ranked_search.best_documents(docs, items.limit(0)).collect() == []


def _inside(words, run, first=0):
    places = {}
    for at in range(len(words) - run + 1):
        places.setdefault(tuple(words[at : at + run]), []).append(at)
    return {at + i for group in places.values() if len(group) > 1 for at in group[first:] for i in range(run)}


def test_repetition_equals_plain_counting(spark):
    texts = [*_texts(250, [*PIECES, "#a|b ", "\n\n", "x y ", "\x85 "], 60, 3), None, "", " \n\n", "ab " * 4000, "same\nsame\nsame \nsame"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for doc, got in docs.select("doc_id", repetition.repetition(docs["text"])).collect():
        text = texts[doc] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        repeated = [line for at, line in enumerate(lines) if line in lines[:at]]
        assert tuple(got)[:6] == (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(repeated),
            len(_inside(words, 3)),
            sum(len(re.sub("[\x20\x09-\x0d]", "", line)) for line in repeated),
        )
        assert got["dup_run_chars"] == [sum(len(words[i]) for i in _inside(words, run, 1)) for run in repetition.RUNS]


def test_rules_reject_repeats_and_keep_prose(spark):
    prose = " ".join(f"w{i % 97}x{i % 89}" for i in range(400))
    boiler = "\n".join(["Click here to read more"] * 60)
    rows = [(0, prose), (1, prose + "\n" + boiler), (2, None), (3, " ".join([prose[:900]] * 2)), (4, prose + prose[:90])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    verdict = repetition.repeats_too_much(repetition.repetition(docs["text"]))
    assert dict(docs.select("doc_id", verdict).collect()) == {0: False, 1: True, 2: False, 3: True, 4: False}


def _features(text):
    words = _terms(text)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("head", [(0, 0), (3, 2), (1000, 1000)])
def test_buckets_do_not_depend_on_the_frequent_features(spark, head):
    texts = [*_texts(40, PIECES, 30, 4), None, ""]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    frequent = resampling.frequent_features(table, 50, *head)
    assert len(frequent.words) <= head[0] and len(frequent.pairs) <= head[1]
    expected = Counter(crc32(f.encode()) % 50 for text in texts for f in _features(text)[1])
    totals = resampling.bucket_totals(table, spark.sparkContext.broadcast(frequent))
    assert totals.tolist() == [expected[b] for b in range(50)]


def test_draw_equals_a_plain_one(spark):
    texts = [*_texts(200, PIECES, 60, 5), None, "", "river " * 5000]
    target = [*_texts(10, ["green ", "river "], 20, 6), None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, weight int")
    found = resampling.resample(docs.repartition(4), spark.createDataFrame([(t,) for t in target], "text string"))
    bucket = lambda feature: crc32(feature.encode()) % 10000
    own, aim = (Counter(bucket(f) for t in side for f in _features(t)[1]) for side in (texts, target))
    total, wanted = sum(own.values()) + 10000, sum(aim.values()) + 10000
    expected = {}
    for doc, text in enumerate(texts):
        words, features = _features(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * total / ((own[b] + 1) * wanted))) for b in map(bucket, features)]
        weight = math.floor(np.mean(gains)) if gains else 0
        drawn = int(sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        expected[doc] = [len(words) >= 20, len(features), weight, weight + noise]
    order = sorted((doc for doc, row in expected.items() if row[0]), key=lambda doc: (-expected[doc][3], doc))
    ranks = {doc: rank for rank, doc in enumerate(order[: 25 * len(order) // 100], 1)}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {d: (*row[1:], ranks.get(d)) for d, row in expected.items()}
    assert resampling.resample(docs.limit(0), docs.limit(0)).count() == 0
