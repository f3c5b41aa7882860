"""Distributed numbering and running maxima agree with brute force on any partitioning."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from wellplan.operators.numbering import first_n, global_row_number, group_row_number, running_max_before

KEYS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "10", "2", "", None]), st.integers(0, 5)),
    min_size=0,
    max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(rows=KEYS, parts=st.integers(1, 9))
def test_global_numbering_is_gap_free_and_ordered(spark, rows, parts):
    data = [(k, s, i) for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, s int, i long").repartition(parts)
    got = global_row_number(df, ["k", "s", "i"], out="n", partitions=parts).collect()
    expected = sorted(data, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert sorted(r.n for r in got) == list(range(1, len(data) + 1))
    by_n = sorted(got, key=lambda r: r.n)
    assert [(r.k, r.s, r.i) for r in by_n] == expected


@settings(max_examples=8, deadline=None)
@given(rows=KEYS)
def test_group_numbering_restarts_per_group(spark, rows):
    data = [(k, s, i) for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, s int, i long")
    got = group_row_number(df, ["k"], ["s", "i"], out="pos").collect()
    groups: dict = {}
    for k, s, i in sorted(data, key=lambda r: (r[1], r[2])):
        groups.setdefault(k, []).append(i)
    expected = {i: p + 1 for members in groups.values() for p, i in enumerate(members)}
    assert {r.i: r.pos for r in got} == expected


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(7)
    data = [(i, rnd.randint(0, 50)) for i in rnd.sample(range(1, 400), 150)]
    df = spark.createDataFrame(data, "o long, v long").repartition(5)
    got = {r.o: r.m for r in running_max_before(df, "o", "v", "m", partitions=6).collect()}
    for o, _ in data:
        earlier = [v for oo, v in data if oo < o]
        assert got[o] == (max(earlier) if earlier else None)


def test_first_n_numbers_the_first_rows(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(50)], "k string").repartition(4)
    for n in (0, 5, 50, 60):
        found = sorted((r.pos, r.k) for r in first_n(df, ["k"], n).collect())
        assert found == [(i + 1, f"k{i:03d}") for i in range(min(n, 50))]


def test_dense_running_max_handles_far_outliers(spark):
    rnd = random.Random(11)
    orders = rnd.sample(range(1, 300), 120) + [10**12, 10**12 + 5]
    data = [(o, rnd.randint(0, 50)) for o in orders]
    df = spark.createDataFrame(data, "o long, v long").repartition(5)
    expected = {}
    for o, _ in data:
        earlier = [v for oo, v in data if oo < o]
        expected[o] = max(earlier) if earlier else None
    for dense in (False, True):
        got = running_max_before(df, "o", "v", "m", partitions=6, dense=dense)
        assert set(got.columns) == {"o", "v", "m"}
        assert {r.o: r.m for r in got.collect()} == expected
