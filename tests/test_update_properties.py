"""The property update on randomly shaped property tables: row count and key set kept,
rows that get no well unchanged, rerunning on its own output changes nothing, and the
well counts per scenario are the same before and after allocation."""

from __future__ import annotations

import datetime
import glob

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import golden
from wellplan.plans import curves, properties, wells
from wellplan.runtime import checkpoint_root
from wellplan.sources.tables import PROPERTY_DATES, PROPERTY_NUMBERS, PROPERTY_SCHEMA, PROPERTY_TEXT

# Ownership flags as they occur in stored tables: exact, lower case, padded and missing.
FLAGS = st.sampled_from(["RM", "RM", "RM", "NON_RM", "rm", "RM ", None])


@pytest.fixture(scope="module")
def built(spark):
    return wells.build_wells(golden.inventory(spark)).cache()


@pytest.fixture(scope="module")
def catalog(spark):
    return curves.build_curve_catalog(golden.briscoe(spark), golden.galvan(spark)).cache()


def _table(spark, keys, flags, parts):
    stamp = datetime.datetime(2021, 3, 1)
    rows = []
    for key, flag in zip(keys, flags):
        # Made-up earlier values; some rows carry nothing at all.
        text = [key, flag] + [None if key.endswith("7") else f"old-{key}"] * (len(PROPERTY_TEXT) - 2)
        rows.append(tuple(text + [-1.0] * len(PROPERTY_NUMBERS) + [stamp] * len(PROPERTY_DATES)))
    return spark.createDataFrame(rows, PROPERTY_SCHEMA).repartition(parts)


@settings(max_examples=5, deadline=None)
@given(
    keys=st.lists(st.integers(0, 10_000), min_size=40, max_size=70, unique=True),
    flags=st.lists(FLAGS, min_size=70, max_size=70),
    parts=st.integers(1, 6),
)
def test_update_keeps_rows_and_is_idempotent(spark, built, catalog, keys, flags, parts):
    names = [f"K{k:05d}" for k in keys]
    # At least twelve exact slots, more than the example's wells.
    props = _table(spark, names, ["RM"] * 12 + flags, parts)
    placed = properties.place_wells(built, catalog, props).cache()
    updated = properties.update_properties(props, placed).cache()

    before = {r.propnum: r for r in props.collect()}
    after = {r.propnum: r for r in updated.collect()}
    assert len(after) == updated.count() == len(before)
    assert set(after) == set(before)

    slots = {r.PROPNUM for r in placed.select("PROPNUM").collect()}
    assert all(after[k] == before[k] for k in before if k not in slots)
    assert all(after[k].corp10 == "UPSIDE" and after[k].corp_ryder == "RM" for k in slots)

    again = properties.update_properties(updated, properties.place_wells(built, catalog, updated))
    assert sorted(again.collect()) == sorted(after.values())

    counts_before = {r.scenario: r.wells for r in wells.scenario_well_counts(built).collect()}
    counts_after = {r.scenario: r.wells for r in wells.scenario_well_counts(placed).collect()}
    assert counts_before == counts_after
    placed.unpersist()
    updated.unpersist()


def test_wells_of_known_number_are_placed_without_a_copy(spark, catalog):
    named = wells.build_wells(golden.inventory(spark))
    copies = f"{checkpoint_root(spark)}/wellplan/*/matched-wells-*"
    before = glob.glob(copies)
    slots = _table(spark, [f"K{i:05d}" for i in range(40)], ["RM"] * 40, 2)
    assert properties.place_wells(named, catalog, slots).count() == named.count()
    assert glob.glob(copies) == before
    with pytest.raises(ValueError, match="fewer free property slots"):
        properties.place_wells(named, catalog, slots.limit(1))
