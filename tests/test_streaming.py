"""The streaming well counts equal the batch counts and survive a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wellplan.plans import wells
from wellplan.sources.tables import read_inventory
from wellplan.streaming.well_counts import run_scenario_well_counts


def _arrive(df, staging, landing, name):
    """Write a file elsewhere, then move it into the watched folder in one step."""
    df.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(landing, name))


def _as_dict(df):
    return {r.scenario: r.wells for r in df.collect()}


def test_stream_restarts_without_double_counting(spark, sf0001, scratch_dir):
    raw = read_inventory(spark, sf0001)
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    sink = os.path.join(scratch_dir, "sink")
    # The export arrives in two files, split by file position.
    _arrive(raw.filter(F.col("row_num") <= 400), os.path.join(scratch_dir, "s1"), landing, "a.parquet")
    first = _as_dict(run_scenario_well_counts(spark, landing, checkpoint, sink))
    expected_first = _as_dict(wells.scenario_well_counts(wells.well_rows(raw.filter(F.col("row_num") <= 400))))
    assert first == expected_first
    _arrive(raw.filter(F.col("row_num") > 400), os.path.join(scratch_dir, "s2"), landing, "b.parquet")
    second = _as_dict(run_scenario_well_counts(spark, landing, checkpoint, sink))
    expected = _as_dict(wells.scenario_well_counts(wells.well_rows(raw)))
    assert second == expected
    third = _as_dict(run_scenario_well_counts(spark, landing, checkpoint, sink))
    assert third == expected
